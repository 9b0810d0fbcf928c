"""Sketch-based approximations for queries that do not justify an exact computation on every run."""
