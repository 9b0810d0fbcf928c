"""Reusable, job-agnostic DataFrame transformations."""
