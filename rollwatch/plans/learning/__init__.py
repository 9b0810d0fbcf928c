"""Ranking, classification and forecasting models for problems with no exact rule-based answer."""
