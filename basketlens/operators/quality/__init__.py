"""Validation, cleaning and profiling of source data."""
