"""Lookalike customer search and its marketing applications."""
