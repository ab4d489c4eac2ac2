"""Readers and writers for Parquet tables, CSV input files, result tables and snapshots."""
