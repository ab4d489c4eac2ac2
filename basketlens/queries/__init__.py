"""Predefined analyses over a directory of shop tables, each a function taking ``(spark, data_dir)``.

Queries that write tables also accept an ``output_dir``, which defaults to a new subdirectory of
the cluster's shared directory. Each ``*_sql`` module provides DuckDB SQL reference queries for its
corresponding module, and the tests compare their results.
"""
