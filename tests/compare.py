"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable of rows into a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both tables contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a Spark result has the same columns, types and rows as the DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
