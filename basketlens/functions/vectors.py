"""Column expressions for ``ARRAY<DOUBLE>`` vectors, unrolled for codegen when the dimension is known."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array in a single JVM call; the optimizer constant-folds it into a literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def build_vector(elements: Iterable[str]) -> Column:
    """Build a vector column from SQL expressions."""
    return expr(f"CAST(array({', '.join(elements)}) AS ARRAY<DOUBLE>)")


def project_vector(
    vector_col: str, origin: Sequence[float], axes: Sequence[Sequence[float]]
) -> Column:
    """Subtract ``origin`` from a vector column and project the result onto each axis."""
    return build_vector(
        " + ".join(
            f"({vector_col}[{i}] - {sql_double(offset)}) * {sql_double(weight)}"
            for i, (offset, weight) in enumerate(zip(origin, axis, strict=True))
        )
        for axis in axes
    )


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector column to unit L2 norm, leaving zero vectors unchanged."""
    scaled = f"transform({vector_col}, x -> if(squares > 0, x / sqrt(squares), 0D))"
    return expr(
        f"aggregate({vector_col}, 0D, (squares, x) -> squares + x * x, squares -> {scaled})"
    )


def dot(left_col: str, right_col: str, dimensions: int) -> Column:
    """Compute the dot product of two vector columns."""
    return expr(
        _balanced_sum_sql(
            [f"{left_col}[{i}] * {right_col}[{i}]" for i in range(dimensions)]
        )
    )


def squared_distance(left_col: str, right_col: str, dimensions: int) -> Column:
    """Compute the squared Euclidean distance between two vector columns."""
    diffs = [f"({left_col}[{i}] - {right_col}[{i}])" for i in range(dimensions)]
    return expr(_balanced_sum_sql([f"{diff} * {diff}" for diff in diffs]))


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree to keep the expression shallow for long vectors."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    return f"({_balanced_sum_sql(terms[: len(terms) // 2])} + {_balanced_sum_sql(terms[len(terms) // 2 :])})"
