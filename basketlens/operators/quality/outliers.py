"""Outlier detection and removal using interquartile range (IQR) bounds or z-scores.

Each column's statistics are computed on the unfiltered input, so column order does not matter.
The filters drop rows with a null in any checked column.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.common.quantiles import exact_quantiles

# Default columns to check and conventional thresholds: 1.5 interquartile ranges, 3 standard deviations.
OUTLIER_COLUMNS = ("total_value", "quantity")
IQR_FACTOR = 1.5
ZSCORE_THRESHOLD = 3.0

_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class IqrBounds:
    """IQR outlier bounds for a column. Both bounds are null if the column has no values."""

    column: str
    q1: float | None
    q3: float | None
    factor: float = IQR_FACTOR

    @property
    def lower(self) -> Column:
        """Inclusive lower bound."""
        return _double_literal(
            None if self.q1 is None else self.q1 - self.factor * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> Column:
        """Inclusive upper bound."""
        return _double_literal(
            None if self.q3 is None else self.q3 + self.factor * (self.q3 - self.q1)
        )


def compute_iqr_bounds(
    df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, factor: float = IQR_FACTOR
) -> list[IqrBounds]:
    """Compute IQR bounds from exact, interpolated quartiles."""
    quartiles = exact_quantiles(df, columns, _QUARTILES)
    return [
        IqrBounds(column, q1, q3, factor)
        for column, (q1, q3) in zip(columns, quartiles)
    ]


def compute_approx_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    factor: float = IQR_FACTOR,
    relative_error: float = 0.0005,
) -> list[IqrBounds]:
    """Compute IQR bounds in a single pass, from approximate quartiles with rank error at most ``relative_error``."""
    sketches = [
        percentile_approx(
            col(name).cast("double"), _QUARTILES, round(1 / relative_error)
        )
        for name in columns
    ]
    quartiles = df.agg(*sketches).first()
    return [
        IqrBounds(column, *(values or (None, None)), factor)
        for column, values in zip(columns, quartiles)
    ]


def is_within_bounds(iqr_bounds: Sequence[IqrBounds], df: DataFrame) -> Column:
    """Build a predicate that checks every column against its inclusive bounds. Null values compare as null."""

    def build_predicate(bounds: IqrBounds) -> Column:
        # Casting the column would prevent predicate pushdown to the Parquet scan.
        if isinstance(df.schema[bounds.column].dataType, IntegralType):
            return col(bounds.column).between(ceil(bounds.lower), floor(bounds.upper))
        return col(bounds.column).between(bounds.lower, bounds.upper)

    return reduce(operator.and_, map(build_predicate, iqr_bounds))


def build_outlier_report(df: DataFrame, iqr_bounds: Sequence[IqrBounds]) -> DataFrame:
    """Report each column's quartiles, bounds and the number of values strictly outside each bound."""
    column_stats = [
        struct(
            lit(bounds.column).alias("column_name"),
            count(bounds.column).alias("value_count"),
            _double_literal(bounds.q1).alias("q1"),
            _double_literal(bounds.q3).alias("q3"),
            bounds.lower.alias("lower_fence"),
            bounds.upper.alias("upper_fence"),
            count_if(col(bounds.column) < bounds.lower).alias("below_count"),
            count_if(col(bounds.column) > bounds.upper).alias("above_count"),
        )
        for bounds in iqr_bounds
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def find_outlier_values(
    df: DataFrame, iqr_bounds: Sequence[IqrBounds], key_column: str
) -> DataFrame:
    """Return one row per value strictly out of bounds, with the violated bound and its side. Supports streaming."""
    checked_values = [
        struct(
            lit(bounds.column).alias("column_name"),
            col(bounds.column).cast("double").alias("observed"),
            bounds.lower.alias("lower"),
            bounds.upper.alias("upper"),
        )
        for bounds in iqr_bounds
    ]
    is_low = col("observed") < col("lower")
    return (
        df.select(key_column, inline(array(*checked_values)))
        .filter(is_low | (col("observed") > col("upper")))
        .select(
            key_column,
            "column_name",
            "observed",
            when(is_low, col("lower")).otherwise(col("upper")).alias("fence"),
            when(is_low, "low").otherwise("high").alias("side"),
        )
    )


def filter_by_zscore(
    df: DataFrame, score_names: Mapping[str, str], threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Add absolute z-score columns and keep rows whose scores are all strictly below the threshold.

    ``score_names`` maps each input column to the name of its z-score column. A zero-variance column
    has null z-scores, so every row is dropped.
    """
    stats = df.agg(
        *[array(avg(column), stddev_samp(column)) for column in score_names]
    ).first()
    scores = {
        score_name: F.abs(
            try_divide(col(column) - _double_literal(mean), _double_literal(stddev))
        )
        for (column, score_name), (mean, stddev) in zip(score_names.items(), stats)
    }
    return df.withColumns(scores).filter(
        reduce(operator.and_, [col(score_name) < threshold for score_name in scores])
    )


def remove_outliers(
    df: DataFrame, columns: Sequence[str] = OUTLIER_COLUMNS, method: str = "iqr"
) -> DataFrame:
    """Drop rows with an outlier in any of the given columns, using the ``"iqr"`` or ``"zscore"`` method."""
    if method == "iqr":
        return df.filter(is_within_bounds(compute_iqr_bounds(df, columns), df))
    if method == "zscore":
        return filter_by_zscore(
            df, {column: f"_{column}_z" for column in columns}
        ).select(*df.columns)
    raise ValueError(f"Unknown outlier method {method!r}; use 'iqr' or 'zscore'.")


def compute_removal_impact(
    transactions: DataFrame, iqr_bounds: Sequence[IqrBounds]
) -> DataFrame:
    """Compute kept and dropped row counts and spend for each customer affected by outlier removal."""
    is_kept = col("kept")
    value = col("total_value")
    return (
        transactions.filter(isnotnull("customer_id"))
        .withColumn(
            "kept", coalesce(is_within_bounds(iqr_bounds, transactions), lit(False))
        )
        .groupBy("customer_id")
        .agg(
            count_if(is_kept).alias("kept_rows"),
            count_if(~is_kept).alias("dropped_rows"),
            sum_or_zero(when(is_kept, value)).alias("kept_value"),
            sum_or_zero(when(~is_kept, value)).alias("dropped_value"),
        )
        .filter(col("dropped_rows") > 0)
        .withColumn("vanishes", col("kept_rows") == 0)
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
