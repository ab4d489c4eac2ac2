"""Summary statistics and pairwise correlations for numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    covar_samp,
    inline,
    isnull,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from basketlens.operators.common.quantiles import exact_quantiles


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles for each column."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    return _aggregate_to_rows(
        df,
        [
            struct(
                lit(column).alias("column_name"),
                count(column).alias("value_count"),
                count_if(isnull(column)).alias("null_count"),
                avg(column).alias("mean_value"),
                stddev_samp(column).alias("std_value"),
                F.min(column).cast("double").alias("min_value"),
                lit(q1).cast("double").alias("q1"),
                lit(median).cast("double").alias("median_value"),
                lit(q3).cast("double").alias("q3"),
                F.max(column).cast("double").alias("max_value"),
            )
            for column, (q1, median, q3) in zip(columns, quartiles)
        ],
    )


def correlate_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute sample covariance and Pearson correlation for each column pair, over rows where both are non-null."""
    return _aggregate_to_rows(
        df,
        [
            struct(
                lit(a).alias("column_a"),
                lit(b).alias("column_b"),
                regr_count(a, b).alias("pair_count"),
                covar_samp(a, b).alias("covariance"),
                # ``corr`` raises on a constant column in ANSI mode.
                try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b))).alias(
                    "correlation"
                ),
            )
            for a, b in combinations(columns, 2)
        ],
    )


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    return df.agg(array(*agg_structs).alias("figures")).select(inline("figures"))
