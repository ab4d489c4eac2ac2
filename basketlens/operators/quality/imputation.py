"""Missing value imputation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
)

from basketlens.operators.common.quantiles import exact_quantiles


def column_mean(df: DataFrame, column: str) -> Column:
    """Return the column's mean for use as a fill value."""
    return df.agg(avg(column)).scalar()


def column_median(df: DataFrame, column: str) -> Column:
    """Return the column's exact median for use as a fill value."""
    [[median]] = exact_quantiles(df, [column], [0.5])
    return lit(median).cast("double")


def column_mode(df: DataFrame, column: str) -> Column:
    """Return the column's mode for use as a fill value, breaking ties by the smallest value."""
    counts_df = df.filter(isnotnull(column)).groupBy(col(column).alias("value")).count()
    return counts_df.agg(min_by("value", struct(-col("count"), "value"))).scalar()


def impute_missing(df: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Replace nulls with each column's fill value, and count the imputed fields per row in ``filled_fields``.

    A fill value is one of this module's statistics or a constant such as ``F.lit("unknown")``.
    """
    imputed_flags = [
        (isnull(column) & value.isNotNull()).cast("int")
        for column, value in fill_values.items()
    ]
    imputed_columns = {
        column: coalesce(column, value) for column, value in fill_values.items()
    }
    return df.withColumns(
        {**imputed_columns, "filled_fields": sum(imputed_flags, lit(0))}
    )


def impute_transactions(transactions: DataFrame) -> DataFrame:
    """Impute total value with the mean, price with the median, quantity with the mode and product id with a constant."""
    fill_values = {
        "total_value": column_mean(transactions, "total_value"),
        "price": column_median(transactions, "price"),
        "quantity": column_mode(transactions, "quantity"),
        "product_id": lit("unknown"),
    }
    return impute_missing(transactions, fill_values)
