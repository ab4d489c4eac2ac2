"""Integrity checks for null, duplicate and unmatched join keys, which cause row loss or fan-out."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from basketlens.functions.dates import month_label
from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.common.joins import JoinKeyStats, salted_join
from basketlens.operators.sales.star import (
    count_customer_records,
    select_monthly_lines,
    count_product_listings,
)


def build_key_integrity_report(
    key_column: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report null, distinct, duplicate and unmatched counts for a shared join key, with one row per table.

    ``unmatched_rows`` counts rows whose key appears in no other table; it is null if there is only
    one table. All tables are counted in a single aggregation by key, so no join is needed.
    """
    tagged_dfs = [
        df.select(key_column, lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    ]
    key_counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(key_column)
        .agg(
            count("*").alias("all_rows"),
            *[
                count_if(col("source") == index).alias(f"rows_{index}")
                for index in range(len(tables))
            ],
        )
    )
    has_key = isnotnull(key_column)

    def build_table_stats(name: str, row_count: Column) -> Column:
        unmatched_count = sum_or_zero(
            when(has_key & (row_count == col("all_rows")), row_count)
        )
        return struct(
            lit(name).alias("table_name"),
            lit(key_column).alias("column_name"),
            sum_or_zero(row_count).alias("row_total"),
            sum_or_zero(when(~has_key, row_count)).alias("null_rows"),
            count_if(has_key & (row_count > 0)).alias("distinct_ids"),
            count_if(has_key & (row_count > 1)).alias("repeated_ids"),
            when(lit(len(tables) > 1), unmatched_count).alias("unmatched_rows"),
        )

    table_stats = [
        build_table_stats(name, col(f"rows_{index}"))
        for index, name in enumerate(tables)
    ]
    return key_counts_df.agg(array(*table_stats).alias("figures")).select(
        inline("figures")
    )


def reconcile_revenue(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare monthly revenue before and after the product and customer joins, counting dropped and duplicated rows."""
    key_stats = JoinKeyStats(transactions, "product_id", "customer_id")
    lines_df = salted_join(
        select_monthly_lines(transactions),
        count_product_listings(products),
        "product_id",
        "left",
        origin=key_stats,
    )
    lines_df = salted_join(
        lines_df,
        count_customer_records(customers),
        "customer_id",
        "left",
        origin=key_stats,
    )
    value = col("total_value")
    fanout = col("listings") * col("records")
    return (
        lines_df.groupBy("month")
        .agg(
            sum_or_zero(value).alias("raw_revenue"),
            sum_or_zero(value * col("listings")).alias("product_joined_revenue"),
            sum_or_zero(value * fanout).alias("fully_joined_revenue"),
            count_if(fanout.isNull()).alias("lost_rows"),
            sum_or_zero(when(fanout.isNull(), value)).alias("lost_revenue"),
            count_if(fanout > 1).alias("multiplied_rows"),
        )
        .withColumn("month", coalesce(month_label("month"), lit("undated")))
        .withColumnRenamed("month", "sales_month")
    )
