"""Aggregations for the four dashboard charts.

The charts use different inputs (all transactions, transactions with a matching product, all customer
records), so their totals may differ; ``reconcile_revenue`` explains the differences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from basketlens.functions.dates import month_label, month_start
from basketlens.functions.numeric import round_money, sum_or_zero
from basketlens.operators.common.ranking import with_row_number
from basketlens.operators.sales.star import get_product_categories
from basketlens.runtime.workspace import checkpoint

HISTOGRAM_BINS = 50


def compute_monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Compute revenue for each calendar month with at least one transaction."""
    return (
        transactions.filter(isnotnull("transaction_date"))
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(sum_or_zero("total_value").alias("revenue"))
        .select(month_label("month").alias("sales_month"), "revenue")
    )


def compute_category_revenue(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue per category, pre-aggregating by product to avoid join skew from best sellers."""
    return (
        transactions.groupBy("product_id")
        .agg(F.sum("total_value").alias("revenue"))
        .join(get_product_categories(products), "product_id")
        .groupBy("category")
        .agg(sum_or_zero(col("revenue") * col("listings")).alias("revenue"))
    )


def compute_category_shares(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's revenue and share of the total. The share is null if the total rounds to 0."""
    revenue_df = checkpoint(compute_category_revenue(transactions, products))
    total = revenue_df.agg(
        when(round_money(F.sum("revenue")) != 0, F.sum("revenue"))
    ).scalar()
    return revenue_df.withColumn("revenue_share", col("revenue") / total)


def count_customers_by_region(customers: DataFrame) -> DataFrame:
    """Count customer records per region and rank the regions by descending count."""
    counts_df = (
        customers.filter(isnotnull("region"))
        .groupBy("region")
        .agg(count("*").alias("customer_rows"))
    )
    ranked_df = with_row_number(
        counts_df, "region_rank", [desc("customer_rows"), "region"]
    )
    return ranked_df.withColumn("region_rank", col("region_rank").cast("int"))


def compute_histogram(
    df: DataFrame, column: str = "total_value", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, including empty bins.

    Each bin includes its lower edge, and the last bin also includes its upper edge. If all values are
    equal, the range is extended by 0.5 on each side. Returns no rows if there are no non-null values.
    """
    values_df = df.select(col(column).cast("double").alias("value")).filter(
        isnotnull("value")
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    all_bins_df = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    bin_width = (high - low) / bins

    def get_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * bin_width)

    # Floating-point division can put the bin index off by one, so check it against the actual bin edges.
    value = col("value")
    approx_bin = col("guess")
    bin_index = col("bin_no")
    corrected_bin = (
        when(value < get_edge(approx_bin), approx_bin - 1)
        .when(value >= get_edge(approx_bin + 1), approx_bin + 1)
        .otherwise(approx_bin)
    )
    return (
        values_df.withColumn(
            "guess",
            least(floor(try_divide(value - low, lit(bin_width))), lit(bins - 1)),
        )
        .select(
            least(corrected_bin, lit(bins - 1)).alias("bin_no"), lit(1).alias("rows")
        )
        .union(all_bins_df.withColumn("rows", lit(0)))
        .groupBy("bin_no")
        .agg(F.sum("rows").alias("order_count"))
        .withColumns(
            {"lower_edge": get_edge(bin_index), "upper_edge": get_edge(bin_index + 1)}
        )
        .select(bin_index.cast("int"), "lower_edge", "upper_edge", "order_count")
    )
