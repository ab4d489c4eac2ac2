"""Sales KPIs for transactions that match both a customer and a product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketlens.functions.dates import month_label
from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.sales.star import build_weighted_sales

# Metrics that are always reported, even when there are no sales.
_TOTALS = ("total_sales", "total_customers", "avg_order_value", "total_products")

_GROUPING_SETS = [["customer_id"], ["product_id"], ["category", "month"]]

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14


def compute_sales_metrics(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return four overall metrics, plus revenue by category and by month, as ``(metric, group_label, amount)``.

    A single scan and grouping-sets aggregation produce one row per customer, per product and per
    (category, month) pair. Those rows are then rolled up into the corresponding metrics.
    """
    value = col("total_value")
    fanout = col("copies")
    grouped_df = (
        build_weighted_sales(transactions, customers, products)
        .groupingSets(
            _GROUPING_SETS,
            *[column for grouping_set in _GROUPING_SETS for column in grouping_set],
        )
        .agg(
            sum_or_zero(value * fanout).alias("revenue"),
            sum_or_zero(when(value.isNotNull(), fanout)).alias("orders"),
        )
    )

    def build_metric_struct(
        metric: str, amount: Column, label: Column | None = None
    ) -> Column:
        label = lit("") if label is None else label
        return struct(
            lit(metric).alias("metric"),
            label.alias("group_label"),
            amount.alias("amount"),
        )

    revenue = col("revenue")
    metric_structs = (
        when(
            isnotnull("customer_id"),
            array(build_metric_struct("total_customers", lit(1.0))),
        )
        .when(
            isnotnull("product_id"),
            array(build_metric_struct("total_products", lit(1.0))),
        )
        .otherwise(
            array(
                build_metric_struct("total_sales", revenue),
                build_metric_struct("avg_order_value", revenue),
                build_metric_struct("top_categories", revenue, col("category")),
                build_metric_struct("sales_by_month", revenue, month_label("month")),
            )
        )
    )
    defaults_df = create_local_dataframe(
        transactions.sparkSession,
        [(metric, "", 0.0, 0) for metric in _TOTALS],
        "metric STRING, group_label STRING, amount DOUBLE, orders BIGINT",
    )
    divisor = when(col("metric") == "avg_order_value", F.sum("orders")).otherwise(1)
    return (
        grouped_df.select(inline(metric_structs), "orders")
        .filter(isnotnull("group_label"))
        .unionByName(defaults_df)
        .groupBy("metric", "group_label")
        .agg(try_divide(F.sum("amount"), divisor).alias("amount"))
    )


def estimate_monthly_totals(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute exact revenue and approximate distinct buyer and product counts, per month and overall.

    Distinct counts use fixed-size HyperLogLog sketches. The ``all`` row merges the monthly sketches.
    """
    monthly_df = (
        build_weighted_sales(transactions, customers, products)
        .groupBy("month")
        .agg(
            sum_or_zero(col("total_value") * col("copies")).alias("revenue"),
            hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS).alias("buyers"),
            hll_sketch_agg(xxhash64("product_id"), _SKETCH_BITS).alias("products_sold"),
        )
        .withColumn(
            "sales_month",
            explode(array_compact(array(month_label("month"), lit("all")))),
        )
    )
    defaults_df = create_local_dataframe(
        transactions.sparkSession, [("all", 0.0)], "sales_month STRING, revenue DOUBLE"
    )
    return (
        monthly_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("sales_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("buyers", "products_sold")
            ],
        )
    )
