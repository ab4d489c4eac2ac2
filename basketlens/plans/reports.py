"""Writers for the sales report and chart tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketlens.operators.sales.charts import (
    compute_category_shares,
    compute_histogram,
    compute_monthly_revenue,
    count_customers_by_region,
)
from basketlens.operators.sales.metrics import compute_sales_metrics
from basketlens.runtime.parallel import run_concurrently
from basketlens.sources.sinks import write_table
from basketlens.sources.tables import ShopTables

# Chart name -> (compute function, label column, value column).
_CHARTS = {
    "monthly_trend": (
        lambda shop: compute_monthly_revenue(shop.transactions),
        "sales_month",
        "revenue",
    ),
    "category_share": (
        lambda shop: compute_category_shares(shop.transactions, shop.products),
        "category",
        "revenue",
    ),
    "customers_by_region": (
        lambda shop: count_customers_by_region(shop.customers),
        "region",
        "customer_rows",
    ),
    "order_value_histogram": (
        lambda shop: compute_histogram(shop.transactions),
        "bin_no",
        "order_count",
    ),
}


def write_sales_report(shop: ShopTables, output_dir: str) -> DataFrame:
    """Write the six sales metrics to ``analysis_metrics`` and return the table read back from storage."""
    return write_table(
        compute_sales_metrics(shop.transactions, shop.customers, shop.products),
        output_dir,
        "analysis_metrics",
    )


def write_charts(shop: ShopTables, output_dir: str) -> DataFrame:
    """Write one table per chart and return the union of the written tables as ``(chart, point_label, amount)``."""

    def write_chart(chart: str) -> DataFrame:
        compute, label_column, value_column = _CHARTS[chart]
        return write_table(compute(shop), output_dir, chart).select(
            lit(chart).alias("chart"),
            col(label_column).cast("string").alias("point_label"),
            col(value_column).cast("double").alias("amount"),
        )

    chart_dfs = run_concurrently(
        shop.customers.sparkSession, *[partial(write_chart, name) for name in _CHARTS]
    )
    return reduce(DataFrame.union, chart_dfs)
