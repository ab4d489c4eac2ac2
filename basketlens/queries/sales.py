"""Queries for sales reports and dashboard data."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.sales.catalogue import (
    rank_categories,
    rank_products,
    rank_seasons,
    compute_seasonal_demand,
)
from basketlens.operators.sales.charts import (
    compute_category_shares,
    compute_histogram,
    compute_monthly_revenue,
    count_customers_by_region,
)
from basketlens.operators.sales.metrics import estimate_monthly_totals
from basketlens.operators.sales.regions import compute_demographics, rank_regions
from basketlens.operators.sales.star import with_products
from basketlens.plans.reports import write_charts, write_sales_report
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables


def sales_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the six sales metrics for transactions with a matching customer and product."""
    return write_sales_report(
        tables.read_shop_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "report"),
    )


def chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for the four dashboard charts, and return their data points."""
    return write_charts(
        tables.read_shop_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "charts"),
    )


def sales_totals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and approximate distinct counts of buyers and products, per month and overall."""
    shop = tables.read_shop_tables(spark, data_dir)
    return estimate_monthly_totals(shop.transactions, shop.customers, shop.products)


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with product name, category and list price."""
    return with_products(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue from known customers."""
    shop = tables.read_shop_tables(spark, data_dir)
    return rank_categories(shop.transactions, shop.customers, shop.products)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month over all dated transactions."""
    return compute_monthly_revenue(tables.transactions(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue and share of the total, including guest purchases."""
    return compute_category_shares(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records per region, ranked in descending order."""
    return count_customers_by_region(tables.customers(spark, data_dir))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of transaction values with 50 equal-width bins."""
    return compute_histogram(tables.transactions(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's units sold, revenue, buyer count and rank within its category."""
    return rank_products(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )


def seasonal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the months and quarters of the year by revenue."""
    return rank_seasons(tables.transactions(spark, data_dir))


def category_seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index (monthly units relative to its average) for inventory planning."""
    return compute_seasonal_demand(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )


def region_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by average order value."""
    return rank_regions(
        tables.transactions(spark, data_dir), tables.customers(spark, data_dir)
    )


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer record counts, buyer counts and spend by region and signup year."""
    return compute_demographics(
        tables.transactions(spark, data_dir), tables.customers(spark, data_dir)
    )
