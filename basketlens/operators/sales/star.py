"""Joins between transactions, customers and products.

Join keys must match exactly, null keys never match, and duplicate dimension keys fan out transactions.
Reports avoid materializing the fan-out: they join one row per key and carry the duplicate count as a
weight, so heavily duplicated keys add no join cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from basketlens.functions.dates import month_start
from basketlens.operators.common.joins import (
    JoinKeyStats,
    join_two_lookups,
    salted_join,
)


def count_product_listings(products: DataFrame, *group_cols: str) -> DataFrame:
    """Count catalogue rows as ``listings``, grouped by product id and ``group_cols``."""
    return (
        products.filter(isnotnull("product_id"))
        .groupBy("product_id", *group_cols)
        .agg(count("*").alias("listings"))
    )


def count_customer_records(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Count customer rows as ``records``, grouped by customer id and ``group_cols``."""
    return (
        customers.filter(isnotnull("customer_id"))
        .groupBy("customer_id", *group_cols)
        .agg(count("*").alias("records"))
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return ``(product_id, category, listings)`` for products with a non-null category."""
    return count_product_listings(products.filter(isnotnull("category")), "category")


def get_customer_regions(customers: DataFrame) -> DataFrame:
    """Return ``(customer_id, region, records)`` for customer rows with a non-null region."""
    return count_customer_records(customers.filter(isnotnull("region")), "region")


def get_customer_profiles(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by id, taking the minimum region and the earliest signup date."""
    return (
        customers.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("region").alias("region"), F.min("signup_date").alias("signup_date"))
    )


def with_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Join each transaction to all matching product rows, exposing the list price as ``product_price``."""
    joined = salted_join(
        transactions, products.withColumnRenamed("price", "product_price"), "product_id"
    )
    return joined.select(
        *transactions.columns, "product_name", "category", "product_price"
    )


def denormalize_sales(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each transaction to all matching customer and product rows."""
    product_dim = products.select(
        "product_id", "product_name", "category", col("price").alias("product_price")
    )
    customer_dim = customers.select(
        "customer_id", "customer_name", "region", "signup_date"
    )
    joined = join_two_lookups(
        transactions, product_dim, "product_id", customer_dim, "customer_id"
    )
    return joined.select(
        *transactions.columns,
        "customer_name",
        "region",
        "signup_date",
        "product_name",
        "category",
        "product_price"
    )


def select_monthly_lines(transactions: DataFrame) -> DataFrame:
    """Select each transaction's customer id, product id, value and date truncated to ``month``."""
    month = month_start("transaction_date").alias("month")
    return transactions.select("customer_id", "product_id", "total_value", month)


def build_weighted_sales(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``denormalize_sales`` reduced to ids, ``category``, ``month`` and value, with row weight ``copies``."""
    lines = select_monthly_lines(transactions).filter(isnotnull("customer_id"))
    key_stats = JoinKeyStats(lines, "product_id", "customer_id")
    lines = salted_join(
        lines,
        count_product_listings(products, "category"),
        "product_id",
        origin=key_stats,
    )
    lines = salted_join(
        lines, count_customer_records(customers), "customer_id", origin=key_stats
    )
    return lines.withColumn("copies", col("listings") * col("records")).drop(
        "listings", "records"
    )
