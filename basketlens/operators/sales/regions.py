"""Regional sales reports. Transactions are pre-aggregated per customer before joining to customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, year

from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import with_row_number
from basketlens.operators.sales.star import get_customer_regions, get_product_categories


def rank_regions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank regions by average order value, rounded to six decimal places, breaking ties by name."""
    customer_totals = (
        transactions.filter(isnotnull("total_value"))
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("total_value").alias("revenue"))
    )
    regions = _aggregate_by_region(customer_totals, customers).select(
        "region",
        "order_count",
        (col("revenue") / col("order_count")).alias("avg_order_value"),
    )
    ranked = with_row_number(
        regions, "region_rank", [F.round("avg_order_value", 6).desc(), "region"]
    )
    return ranked.withColumn("region_rank", col("region_rank").cast("int"))


def compute_region_category_sales(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue and the number of orders with a non-null value per region and category."""
    lines = transactions.select("customer_id", "product_id", "total_value").filter(
        isnotnull("customer_id")
    )
    value = col("total_value")
    listings = col("listings")
    customer_totals = (
        salted_join(lines, get_product_categories(products), "product_id")
        .groupBy("customer_id", "category")
        .agg(
            F.sum(when(value.isNotNull(), listings)).alias("order_count"),
            F.sum(value * listings).alias("revenue"),
        )
    )
    return _aggregate_by_region(customer_totals, customers, "category")


def compute_demographics(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customer rows and those with a purchase, and sum their spend, per region and signup year."""
    accounts = (
        customers.filter(isnotnull("region") & isnotnull("signup_date"))
        .groupBy("customer_id", "region", year("signup_date").alias("signup_year"))
        .agg(count("*").alias("records"))
    )
    customer_spend = transactions.groupBy("customer_id").agg(
        sum_or_zero("total_value").alias("spend")
    )
    return (
        accounts.join(customer_spend, "customer_id", "left")
        .groupBy("region", "signup_year")
        .agg(
            F.sum("records").alias("customer_rows"),
            sum_or_zero(when(isnotnull("spend"), col("records"))).alias("buyer_rows"),
            sum_or_zero(col("spend") * col("records")).alias("spend"),
        )
    )


def _aggregate_by_region(
    customer_totals: DataFrame, customers: DataFrame, *group_cols: str
) -> DataFrame:
    return (
        customer_totals.join(get_customer_regions(customers), "customer_id")
        .groupBy("region", *group_cols)
        .agg(
            *[
                sum_or_zero(col(name) * col("records")).alias(name)
                for name in ("order_count", "revenue")
            ]
        )
    )
