"""Category and product sales rankings and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode,
    quarter,
    rank,
    when,
)

from basketlens.functions.numeric import sum_or_zero, to_cents
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import with_rank, with_row_number
from basketlens.operators.sales.charts import compute_category_revenue
from basketlens.operators.sales.star import (
    count_customer_records,
    get_product_categories,
)

_MONTHS_PER_YEAR = 12


def rank_categories(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank categories by revenue from transactions with a matching customer, breaking ties by name."""
    lines_df = transactions.select("customer_id", "product_id", "total_value").filter(
        isnotnull("customer_id")
    )
    matched_df = salted_join(lines_df, count_customer_records(customers), "customer_id")
    revenue_df = compute_category_revenue(
        matched_df.withColumn("total_value", col("total_value") * col("records")),
        products,
    )
    ranked_df = with_row_number(
        revenue_df, "category_rank", [to_cents("revenue").desc(), "category"]
    )
    return ranked_df.withColumn("category_rank", col("category_rank").cast("int"))


def rank_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units, revenue and distinct buyers per product sold, ranked by revenue within each of its categories."""
    product_sales_df = (
        transactions.groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("total_value").alias("revenue"),
            count_distinct("customer_id").alias("buyers"),
        )
        .join(get_product_categories(products), "product_id")
        .withColumns(
            {name: col(name) * col("listings") for name in ("units", "revenue")}
        )
        .select("category", "product_id", "units", "revenue", "buyers")
    )
    ranked_df = with_rank(
        product_sales_df,
        "rank_in_category",
        to_cents("revenue"),
        within="category",
        key="product_id",
    )
    return ranked_df.withColumn("rank_in_category", col("rank_in_category").cast("int"))


def rank_seasons(transactions: DataFrame) -> DataFrame:
    """Rank calendar months and quarters by revenue, aggregated across all years."""
    periods = create_map(lit("month"), col("month"), lit("quarter"), col("quarter"))
    revenue_window = Window.partitionBy("grain").orderBy(to_cents("revenue").desc())
    return (
        transactions.filter(isnotnull("transaction_date"))
        .groupBy(
            F.month("transaction_date").alias("month"),
            quarter("transaction_date").alias("quarter"),
        )
        .agg(F.sum("total_value").alias("revenue"))
        .select(explode(periods).alias("grain", "period_no"), "revenue")
        .groupBy("grain", "period_no")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumn("period_rank", rank().over(revenue_window))
    )


def compute_seasonal_demand(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold per category for all twelve months, and their ratio to the category's monthly mean."""
    units = col("units") * col("listings")
    monthly_units = array(
        *[
            sum_or_zero(when(col("month") == month, units))
            for month in range(1, _MONTHS_PER_YEAR + 1)
        ]
    )
    return (
        transactions.filter(isnotnull("transaction_date"))
        .groupBy("product_id", F.month("transaction_date").alias("month"))
        .agg(F.sum("quantity").alias("units"))
        .join(get_product_categories(products), "product_id")
        .groupBy("category")
        .agg(
            monthly_units.alias("year"), (F.sum(units) / _MONTHS_PER_YEAR).alias("mean")
        )
        .select("category", "mean", posexplode("year").alias("position", "units"))
        .select(
            "category",
            (col("position") + 1).alias("month_no"),
            "units",
            when(col("mean") > 0, col("units") / col("mean")).alias("seasonal_index"),
        )
    )
