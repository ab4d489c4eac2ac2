"""Data quality queries for transactions: outliers, missing values, profiling and key integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlens.operators.quality.imputation import impute_transactions
from basketlens.operators.quality.integrity import (
    build_key_integrity_report,
    reconcile_revenue,
)
from basketlens.operators.quality.outliers import (
    compute_approx_iqr_bounds,
    compute_iqr_bounds,
    build_outlier_report,
    is_within_bounds,
    compute_removal_impact,
    filter_by_zscore,
)
from basketlens.operators.quality.profiling import correlate_columns, describe_columns
from basketlens.sources import tables


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose value and quantity are within 1.5 interquartile ranges (IQR) of the quartiles."""
    transactions = tables.transactions(spark, data_dir)
    return tables.transactions(
        spark,
        data_dir,
        where=is_within_bounds(compute_iqr_bounds(transactions), transactions),
    )


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose value and quantity both have an absolute z-score below 3."""
    return filter_by_zscore(
        tables.transactions(spark, data_dir),
        {"total_value": "value_z", "quantity": "quantity_z"},
    )


def column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR bounds for value and quantity, with the outlier count beyond each bound."""
    transactions = tables.transactions(spark, data_dir)
    return build_outlier_report(transactions, compute_iqr_bounds(transactions))


def outlier_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR bounds in a single pass, with an exact count of values outside the bounds."""
    transactions = tables.transactions(spark, data_dir)
    report = build_outlier_report(transactions, compute_approx_iqr_bounds(transactions))
    outlier_count = col("below_count") + col("above_count")
    return report.withColumn("outside_count", outlier_count).drop(
        "below_count", "above_count"
    )


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows and value dropped as outliers per affected customer, flagging customers with no rows left."""
    transactions = tables.transactions(spark, data_dir)
    return compute_removal_impact(transactions, compute_iqr_bounds(transactions))


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transaction fields: mean for value, median for price, mode for quantity, constant for product."""
    return impute_transactions(tables.transactions(spark, data_dir))


def univariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric transaction column."""
    return describe_columns(
        tables.transactions(spark, data_dir), ["quantity", "total_value", "price"]
    )


def bivariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation for price, quantity and value."""
    return correlate_columns(
        tables.transactions(spark, data_dir), ["price", "quantity", "total_value"]
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and unmatched keys in all five ID columns."""
    fact_tables = {"shop_transactions": tables.transactions(spark, data_dir)}
    return (
        build_key_integrity_report("transaction_id", fact_tables)
        .union(
            build_key_integrity_report(
                "customer_id",
                {"shop_customers": tables.customers(spark, data_dir), **fact_tables},
            )
        )
        .union(
            build_key_integrity_report(
                "product_id",
                {"shop_products": tables.products(spark, data_dir), **fact_tables},
            )
        )
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across the trend chart, the category chart and the sales report."""
    shop = tables.read_shop_tables(spark, data_dir)
    return reconcile_revenue(shop.transactions, shop.customers, shop.products)
