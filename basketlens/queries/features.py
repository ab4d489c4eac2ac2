"""Queries for customer metrics and feature engineering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, get, posexplode

from basketlens.functions.dates import elapsed_days, timestamp_ntz_literal
from basketlens.operators.features import value
from basketlens.operators.features.history import monthly_rfm, with_calendar_parts
from basketlens.operators.features.preferences import (
    get_name_at_index,
    build_preference_features,
    build_preference_matrix,
)
from basketlens.operators.features.scaling import fit_robust_scaler, standardize
from basketlens.plans.customer_value_table import CustomerValueTable
from basketlens.plans.value_analysis import compute_inlier_metrics, fit_value_space
from basketlens.queries.points import (
    load_complete_value_features,
    load_reduced_points,
    load_value_points,
)
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables
from basketlens.sources.sinks import write_table

REFERENCE_DATE = datetime(2025, 7, 1)
BACKTEST_DATE = datetime(2025, 1, 1)
MONTHLY_LOADS = 3


def rfm(
    spark: SparkSession, data_dir: str, reference_date: datetime = REFERENCE_DATE
) -> DataFrame:
    """Compute RFM per buyer, with recency relative to both the latest transaction and a reference date."""
    recency_at_reference = elapsed_days(
        col("last_purchase"), timestamp_ntz_literal(reference_date)
    )
    return value.rfm(tables.transactions(spark, data_dir)).select(
        "customer_id",
        "recency",
        recency_at_reference.alias("recency_at_reference"),
        "frequency",
        "monetary",
    )


def rfm_extended(
    spark: SparkSession, data_dir: str, reference_date: datetime | None = None
) -> DataFrame:
    """Compute RFM plus the mean and standard deviation of order value and log transforms of the skewed metrics."""
    reference_ts = (
        None if reference_date is None else timestamp_ntz_literal(reference_date)
    )
    return value.compute_value_metrics(
        tables.transactions(spark, data_dir), reference_ts
    ).select("customer_id", *value.EXTENDED_RFM)


def clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer lifetime value (CLV) as average daily spend over the customer's lifespan, annualized."""
    metrics = value.compute_value_metrics(tables.transactions(spark, data_dir))
    return metrics.select("customer_id", "lifespan_days", "total_value", "clv")


def clv_backtest(
    spark: SparkSession, data_dir: str, reference_date: datetime = BACKTEST_DATE
) -> DataFrame:
    """Compare each customer's projected CLV at a reference date with their actual spend in the following year."""
    return value.backtest_clv(tables.transactions(spark, data_dir), reference_date)


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers in the top quartile for both spend and frequency."""
    return value.find_high_value_customers(tables.transactions(spark, data_dir))


def rfm_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end RFM snapshots for each customer."""
    return monthly_rfm(tables.transactions(spark, data_dir))


def incremental_customer_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the customer value table, merge the last three months incrementally, and return its metrics."""
    value_table = CustomerValueTable(
        spark, f"{output_dir or new_scratch_path(spark, 'incremental')}/customer_value"
    )
    value_table.catch_up(
        tables.read_table(spark, data_dir, "shop_transactions"), MONTHLY_LOADS
    )
    return value_table.measures().select(
        "customer_id",
        "recency",
        "frequency",
        "total_value",
        "avg_value",
        "std_value",
        "lifespan_days",
        "clv",
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month, day-of-week and quarter columns to the transactions."""
    return with_calendar_parts(tables.transactions(spark, data_dir))


def category_preferences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write zero-filled units per customer and category in wide format, and return them in long format."""
    matrix = build_preference_matrix(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )
    write_table(
        matrix.wide(),
        output_dir or new_scratch_path(spark, "preferences"),
        "category_preferences",
    )
    return matrix.cells()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardized RFM and category units, with one row per customer and feature."""
    features = build_preference_features(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )
    return (
        standardize(features.points.withColumn("raw", col("vector")))
        .select(
            "customer_id",
            posexplode(arrays_zip("raw", "vector")).alias("position", "both"),
        )
        .select(
            "customer_id",
            get_name_at_index(features.names).alias("feature"),
            col("both.raw").alias("raw_value"),
            col("both.vector").alias("scaled_value"),
        )
    )


def value_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the nine value features after outlier removal, writing customers with missing ones to ``left_out``."""
    metrics = compute_inlier_metrics(tables.transactions(spark, data_dir))
    write_table(
        value.find_missing_features(metrics),
        output_dir or new_scratch_path(spark, "features"),
        "left_out",
    )
    return value.select_complete_features(metrics)


def value_features_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers excluded from value segmentation, with one row per missing feature."""
    return value.find_missing_features(
        compute_inlier_metrics(tables.transactions(spark, data_dir))
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the value features using the median and interquartile range."""
    points = value.with_feature_vector(load_complete_value_features(spark, data_dir))
    return _as_feature_columns(
        fit_robust_scaler(points, len(value.VALUE_FEATURES)).apply(points)
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the value features by mean and population standard deviation, as used for value lookalikes."""
    return _as_feature_columns(load_value_points(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings for the fewest principal components that explain over 95% of the scaled features' variance."""
    value_space, _ = fit_value_space(load_complete_value_features(spark, data_dir))
    return value_space.projection.loadings(spark, value.VALUE_FEATURES)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's coordinates in the PCA space used for value segmentation."""
    coordinates = load_reduced_points(spark, data_dir).selectExpr(
        "customer_id", "posexplode(vector) AS (component, coordinate)"
    )
    return coordinates.withColumn("component", col("component") + 1)


def _as_feature_columns(points: DataFrame) -> DataFrame:
    columns = [
        get("vector", index).alias(name)
        for index, name in enumerate(value.VALUE_FEATURES)
    ]
    return points.select("customer_id", *columns)
