"""Shared loaders that build customer feature tables and vectors from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.features.preferences import build_preference_features
from basketlens.operators.features.scaling import standardize
from basketlens.operators.features.value import (
    select_complete_features,
    with_feature_vector,
)
from basketlens.plans.value_analysis import compute_inlier_metrics, fit_value_space
from basketlens.sources import tables


def load_complete_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value features of customers who have all nine."""
    return select_complete_features(
        compute_inlier_metrics(tables.transactions(spark, data_dir))
    )


def load_preference_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a standardized vector of RFM and category units for each customer."""
    features = build_preference_features(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )
    return standardize(features.points)


def load_value_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized value feature vector along with the unscaled feature columns."""
    return standardize(
        with_feature_vector(load_complete_value_features(spark, data_dir))
    )


def load_reduced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's value feature vector after robust scaling and PCA projection."""
    _, points = fit_value_space(load_complete_value_features(spark, data_dir))
    return points
