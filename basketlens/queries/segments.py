"""Customer segmentation queries and clustering evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from basketlens.operators.clustering import dbscan as density
from basketlens.operators.clustering import scores
from basketlens.operators.clustering.kmeans import fit_kmeans
from basketlens.operators.clustering.profiles import (
    category_mix,
    density_map,
    name_segments,
    value_profiles,
)
from basketlens.operators.clustering.saved_model import SegmentModel
from basketlens.operators.clustering.selection import (
    CLUSTER_COUNTS,
    SelectionResult,
    compute_elbow_curve,
    sweep_cluster_counts,
)
from basketlens.operators.clustering.silhouette import (
    Silhouette,
    estimated_silhouettes,
    exact_silhouettes,
)
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.history import split_by_recency
from basketlens.operators.features.preferences import build_preference_features
from basketlens.operators.features.scaling import standardize
from basketlens.operators.features.value import select_complete_features
from basketlens.plans.preference_analysis import (
    CLUSTERS,
    cluster_customers,
    build_demographic_points,
)
from basketlens.plans.value_analysis import (
    MODEL_FOLDER,
    compare_segments,
    fit_value_segments,
    compute_inlier_metrics,
    fit_value_space,
)
from basketlens.queries.points import (
    load_complete_value_features,
    load_preference_points,
    load_reduced_points,
    load_value_points,
)
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables

# Inclusive lower bounds on purchase frequency for bands 1 and 2.
BAND_LOWER_BOUNDS = (2, 10)
MODEL_AGE_DAYS = 90
MAX_CLUSTERS = max(CLUSTER_COUNTS)


def kmeans_segments(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Run K-means (k=3 by default) on RFM and category preferences and add the Davies-Bouldin index."""
    assignments = cluster_customers(load_preference_points(spark, data_dir), clusters)
    score_col = lit(scores.davies_bouldin(assignments)).alias("davies_bouldin")
    return assignments.select(
        "customer_id", col("segment").alias("cluster_no"), score_col
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three preference clusters described, and named High-Spenders, Frequent Buyers and Occasional Shoppers."""
    assignments = cluster_customers(load_preference_points(spark, data_dir))
    return name_segments(assignments).withColumnRenamed("segment", "cluster_no")


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each preference cluster's category mix with that of all customers."""
    features = build_preference_features(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )
    assignments = cluster_customers(standardize(features.points))
    return category_mix(assignments, features.categories).withColumnRenamed(
        "segment", "cluster_no"
    )


def segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per grid cell of the first two principal components, for plotting the preference clusters."""
    features = build_preference_features(
        tables.transactions(spark, data_dir), tables.products(spark, data_dir)
    )
    assignments = cluster_customers(standardize(features.points))
    return density_map(assignments, len(features.names)).withColumnRenamed(
        "segment", "cluster_no"
    )


def demographic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three K-means clusters by purchase behaviour, region and tenure."""
    points = standardize(
        build_demographic_points(tables.read_shop_tables(spark, data_dir))
    )
    assignments = fit_kmeans(points, CLUSTERS).members
    return assignments.select(
        "customer_id", "region", "tenure_days", col("segment").alias("cluster_no")
    )


def kmeans_restarts(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Return value segments from the best of ten K-means runs, with its within-cluster sum of squares."""
    assignments = fit_kmeans(load_reduced_points(spark, data_dir), clusters).members
    [cluster_stats] = scores.describe_clusters(
        assignments.withColumn("labels", array("segment"))
    )
    cost_col = lit(cluster_stats.within_ss).alias("within_ss")
    return assignments.select(
        "customer_id", col("segment").alias("cluster_no"), cost_col
    )


def cluster_sweep(
    spark: SparkSession, data_dir: str, max_clusters: int = MAX_CLUSTERS
) -> DataFrame:
    """Score K-means value segments on three metrics for k from 2 to ``max_clusters`` and select the best k."""
    return sweep_cluster_counts(
        load_reduced_points(spark, data_dir), range(2, max_clusters + 1)
    )


def cluster_sweep_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep K-means value segments for k from 2 to 10, estimating only silhouettes to handle millions of customers."""
    return sweep_cluster_counts(load_reduced_points(spark, data_dir), exact=False)


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the K-means cost for two to ten value segments and find the elbow point."""
    return compute_elbow_curve(load_reduced_points(spark, data_dir))


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers in the value feature space with DBSCAN. Noise points get segment -1."""
    customers = load_complete_value_features(spark, data_dir)
    feature_space, points = fit_value_space(customers)
    if not feature_space.projection.axes:
        # Zero-variance features have no principal components, so map all customers to the same point.
        points = customers.select("customer_id", array(lit(0.0)).alias("vector"))
    return density.dbscan(points).drop("vector")


def auto_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign value segments using K-means at its best k or DBSCAN, whichever has the higher silhouette score."""
    _, selection = fit_value_segments(load_complete_value_features(spark, data_dir))
    return _with_model_selection_columns(selection)


def fixed_k_segments(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Assign value segments using the better of DBSCAN and K-means with a fixed k."""
    _, selection = fit_value_segments(
        load_complete_value_features(spark, data_dir), clusters
    )
    return _with_model_selection_columns(selection)


def auto_segments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select K-means or DBSCAN by estimated silhouette to handle millions of customers. All are still labelled."""
    _, selection = fit_value_segments(
        load_complete_value_features(spark, data_dir), exact=False
    )
    return selection.segments.withColumns(
        {
            "chosen_model": lit(selection.method),
            "estimated_silhouette": lit(selection.silhouette),
        }
    )


def value_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue and mean value features of each segment from ``auto_segments_approx``."""
    customers = load_complete_value_features(spark, data_dir)
    _, selection = fit_value_segments(customers, exact=False)
    return value_profiles(customers.join(selection.segments, "customer_id"))


def apply_saved_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the best model as of 90 days ago, apply it to current data, and report new customers and segment changes."""
    model_path = f"{output_dir or new_scratch_path(spark, 'segments')}/{MODEL_FOLDER}"

    def fit_and_save() -> SelectionResult:
        train_transactions, _ = split_by_recency(
            tables.transactions(spark, data_dir), MODEL_AGE_DAYS
        )
        model, selection = fit_value_segments(
            select_complete_features(compute_inlier_metrics(train_transactions))
        )
        model.save(spark, model_path)
        return selection

    selection, current_customers = run_concurrently(
        spark, fit_and_save, lambda: load_complete_value_features(spark, data_dir)
    )
    current_segments = SegmentModel.load(spark, model_path).label(current_customers)
    return compare_segments(selection.segments, current_segments).withColumn(
        "chosen_model", lit(selection.method)
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Euclidean silhouette scores for the purchase-frequency bands."""
    banded_points = _assign_frequency_bands(spark, data_dir)
    return _build_band_silhouette_report(
        banded_points, *exact_silhouettes(banded_points)
    )


def silhouette_approx(
    spark: SparkSession, data_dir: str, sample_points: int | None = None
) -> DataFrame:
    """Estimate silhouette scores for the purchase-frequency bands without computing all pairwise distances."""
    banded_points = _assign_frequency_bands(spark, data_dir)
    return _build_band_silhouette_report(
        banded_points,
        *estimated_silhouettes(banded_points, sample_points=sample_points),
    )


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz index (variance ratio criterion) for the purchase-frequency bands."""
    [band_stats] = scores.describe_clusters(_assign_frequency_bands(spark, data_dir))
    return create_local_dataframe(
        spark,
        [
            (
                band_stats.points,
                len(band_stats.labels),
                band_stats.within_ss,
                band_stats.between_ss,
                band_stats.calinski_harabasz,
            )
        ],
        "customer_count BIGINT, band_count INT, within_ss DOUBLE, between_ss DOUBLE, calinski_harabasz DOUBLE",
    )


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index and each purchase-frequency band's overlap with its most similar band."""
    banded_points = _assign_frequency_bands(spark, data_dir)
    [band_stats] = scores.describe_clusters(banded_points)
    [overlap] = scores.measure_overlap(banded_points, [band_stats])
    rows = zip(
        band_stats.labels,
        band_stats.sizes.tolist(),
        overlap.scatters,
        overlap.worst_ratios,
    )
    return create_local_dataframe(
        spark,
        [(*row, overlap.davies_bouldin) for row in rows],
        "band INT, customer_count BIGINT, scatter DOUBLE, worst_ratio DOUBLE, davies_bouldin DOUBLE",
    )


def _with_model_selection_columns(selection: SelectionResult) -> DataFrame:
    return selection.segments.withColumns(
        {
            "chosen_model": lit(selection.method),
            "chosen_k": lit(selection.k),
            "kmeans_silhouette": lit(selection.kmeans_silhouette),
            "dbscan_silhouette": lit(selection.dbscan_silhouette),
        }
    )


def _assign_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    band = sum(
        (col("frequency") >= lower_bound).cast("int")
        for lower_bound in BAND_LOWER_BOUNDS
    )
    banded_points = load_value_points(spark, data_dir).select(
        "customer_id", "vector", band.alias("band")
    )
    return banded_points.withColumn("labels", array("band"))


def _build_band_silhouette_report(
    banded_points: DataFrame, silhouette_scores: Silhouette
) -> DataFrame:
    band_sizes = banded_points.groupBy("band").count().collect()
    return create_local_dataframe(
        banded_points.sparkSession,
        [
            (band, size, silhouette_scores.by_label[band], silhouette_scores.overall)
            for band, size in sorted(band_sizes)
        ],
        "band INT, customer_count BIGINT, band_silhouette DOUBLE, silhouette DOUBLE",
    )
