"""Model selection: choosing the number of segments, and choosing between K-means and DBSCAN."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from basketlens.operators.clustering.dbscan import (
    MIN_NEIGHBOURS,
    RADIUS,
    DensityModel,
    dbscan,
)
from basketlens.operators.clustering.kmeans import (
    KMeansFit,
    KMeansModel,
    fit_each,
    predict_segments,
)
from basketlens.operators.clustering.scores import (
    ClusterStats,
    ClusterOverlap,
    describe_clusters,
    measure_overlap,
)
from basketlens.operators.clustering.seeding import Sites
from basketlens.operators.clustering.silhouette import (
    estimated_silhouettes,
    exact_silhouettes,
)
from basketlens.operators.common.small import create_local_dataframe
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint

CLUSTER_COUNTS = range(2, 11)

# The fallback silhouette for a labeling that cannot be scored.
_UNDEFINED_SILHOUETTE = -1.0

# Silhouettes are rounded so that two labelings with the same clusters tie exactly.
_SILHOUETTE_DECIMALS = 12


@dataclass(frozen=True)
class SelectionResult:
    """The selected model (DBSCAN or K-means at its best k) and its ``(customer_id, segment)`` labels."""

    model: KMeansModel | DensityModel
    segments: DataFrame
    k: int
    kmeans_silhouette: float
    dbscan_silhouette: float

    @property
    def method(self) -> str:
        """The selected algorithm: ``"kmeans"`` or ``"dbscan"``."""
        return "kmeans" if isinstance(self.model, KMeansModel) else "dbscan"

    @property
    def silhouette(self) -> float:
        """The silhouette score of the selected model."""
        return max(self.kmeans_silhouette, self.dbscan_silhouette)


def sweep_cluster_counts(
    points: DataFrame, ks: Sequence[int] = CLUSTER_COUNTS, exact: bool = True
) -> DataFrame:
    """Return the cost and three quality metrics of the best fit per k, flagging the first with the highest silhouette.

    With ``exact=False`` the silhouettes are estimated, and the other metrics remain exact.
    """
    spark = points.sparkSession
    models = _fit_candidates(points, ks)
    rows = []
    if models:
        labelled = checkpoint(
            points.withColumn("labels", predict_segments(list(models.values())))
        )

        def compute_centroid_metrics() -> (
            tuple[list[ClusterStats], list[ClusterOverlap]]
        ):
            cluster_stats = describe_clusters(labelled, len(models))
            return cluster_stats, measure_overlap(labelled, cluster_stats)

        (cluster_stats, overlaps), silhouettes = run_concurrently(
            spark,
            compute_centroid_metrics,
            lambda: _compute_silhouette_scores(labelled, len(models), exact),
        )
        best_k = list(models)[silhouettes.index(max(silhouettes))]
        rows = [
            (
                k,
                stats.within_ss,
                silhouette,
                stats.calinski_harabasz,
                overlap.davies_bouldin,
                k == best_k,
            )
            for k, stats, silhouette, overlap in zip(
                models, cluster_stats, silhouettes, overlaps
            )
        ]
    return create_local_dataframe(
        spark,
        rows,
        "k INT, within_ss DOUBLE, silhouette DOUBLE, calinski_harabasz DOUBLE, davies_bouldin DOUBLE, is_best BOOLEAN",
    )


def compute_elbow_curve(
    points: DataFrame, ks: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return the best cost and its second difference (``bend``) per k. The elbow is the first k that maximizes it."""
    models = _fit_candidates(points, ks)
    costs = {}
    if models:
        labelled = points.select(
            "vector", predict_segments(list(models.values())).alias("labels")
        )
        costs = {
            k: stats.within_ss
            for k, stats in zip(models, describe_clusters(labelled, len(models)))
        }
    second_diffs = {
        k: costs[k - 1] - 2 * costs[k] + costs[k + 1]
        for k in costs
        if k - 1 in costs and k + 1 in costs
    }
    elbow_k = max(second_diffs, key=second_diffs.get, default=None)
    rows = [(k, cost, second_diffs.get(k), k == elbow_k) for k, cost in costs.items()]
    return create_local_dataframe(
        points.sparkSession,
        rows,
        "k INT, within_ss DOUBLE, bend DOUBLE, is_elbow BOOLEAN",
    )


def select_best_clustering(
    points: DataFrame,
    ks: Sequence[int] = CLUSTER_COUNTS,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
    exact: bool = True,
) -> SelectionResult:
    """Fit K-means for every k and DBSCAN, score all labelings in one pass, and select the highest silhouette.

    Noise is scored as one ordinary cluster, and ties go to DBSCAN. With ``exact=False`` the
    silhouettes are estimated, which avoids the only quadratic step.
    """
    models, dbscan_df = run_concurrently(
        points.sparkSession,
        lambda: _fit_candidates(points, ks),
        lambda: dbscan(points, radius, min_neighbours),
    )
    if not models or (
        max(models) < 3 and points.select("vector").distinct().count() < 3
    ):
        raise ValueError(
            "Segmenting needs at least three distinct points, and more points than clusters."
        )

    labels = array_append(predict_segments(list(models.values())), col("segment"))
    *kmeans_scores, dbscan_score = _compute_silhouette_scores(
        dbscan_df.withColumn("labels", labels), len(models) + 1, exact
    )
    kmeans_score = max(kmeans_scores)
    k = list(models)[kmeans_scores.index(kmeans_score)]

    if kmeans_score > dbscan_score:
        fit = KMeansFit.of(models[k], dbscan_df.select("customer_id", "vector"))
        model, segments = fit.model, fit.members
    else:
        model = DensityModel(
            dbscan_df.filter(col("point_kind") == "core").drop("point_kind"), radius
        )
        segments = dbscan_df
    return SelectionResult(
        model, segments.select("customer_id", "segment"), k, kmeans_score, dbscan_score
    )


def _fit_candidates(points: DataFrame, ks: Sequence[int]) -> dict[int, KMeansModel]:
    sites = Sites.of(points)
    return fit_each(sites, [k for k in ks if k < sites.points])


def _compute_silhouette_scores(
    labelled: DataFrame, labeling_count: int, exact: bool
) -> list[float]:
    silhouettes = (exact_silhouettes if exact else estimated_silhouettes)(
        labelled, labeling_count
    )
    return [
        (
            _UNDEFINED_SILHOUETTE
            if score.overall is None
            else round(score.overall, _SILHOUETTE_DECIMALS)
        )
        for score in silhouettes
    ]
