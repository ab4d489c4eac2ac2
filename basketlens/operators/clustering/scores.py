"""Centroid-based cluster quality metrics, computed in two linear passes regardless of the number of labelings.

*Labelled points* have a ``vector`` and an array of integer ``labels``, one for each labeling that
is to be scored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    broadcast,
    collect_list,
    count,
    posexplode,
    sqrt,
    struct,
    var_pop,
)

from basketlens.functions.matrices import squared_norms
from basketlens.functions.vectors import squared_distance
from basketlens.operators.common.small import collect_bounded, create_local_dataframe

# The cluster limit across all labelings in one call, since their means and sizes are collected to the driver.
MAX_CLUSTERS = 50_000

# Distances between means below this fraction of the clusters' scatter are treated as rounding error.
_ZERO_DISTANCE_TOLERANCE = 1e-12


def can_be_scored(cluster_count: int, point_count: float) -> bool:
    """Return whether there are between 2 and n - 1 clusters, as required by metrics that compare clusters."""
    return 2 <= cluster_count < point_count


@dataclass(frozen=True)
class ClusterStats:
    """Cluster sizes and means for one labeling, sorted by label, and the within-cluster sum of squares."""

    labels: list[int]
    sizes: np.ndarray
    means: np.ndarray
    within_ss: float

    @property
    def points(self) -> int:
        """The number of points in all clusters."""
        return int(self.sizes.sum())

    @property
    def between_ss(self) -> float:
        """The between-cluster sum of squares, weighted by cluster size."""
        return float(
            self.sizes
            @ squared_norms(self.means - self.sizes @ self.means / max(self.points, 1))
        )

    @property
    def calinski_harabasz(self) -> float | None:
        """The ratio of between-cluster to within-cluster dispersion, each per degree of freedom; higher is better."""
        k = len(self.labels)
        if not can_be_scored(k, self.points):
            return None
        return (
            (self.between_ss / (k - 1)) / (self.within_ss / (self.points - k))
            if self.within_ss
            else 1.0
        )


@dataclass(frozen=True)
class ClusterOverlap:
    """Each cluster's scatter (mean distance to its centroid) and highest similarity ratio to another cluster."""

    scatters: list[float]
    worst_ratios: list[float | None]

    @property
    def davies_bouldin(self) -> float | None:
        """The mean of each cluster's highest similarity ratio; lower is better."""
        return (
            float(np.mean(self.worst_ratios))
            if self.worst_ratios and None not in self.worst_ratios
            else None
        )


def describe_clusters(
    labelled: DataFrame, labeling_count: int = 1
) -> list[ClusterStats]:
    """Compute the cluster sizes, means and within-cluster sum of squares for each labeling."""
    per_cluster = (
        _explode_labels(labelled)
        .select("labeling", "label", posexplode("vector").alias("position", "value"))
        .groupBy("labeling", "label", "position")
        .agg(
            count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .groupBy("labeling", "label", "size")
        .agg(
            array_sort(collect_list(struct("position", "mean")))["mean"].alias("mean"),
            F.sum("variance").alias("variance"),
        )
    )
    cluster_rows = collect_bounded(per_cluster, MAX_CLUSTERS, "clusters")
    return [
        ClusterStats(
            [row.label for row in rows],
            np.array([row.size for row in rows], dtype=np.int64),
            np.array([row.mean for row in rows]) if rows else np.empty((0, 0)),
            float(sum(row.size * row.variance for row in rows)),
        )
        for rows in (
            [row for row in cluster_rows if row.labeling == labeling]
            for labeling in range(labeling_count)
        )
    ]


def measure_overlap(
    labelled: DataFrame, cluster_stats: Sequence[ClusterStats]
) -> list[ClusterOverlap]:
    """Compute the Davies-Bouldin terms for each labeling, given the output of ``describe_clusters``."""
    means = create_local_dataframe(
        labelled.sparkSession,
        [
            (labeling, label, mean.tolist())
            for labeling, stats in enumerate(cluster_stats)
            for label, mean in zip(stats.labels, stats.means)
        ],
        "labeling INT, label INT, mean ARRAY<DOUBLE>",
    )
    per_cluster = (
        _explode_labels(labelled)
        .join(broadcast(means), ["labeling", "label"])
        .groupBy("labeling", "label")
        .agg(
            avg(
                sqrt(
                    squared_distance("vector", "mean", cluster_stats[0].means.shape[1])
                )
            )
        )
    )
    scatters = {
        (labeling, label): scatter for labeling, label, scatter in per_cluster.collect()
    }
    return [
        _compute_overlap(
            stats, np.array([scatters[labeling, label] for label in stats.labels])
        )
        for labeling, stats in enumerate(cluster_stats)
    ]


def davies_bouldin(points: DataFrame, label_col: str = "segment") -> float | None:
    """Compute the Davies-Bouldin index for the cluster labels in ``label_col``."""
    labelled = points.select("vector", array(label_col).alias("labels"))
    [overlap] = measure_overlap(labelled, describe_clusters(labelled))
    return overlap.davies_bouldin


def _explode_labels(labelled: DataFrame) -> DataFrame:
    return labelled.select("vector", posexplode("labels").alias("labeling", "label"))


def _compute_overlap(stats: ClusterStats, scatters: np.ndarray) -> ClusterOverlap:
    def compute_max_ratio(mean: np.ndarray, scatter: float) -> float | None:
        if not can_be_scored(len(scatters), stats.points):
            return None
        scatter_sums = scatter + scatters
        distances = np.sqrt(squared_norms(stats.means - mean))
        is_separated = distances > _ZERO_DISTANCE_TOLERANCE * scatter_sums
        return float(
            (scatter_sums[is_separated] / distances[is_separated]).max(initial=0.0)
        )

    return ClusterOverlap(
        scatters.tolist(),
        [compute_max_ratio(*cluster) for cluster in zip(stats.means, scatters)],
    )
