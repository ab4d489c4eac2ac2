"""Silhouette score (Rousseeuw, 1987) using Euclidean distance; MLlib's evaluator uses squared distance.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean intra-cluster distance and ``b``
is its mean distance to the nearest other cluster. This needs all pairwise distances, so the exact
score takes quadratic time. Each task compares two bounded partitions of the points, reuses each
distance for both points and all labelings, and emits only sums per point and cluster. Beyond a few
million customers, use ``estimated_silhouettes``, which costs two scans plus a fixed amount of work.

A *site* is a deduplicated ``(vector, labels)`` row that carries the total weight of its duplicates.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    try_divide,
)

from basketlens.functions.matrices import (
    distances_in_strips,
    row_slices,
    to_matrix,
    to_vectors,
)
from basketlens.functions.numeric import uniform
from basketlens.operators.clustering.scores import MAX_CLUSTERS, can_be_scored
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.small import collect_bounded
from basketlens.operators.spatial.blocks import (
    compare_partition_pairs,
    choose_self_join_partition_count,
)
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

log = logging.getLogger(__name__)

# Above this many distinct points, the exact score takes hours of CPU time.
_LARGE_INPUT_THRESHOLD = 2_000_000

# Per-partition limits on the number of points and of (point, cluster) distance sums.
HELD_POINTS = 500_000
_MAX_IN_MEMORY_SUMS = 12_000_000
_CHUNK_POINTS = 256

# Each row holds a batch of sites, keyed by its first site ID, and their distance sums to the clusters of one
# partition. Labels and weights are emitted only once, with the sums against the batch's own partition.
_PARTIAL_SUMS_SCHEMA = (
    "site BIGINT, labels ARRAY<BIGINT>, weights ARRAY<DOUBLE>, "
    "slots ARRAY<BIGINT>, columns ARRAY<BIGINT>, sums ARRAY<DOUBLE>"
)

# Sample sizes. Scores lie between -1 and 1 and rarely deviate by more than 0.4, which puts the
# standard errors near 0.003 overall and 0.01 per cluster.
SAMPLE_POINTS = 16_000
SAMPLE_PER_CLUSTER = 2_000
_ESTIMATE_DECIMALS = 6


@dataclass(frozen=True)
class Silhouette:
    """Mean scores of one labeling, overall and by label; None unless it has 2 to n - 1 clusters."""

    overall: float | None
    by_label: dict[int, float | None]

    def rounded(self, decimals: int) -> "Silhouette":
        """Round the scores to remove floating-point noise caused by summation order."""
        if self.overall is None:
            return self
        by_label = {
            label: round(score, decimals) for label, score in self.by_label.items()
        }
        return Silhouette(round(self.overall, decimals), by_label)


def exact_silhouettes(labelled: DataFrame, labelings: int = 1) -> list[Silhouette]:
    """Compute the exact silhouette for each labeling of the ``(vector, labels)`` points."""
    return _weighted_silhouettes(labelled.withColumn("weight", lit(1.0)), labelings)


def estimated_silhouettes(
    labelled: DataFrame, labelings: int = 1, sample_points: int | None = None
) -> list[Silhouette]:
    """Estimate the silhouettes from a bounded, weighted sample, drawn deterministically by customer ID.

    The sample is stratified by label combination, with a quota per stratum so that small clusters are
    represented. Outlying points contribute most to mean distances and are oversampled. ``sample_points``
    overrides the default ``SAMPLE_POINTS``.
    """
    sample_points = sample_points or SAMPLE_POINTS
    points = labelled.withColumn(
        "remoteness", expr("aggregate(vector, 0D, (squares, x) -> squares + x * x)")
    )
    strata, point_count, stratum_count = checkpoint_with_aggregates(
        points.groupBy("labels").agg(
            count("*").alias("size"), avg("remoteness").alias("usual")
        ),
        "sum(size)",
        "count(*)",
    )
    quota = min(SAMPLE_PER_CLUSTER, max(sample_points / max(stratum_count, 1), 20))
    base_rate = greatest(lit(sample_points / (point_count or 1)), quota / col("size"))
    probability = least(
        base_rate * greatest(try_divide("remoteness", "usual"), lit(1.0)), lit(1.0)
    )
    sample = salted_join(points, strata, "labels", lookup_rows=stratum_count).filter(
        uniform("customer_id") < probability
    )
    estimates = _weighted_silhouettes(
        sample.withColumn("weight", 1 / probability), labelings
    )
    return [estimate.rounded(_ESTIMATE_DECIMALS) for estimate in estimates]


@dataclass(frozen=True)
class _ClusterIndex:
    """Flat index of the clusters of all labelings. A cluster's position in the index is its *slot*."""

    labelings: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def slots_of(self, labeling: int) -> np.ndarray:
        return np.flatnonzero(self.labelings == labeling)

    def slots(self, labels: np.ndarray) -> np.ndarray:
        """Look up the slots for a label matrix with one column per labeling."""
        slot_ranges = map(self.slots_of, range(labels.shape[1]))
        slot_columns = [
            slots[np.searchsorted(self.labels[slots], column)]
            for slots, column in zip(slot_ranges, labels.T)
        ]
        return np.column_stack(slot_columns)

    def partial_sums(
        self, sites: pa.Table, other_sites: pa.Table | None, shares: int
    ) -> Iterator[pa.RecordBatch]:
        """Compute distance sums between two partitions, or within one if ``other_sites`` is None."""
        left = _Share(sites, self)
        right = left if other_sites is None else _Share(other_sites, self)
        left_sums = np.zeros((len(left.sites), right.width))
        right_sums = np.zeros((len(right.sites), left.width))
        distances_to = distances_in_strips(left.points, _CHUNK_POINTS)
        for right_rows, right_groups, right_columns in right.strips:
            for (rows, distances), (_, groups, columns) in zip(
                distances_to(right.points[right_rows]), left.strips
            ):
                left_sums[rows] += np.dot(distances @ right_groups, right_columns)
                if other_sites is not None:
                    right_sums[right_rows] += np.dot(distances.T @ groups, columns)

        sums_per_site = shares * len(self.labels)
        batches = left.runs(left_sums, right, sums_per_site)
        return (
            batches
            if other_sites is None
            else chain(batches, right.runs(right_sums, left, sums_per_site))
        )

    def score_totals(self, run: pa.Table) -> pa.Table:
        """Merge a site batch's partial sums from all partitions and return its weighted score total per slot."""
        weights, labels = (
            run[name].combine_chunks().flatten().to_numpy()
            for name in ("weights", "labels")
        )
        sums = np.zeros((len(weights), len(self.labels)))
        totals = np.zeros(len(self.labels))
        for row in zip(run["slots"], run["columns"], run["sums"]):
            slots, columns, partition_sums = (field.values.to_numpy() for field in row)
            sums[:, slots] += partition_sums.reshape(len(weights), -1)[:, columns]
        for labeling, assigned in enumerate(
            self.slots(labels.reshape(len(weights), -1)).T
        ):
            clusters = self.slots_of(labeling)
            peer_weight = self.weights[assigned] - 1
            if len(clusters) < 2:
                continue
            a = sums[np.arange(len(assigned)), assigned] / np.where(
                peer_weight > 0, peer_weight, 1
            )
            b = np.where(
                clusters == assigned[:, None],
                np.inf,
                sums[:, clusters] / self.weights[clusters],
            ).min(axis=1)
            scores = np.divide(
                b - a,
                np.maximum(a, b),
                out=np.zeros(len(assigned)),
                where=(peer_weight > 0) & (a + b > 0),
            )
            totals += np.bincount(assigned, weights * scores, len(totals))
        return pa.table({"slot": np.arange(len(totals)), "total": totals})


class _Share:
    """A partition of sites, grouped by label combination and sorted so that every task sees the same order.

    Slots with the same members in this partition have identical distance sums, so they share one *column* of sums.
    """

    def __init__(self, sites: pa.Table, cluster_index: _ClusterIndex):
        sites = sites.take(
            np.lexsort([sites["site"].to_numpy(), *to_matrix(sites["labels"]).T])
        )
        self.sites = sites["site"].to_numpy()
        self.weights = sites["weight"].to_numpy()
        self.points = to_matrix(sites["vector"])
        self.labels = to_matrix(sites["labels"]).astype(np.int64)

        is_group_start = np.append(
            True, (self.labels[1:] != self.labels[:-1]).any(axis=1)
        )
        group_ids = np.cumsum(is_group_start) - 1
        group_slots = cluster_index.slots(self.labels[is_group_start])
        self.slots = np.unique(group_slots)
        membership = np.zeros((len(self.slots), len(group_slots)), dtype=bool)
        membership[
            np.searchsorted(self.slots, group_slots.T), np.arange(len(group_slots))
        ] = True
        patterns = membership.view(f"V{len(group_slots)}").ravel()
        _, unique_indices, self.columns = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        self.width = len(unique_indices)
        group_to_columns = membership[unique_indices].T.astype(float, order="C")

        # Pre-aggregate distances by label group, unless a chunk has more groups than there are columns.
        self.strips, identity = [], np.eye(min(self.width, _CHUNK_POINTS))
        for rows in (
            slice(start, start + _CHUNK_POINTS)
            for start in range(0, len(sites), _CHUNK_POINTS)
        ):
            first_group, last_group = group_ids[rows][[0, -1]]
            group_weights = (
                group_ids[rows, None] == np.arange(first_group, last_group + 1)
            ) * self.weights[rows, None]
            mapping = group_to_columns[first_group : last_group + 1]
            factors = (
                (group_weights, mapping)
                if len(mapping) <= self.width
                else (group_weights @ mapping, identity)
            )
            self.strips.append((rows, *factors))

    def runs(
        self, sums: np.ndarray, other: "_Share", sums_per_site: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the sums against ``other``, batched so that one task can hold a batch's sums for all partitions."""
        for rows in row_slices(len(sums), sums_per_site):
            metadata_rows = rows if other is self else slice(0)
            arrays = {
                "labels": self.labels[metadata_rows],
                "weights": self.weights[metadata_rows],
                "slots": other.slots,
                "columns": other.columns,
                "sums": sums[rows],
            }
            flattened = {
                name: to_vectors(array.reshape(1, -1)) for name, array in arrays.items()
            }
            yield pa.record_batch({"site": self.sites[rows][:1], **flattened})


def _weighted_silhouettes(points: DataFrame, labelings: int) -> list[Silhouette]:
    sites = points.groupBy("vector", "labels").agg(F.sum("weight").alias("weight"))
    sites = checkpoint(sites.withColumn("site", monotonically_increasing_id()))
    cluster_stats = (
        sites.select(posexplode("labels").alias("labeling", "label"), "weight")
        .groupBy("labeling", "label")
        .agg(F.sum("weight").alias("weight"), count("*").alias("sites"))
    )
    clusters = collect_bounded(cluster_stats, MAX_CLUSTERS, "clusters")
    if not clusters:
        return [Silhouette(None, {})] * labelings
    *columns, site_counts = map(np.array, zip(*clusters))
    cluster_index = _ClusterIndex(*columns)
    totals = _sum_scores_by_cluster(
        sites, int(site_counts.sum()) // labelings, cluster_index
    )

    def build_silhouette(slots: np.ndarray) -> Silhouette:
        labels = cluster_index.labels[slots].tolist()
        weights = cluster_index.weights[slots]
        if not can_be_scored(len(slots), weights.sum()):
            return Silhouette(None, dict.fromkeys(labels))
        by_label = dict(zip(labels, (totals[slots] / weights).tolist()))
        return Silhouette(float(totals[slots].sum() / weights.sum()), by_label)

    return [
        build_silhouette(cluster_index.slots_of(labeling))
        for labeling in range(labelings)
    ]


def _sum_scores_by_cluster(
    sites: DataFrame, site_count: int, cluster_index: _ClusterIndex
) -> np.ndarray:
    if site_count > _LARGE_INPUT_THRESHOLD:
        log.warning(
            "An exact silhouette takes %.0e distances here; consider estimating it.",
            site_count**2,
        )
    num_partitions = choose_self_join_partition_count(
        sites,
        site_count,
        min(HELD_POINTS, _MAX_IN_MEMORY_SUMS // len(cluster_index.labels)),
    )
    sort_keys = {"kind": col("labels"), "place": col("site")}
    sum_distances = partial(cluster_index.partial_sums, shares=num_partitions)
    sums = compare_partition_pairs(
        sites.withColumns(sort_keys),
        num_partitions,
        sum_distances,
        _PARTIAL_SUMS_SCHEMA,
        list(sort_keys),
    )

    def score_batch(run: pa.Table) -> pa.Table:
        return cluster_index.score_totals(run)

    # The partial sums grow faster than the site count, so aggregate them with as many tasks as produced them.
    batches = sums.repartition(math.comb(num_partitions + 1, 2), "site").groupBy("site")
    totals = batches.applyInArrow(score_batch, "slot BIGINT, total DOUBLE")
    return np.array(
        [
            total
            for _, total in sorted(totals.groupBy("slot").agg(F.sum("total")).collect())
        ]
    )
