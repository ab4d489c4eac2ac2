"""Centre initialization for K-means.

Uses k-means|| (Bahmani et al., VLDB 2012) for all input sizes. A few passes sample candidates from all
points, weighted by squared distance to earlier candidates. A final pass computes the total weight and mean
of the points nearest to each candidate. Each run is then seeded with k-means++ and refined on this weighted
summary, which covers every point. Runs therefore start near an optimum and need few passes over the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    lit,
    log1p,
    struct,
    try_divide,
)

from basketlens.functions.matrices import (
    group_sums,
    nearest_centres,
    squared_norms,
    to_matrix,
)
from basketlens.functions.numeric import uniform
from basketlens.operators.common.small import sum_over_batches
from basketlens.runtime.workspace import checkpoint_with_aggregates

# The number of candidates to sample in each pass.
DRAWS = (64, 1_000, 1_000)

_MAX_REFINEMENT_ITERATIONS = 100


@dataclass(frozen=True)
class Sites:
    """Deduplicated points (sites) as ``(vector, weight, ticket)``, with the distinct and total point counts.

    ``weight`` is the number of customers at a site, and ``ticket`` is its hash key for deterministic sampling.
    """

    rows: DataFrame
    count: int
    points: int

    @classmethod
    def of(cls, points: DataFrame) -> "Sites":
        """Deduplicate the points at single precision and checkpoint the result.

        Single precision is sufficient for fitting, and lets duplicates match even if their monetary
        totals were summed in a different order.
        """
        sites = points.groupBy(
            expr("CAST(CAST(vector AS ARRAY<FLOAT>) AS ARRAY<DOUBLE>) AS vector")
        ).agg(
            expr("double(count(*)) AS weight"),
            expr("min(xxhash64(customer_id)) AS ticket"),
        )
        return cls(
            *checkpoint_with_aggregates(
                sites, "count(*)", "coalesce(sum(bigint(weight)), 0)"
            )
        )


def init_centres(
    sites: Sites, ks: Sequence[int], restarts: int, seed: int
) -> list[np.ndarray]:
    """Return ``restarts`` sets of initial centres for each k that does not exceed the number of sites.

    The result depends only on the sites and the seed, not on how the table is partitioned.
    """
    runs = [(k, restart) for k in ks if k <= sites.count for restart in range(restarts)]
    if not runs:
        return []
    candidates = None
    for pass_index, sample_size in enumerate(DRAWS):
        sample = _sample_candidates(
            sites.rows,
            candidates,
            max(sample_size, *ks),
            struct("ticket", lit(seed), lit(pass_index)),
        )
        if len(sample):
            candidates = (
                to_matrix(sample)
                if candidates is None
                else np.vstack([candidates, to_matrix(sample)])
            )
    points, weights = _summarize_candidates(sites.rows, candidates)
    initial_centres = [
        _kmeans_plus_plus(points, weights, k, np.random.default_rng([seed, k, restart]))
        for k, restart in runs
    ]
    return [_refine_centres(points, weights, centres) for centres in initial_centres]


def _sample_candidates(
    sites: DataFrame, candidates: np.ndarray | None, count: int, lot: Column
) -> pa.ChunkedArray:
    """Sample without replacement by weight times squared distance, using exponential sort keys seeded by ``lot``."""

    @arrow_udf("DOUBLE")
    def min_squared_distance(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        return pa.array(
            squared_norms(points - candidates[nearest_centres(points, candidates)])
        )

    rate = (
        col("weight")
        if candidates is None
        else col("weight") * min_squared_distance("vector")
    )
    keyed_sites = sites.select(
        "vector", try_divide(-log1p(-uniform(lot)), rate).alias("time")
    )
    return (
        keyed_sites.orderBy(asc_nulls_last("time"))
        .limit(count)
        .toArrow()
        .drop_null()["vector"]
    )


def _summarize_candidates(
    sites: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and total weight of the sites nearest to each candidate."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        nearest = nearest_centres(points, candidates)
        contributions = np.column_stack(
            [weights, (points - candidates[nearest]) * weights[:, None]]
        )
        return group_sums(nearest, contributions, len(candidates)).ravel()

    totals = sum_over_batches(
        sites.select("vector", "weight"),
        aggregate_batch,
        candidates.size + len(candidates),
    )
    totals = totals.reshape(len(candidates), -1)
    weights = np.maximum(totals[:, 0], 1)
    # Round to single precision to remove differences caused by the summation order across tasks.
    return (candidates + totals[:, 1:] / weights[:, None]).astype(np.float32).astype(
        float
    ), weights


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select centres with greedy k-means++: sample a few candidates by squared distance and keep the best each time."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    sq_dists = squared_norms(points - points[centre_indices[0]])
    while len(centre_indices) < k:
        candidates = rng.choice(
            len(points),
            2 + int(math.log(k)),
            p=weights * sq_dists / (weights @ sq_dists),
        )
        candidate_sq_dists = [
            np.minimum(sq_dists, squared_norms(points - points[index]))
            for index in candidates
        ]
        best = np.argmin([weights @ dists for dists in candidate_sq_dists])
        centre_indices.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
    return points[centre_indices]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd iterations until assignments are stable, stopping before any update that would empty a cluster."""
    weighted_points = points * weights[:, None]
    labels = nearest_centres(points, centres)
    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        sizes = np.bincount(labels, weights, len(centres))
        if not sizes.all():
            break
        means = group_sums(labels, weighted_points, len(centres)) / sizes[:, None]
        previous_labels = labels
        labels = nearest_centres(points, means)
        if np.bincount(labels, minlength=len(centres)).all():
            centres = means
        if np.array_equal(previous_labels, labels):
            break
    return centres
