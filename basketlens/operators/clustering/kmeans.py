"""K-means that fits multiple cluster counts and restarts together.

Selecting k takes ninety fits. MLlib would scan the table for every iteration of every fit, and
its result depends on the partitioning. Here all active runs share one pass per iteration, and
the labels are reproducible on any Spark cluster.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, get, lit

from basketlens.functions.matrices import (
    group_sums,
    nearest_centres,
    squared_norms,
    to_matrix,
    to_vectors,
)
from basketlens.functions.vectors import array_literal
from basketlens.operators.clustering.seeding import Sites, init_centres
from basketlens.operators.common.small import sum_over_batches
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

log = logging.getLogger(__name__)

# The base random seed, the number of runs per k, and the iteration limit per run.
SEED = 42
RESTARTS = 10
MAX_ITERATIONS = 300

# A run has converged once at most this fraction of customers would be reassigned to another cluster.
TOLERANCE = 0.005

# The target number of site-centre comparisons per task in one pass, across all runs.
TASK_PAIRS = 10_000_000


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres and their segment labels."""

    centres: np.ndarray
    segments: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray) -> "KMeansModel":
        """Create a model with segments numbered in the order of ``centres``."""
        return cls(centres, np.arange(len(centres), dtype=np.int32))

    def label(self, points: DataFrame) -> DataFrame:
        """Add the ``segment`` of each point's nearest centre."""
        return points.withColumn("segment", get(predict_segments([self]), 0))


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model, its training points with their ``segment``, and the point count."""

    model: KMeansModel
    members: DataFrame
    size: int

    @classmethod
    def of(cls, model: KMeansModel, points: DataFrame) -> "KMeansFit":
        """Label and checkpoint the points, numbering the model's clusters from 0 by their lowest customer id."""
        k = len(model.centres)
        members, size, *min_ids = checkpoint_with_aggregates(
            KMeansModel.of(model.centres).label(points),
            "count(*)",
            *[
                f"min(if(segment = {cluster}, customer_id, NULL))"
                for cluster in range(k)
            ],
        )
        cluster_order = sorted(
            range(k), key=lambda cluster: (min_ids[cluster] is None, min_ids[cluster])
        )
        segments = np.argsort(cluster_order).astype(np.int32)
        members = members.withColumn(
            "segment", get(array_literal(segments.tolist(), "int"), "segment")
        )
        return cls(KMeansModel(model.centres, segments), members, size)


def predict_segments(models: Sequence[KMeansModel]) -> Column:
    """Return an array column with each model's predicted segment for the row's ``vector``."""

    @arrow_udf("ARRAY<INT>")
    def predict(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        return to_vectors(
            np.column_stack(
                [
                    model.segments[nearest_centres(points, model.centres)]
                    for model in models
                ]
            )
        )

    return predict("vector")


def fit_kmeans(
    points: DataFrame,
    k: int,
    restarts: int = RESTARTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> KMeansFit:
    """Fit K-means and return the lowest-cost restart, with clusters numbered by their lowest customer id.

    A run stops once the fraction of reassigned customers is at most ``tolerance``; 0 requires full convergence.
    """
    models = fit_each(Sites.of(points), [k], restarts, seed, max_iterations, tolerance)
    if k not in models:
        raise ValueError(
            f"K-means needs at least {k} distinct points for {k} clusters."
        )
    return KMeansFit.of(models[k], points)


def fit_each(
    sites: Sites,
    ks: Sequence[int],
    restarts: int = RESTARTS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> dict[int, KMeansModel]:
    """Return the lowest-cost model across restarts for each k that does not exceed the number of distinct points."""
    if min([restarts, max_iterations, *ks]) < 1:
        raise ValueError("K-means needs at least one cluster, one run and one step.")
    runs = [
        _LloydRun(centres, tolerance)
        for centres in init_centres(sites, ks, restarts, seed)
    ]
    _run_until_converged(_repartition_by_workload(sites, runs), runs, max_iterations)
    # Compare costs to ten significant digits so that ties are broken by run order.
    runs_by_cost_desc = sorted(
        reversed(runs), key=lambda run: -float(f"{run.cost:.9e}")
    )
    return dict(
        sorted(
            {
                len(run.result): KMeansModel.of(run.result) for run in runs_by_cost_desc
            }.items()
        )
    )


def refit_kmeans(
    points: DataFrame,
    model: KMeansModel,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> KMeansModel:
    """Refit on updated points, warm-starting from the model's centres and preserving its segment labels."""
    run = _LloydRun(model.centres, tolerance)
    _run_until_converged(
        points.select("vector", lit(1.0).alias("weight")), [run], max_iterations
    )
    return KMeansModel(run.centres, model.segments)


class _LloydRun:
    """One run of Lloyd's algorithm. ``result`` holds its latest centres that left no cluster empty."""

    def __init__(self, centres: np.ndarray, tolerance: float):
        self.centres = centres
        self.previous = None
        self.tolerance = tolerance
        self.result = centres
        self.cost = np.inf
        self.converged = False

    @property
    def slots(self) -> int:
        return 2 + len(self.centres) + self.centres.size

    def measure(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one batch's partial sums: reassigned weight, cost, and each cluster's weight and weighted offset."""
        k = len(self.centres)
        labels = nearest_centres(points, self.centres)
        reassigned = (
            weights
            if self.previous is None
            else weights[labels != nearest_centres(points, self.previous)]
        )
        offsets = points - self.centres.take(labels, axis=0)
        cost = weights @ squared_norms(offsets)
        offset_sums = group_sums(labels, offsets * weights[:, None], k)
        return np.concatenate(
            [
                [reassigned.sum(), cost],
                np.bincount(labels, weights, k),
                offset_sums.ravel(),
            ]
        )

    def advance(self, totals: np.ndarray) -> None:
        """Update each centre to its cluster's mean, unless the run has converged."""
        (reassigned, cost), sizes, offset_sums = np.split(
            totals, [2, 2 + len(self.centres)]
        )
        if reassigned <= self.tolerance * sizes.sum():
            # The current centres are the means of the previous iteration's clusters, so keep those assignments.
            self.converged = True
            return
        shifts = offset_sums.reshape(self.centres.shape) / np.maximum(sizes, 1)[:, None]
        if sizes.all():
            self.result, self.cost = self.centres, cost - sizes @ squared_norms(shifts)
        self.converged = np.allclose(shifts, 0, atol=1e-10)
        self.previous, self.centres = self.centres, self.centres + shifts


def _repartition_by_workload(sites: Sites, runs: Sequence[_LloydRun]) -> DataFrame:
    """Repartition the sites if the runs need more tasks. Spark sizes partitions by bytes, not by compute cost."""
    task_count = math.ceil(
        sites.count * sum(len(run.centres) for run in runs) / TASK_PAIRS
    )
    if task_count <= 1 or task_count <= sites.rows.rdd.getNumPartitions():
        return sites.rows
    return checkpoint(sites.rows.repartition(task_count, "vector"))


def _run_until_converged(
    sites: DataFrame, runs: Sequence[_LloydRun], max_iterations: int
) -> None:
    for iteration in range(1, max_iterations + 1):
        runs = [run for run in runs if not run.converged]
        if not runs:
            return
        log.info(
            "K-means pass %d over all points, for %d unfinished runs",
            iteration,
            len(runs),
        )
        _run_lloyd_iteration(sites, runs)
    if unconverged_count := sum(not run.converged for run in runs):
        log.warning(
            "%d K-means runs had not converged after %d steps.",
            unconverged_count,
            max_iterations,
        )


def _run_lloyd_iteration(sites: DataFrame, runs: Sequence[_LloydRun]) -> None:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["vector"])
        weights = batch["weight"].to_numpy()
        return np.concatenate([run.measure(points, weights) for run in runs])

    end_offsets = np.cumsum([run.slots for run in runs])
    totals = sum_over_batches(
        sites.select("vector", "weight"), aggregate_batch, end_offsets[-1]
    )
    for run, run_totals in zip(runs, np.split(totals, end_offsets[:-1])):
        run.advance(run_totals)
