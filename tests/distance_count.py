"""Helpers for counting per-task distance computations in exact silhouette scoring."""

from collections import Counter

from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from basketlens.functions.matrices import distances_in_strips
from basketlens.operators.clustering import silhouette
from basketlens.operators.spatial import blocks


def count_distances(spark, monkeypatch, points_per_task: int) -> Counter:
    """Instrument silhouette scoring and return a live counter of the distances computed by each task."""
    accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def instrumented_distances_in_strips(points, strip_height):
        distances_to = distances_in_strips(points, strip_height)

        def instrumented_distances_to(other_points):
            accumulator.add(
                Counter(
                    {TaskContext.get().taskAttemptId(): len(points) * len(other_points)}
                )
            )
            return distances_to(other_points)

        return instrumented_distances_to

    monkeypatch.setattr(
        silhouette, "distances_in_strips", instrumented_distances_in_strips
    )
    monkeypatch.setattr(blocks, "POINTS_PER_TASK", points_per_task)
    return accumulator.value


def count_work(spark, monkeypatch, target, method_name: str, cost_fn) -> Counter:
    """Instrument a method and return a live counter that sums ``cost_fn(*args)`` over each task's calls."""
    accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    original = getattr(target, method_name)

    def wrapper(*args):
        accumulator.add(Counter({TaskContext.get().taskAttemptId(): cost_fn(*args)}))
        return original(*args)

    monkeypatch.setattr(target, method_name, wrapper)
    return accumulator.value


def assert_bounded_task_work(distances_per_task: Counter, n_points: int) -> None:
    """Assert that at most 65% of all ordered pairs were computed and that no task exceeded its limit."""
    assert sum(distances_per_task.values()) <= 0.65 * n_points**2
    assert max(distances_per_task.values()) <= blocks.POINTS_PER_TASK * n_points
