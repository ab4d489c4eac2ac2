"""Test exact silhouette scores when pairwise distances are partitioned across more tasks than cores."""

from functools import partial

import numpy as np
import pytest

from basketlens.operators.clustering import silhouette
from basketlens.operators.spatial import blocks
from basketlens.queries import segments
from tests import brute_force
from tests.distance_count import assert_bounded_task_work, count_distances, count_work
from tests.shops import create_points_df


def test_pairs_per_task_grow_at_most_linearly(spark):
    for num_points in (70_000, 700_000, 4_000_000, 40_000_000):
        grid_rows, grid_cols = blocks.plan_pair_grid(
            spark.range(0), num_points, silhouette.HELD_POINTS
        )
        assert num_points**2 / (grid_rows * grid_cols) <= min(4_000 * num_points, 2e10)
        assert num_points / grid_rows <= silhouette.HELD_POINTS


def test_silhouettes_aggregate_across_partitions(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(blocks, "POINTS_PER_TASK", 8)
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.normal(size=(300, 3)), np.ones((40, 3))])
    labels = np.column_stack([vectors[:, 0] > 0, rng.integers(-1, 5, len(vectors))])
    labels[7, 1] = 9
    points_df = create_points_df(spark, vectors, labels=labels.tolist())

    for actual, labeling in zip(
        silhouette.exact_silhouettes(points_df, 2), labels.T, strict=True
    ):
        scores = brute_force.silhouette_scores(vectors, labeling)
        assert actual.overall == pytest.approx(scores.mean(), abs=1e-9)
        expected_by_label = {
            label: scores[labeling == label].mean() for label in labeling
        }
        assert actual.by_label == pytest.approx(expected_by_label, abs=1e-9)


def test_symmetric_distances_are_reused(spark, monkeypatch):
    distances_per_task = count_distances(spark, monkeypatch, points_per_task=150)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2_000, 3))
    labels = np.column_stack(
        [vectors[:, 0] > 0, rng.integers(-1, 4, (len(vectors), 3))]
    )
    points_df = create_points_df(spark, vectors, labels=labels.tolist())

    for actual, labeling in zip(
        silhouette.exact_silhouettes(points_df, 4), labels.T, strict=True
    ):
        assert actual.overall == pytest.approx(
            brute_force.silhouette_scores(vectors, labeling).mean(), abs=1e-9
        )
    assert_bounded_task_work(distances_per_task, len(vectors))


def test_cluster_sweep_has_bounded_work_per_task(spark, monkeypatch, messy_dir):
    distances_per_task = count_distances(spark, monkeypatch, points_per_task=4)
    ids, _ = brute_force.value_features(messy_dir)
    assert [
        fit.k
        for fit in segments.cluster_sweep(spark, messy_dir, max_clusters=4).collect()
    ] == [2, 3, 4]
    assert_bounded_task_work(distances_per_task, len(ids))


def test_fixed_k_scoring_has_bounded_work_per_task(spark, monkeypatch, messy_dir):
    distances_per_task = count_distances(spark, monkeypatch, points_per_task=4)
    ids, points = brute_force.reduced_points(messy_dir)
    actual = brute_force.collect_by_customer(
        segments.fixed_k_segments(spark, messy_dir).toArrow(), ids
    )
    best_score = max(actual["kmeans_silhouette"][0], actual["dbscan_silhouette"][0])
    assert best_score == pytest.approx(
        brute_force.silhouette_scores(points, actual["segment"]).mean()
    )
    assert_bounded_task_work(distances_per_task, len(ids))


def test_saved_model_selection_has_bounded_work_per_task(spark, monkeypatch, messy_dir):
    distances_per_task = count_distances(spark, monkeypatch, points_per_task=4)
    num_train_customers = (
        segments.apply_saved_segments(spark, messy_dir).filter("in_earlier").count()
    )
    assert_bounded_task_work(distances_per_task, num_train_customers)


def test_aggregation_task_count_scales_with_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "POINTS_PER_TASK", 20)
    monkeypatch.setattr(
        silhouette, "row_slices", partial(silhouette.row_slices, entries=100)
    )
    rows_per_task = count_work(
        spark,
        monkeypatch,
        silhouette._ClusterIndex,
        "score_totals",
        lambda _, batch: len(batch),
    )
    vectors = np.random.default_rng(3).normal(size=(400, 4))
    labels = vectors.argmax(axis=1)

    [actual] = silhouette.exact_silhouettes(
        create_points_df(spark, vectors, labels=labels[:, None].tolist())
    )
    assert actual.overall == pytest.approx(
        brute_force.silhouette_scores(vectors, labels).mean(), abs=1e-9
    )
    assert len(rows_per_task) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(rows_per_task.values()) <= rows_per_task.total() / 5
