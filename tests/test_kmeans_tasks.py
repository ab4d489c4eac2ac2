"""Test K-means task sizing when a sweep over k exceeds the per-task work limit on the input partitions."""

import numpy as np

from basketlens.operators.clustering import kmeans
from basketlens.operators.clustering.seeding import Sites
from tests.distance_count import count_work
from tests.shops import create_points_df


def test_sweep_limits_work_per_task_without_changing_centres(spark, monkeypatch):
    sites = Sites.of(
        create_points_df(spark, np.random.default_rng(5).normal(size=(600, 3)))
    )
    single_task_models = kmeans.fit_each(sites, [2, 3, 4])

    monkeypatch.setattr(kmeans, "TASK_PAIRS", 10_000, raising=False)
    pairs_per_task = count_work(
        spark,
        monkeypatch,
        kmeans._LloydRun,
        "measure",
        lambda run, points, _: len(points) * len(run.centres),
    )
    multi_task_models = kmeans.fit_each(sites, [2, 3, 4])

    assert max(pairs_per_task.values()) <= 1.25 * kmeans.TASK_PAIRS
    assert list(multi_task_models) == [2, 3, 4]
    for k, model in multi_task_models.items():
        np.testing.assert_allclose(
            model.centres, single_task_models[k].centres, atol=1e-12
        )
