"""Test K-means, DBSCAN, clustering metrics and model persistence against the standard definitions."""

import numpy as np
import pyarrow as pa
import pytest

from basketlens.operators.clustering.dbscan import DensityModel, dbscan
from basketlens.operators.clustering.kmeans import fit_kmeans
from basketlens.operators.clustering.saved_model import SegmentModel
from basketlens.operators.clustering.scores import describe_clusters, measure_overlap
from basketlens.operators.clustering.selection import (
    select_best_clustering,
    sweep_cluster_counts,
)
from basketlens.operators.clustering.silhouette import exact_silhouettes
from basketlens.operators.features.projection import ReducedSpace
from basketlens.operators.features.scaling import fit_robust_scaler, standardize
from tests import brute_force
from tests.compare import assert_same_rows
from tests.shops import make_point_ids, create_points_df

SQUARE = np.array([[0, 0], [0, 0.25], [0.25, 0], [0.25, 0.25], [0.125, 0.125]])

# Two dense squares, a border point exactly one radius from the first, and one noise point.
TWO_SQUARES = np.vstack([SQUARE, [[0.75, 0]], SQUARE + 5, [[8, 8]]])


def create_labelled_points_df(spark, points, *labelings):
    return create_points_df(
        spark, points, labels=pa.array(list(zip(*labelings)), pa.list_(pa.int32()))
    )


def collect_segments(df) -> list[int]:
    return [
        segment for _, segment in sorted(df.select("customer_id", "segment").collect())
    ]


def make_blobs(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        [[0, 0, 0], [4, 0, 0], [0, 4, 1], [40, 40, 40]], [300, 150, 60, 2], axis=0
    )
    return rng.permutation(
        np.vstack([centres + rng.normal(size=centres.shape), np.ones((250, 3))])
    )


def test_clustering_metrics_for_two_squares(spark):
    df = create_labelled_points_df(
        spark, TWO_SQUARES, [0] * 6 + [1] * 6, [0] * 6 + [1] * 5 + [-1]
    )
    cluster_stats = describe_clusters(df, 2)
    overlaps = measure_overlap(df, cluster_stats)
    silhouettes = exact_silhouettes(df, 2)
    actual = [
        (
            stats.within_ss,
            stats.calinski_harabasz,
            overlap.davies_bouldin,
            silhouette.overall,
        )
        for stats, overlap, silhouette in zip(cluster_stats, overlaps, silhouettes)
    ]
    expected = [
        (14.364583, 123.513416, 0.178495, 0.884990),
        (0.588542, 1461.902655, 0.047447, 0.864912),
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_clustering_metrics_for_degenerate_labelings(spark):
    one_cluster = [0, 0, 0, 0]
    singletons = [0, 1, 2, 3]
    zero_variance = [0, 0, 1, 1]
    same_means = [0, 1, 0, 1]
    df = create_labelled_points_df(
        spark,
        [[0.1], [0.1], [0.7], [0.7]],
        one_cluster,
        singletons,
        zero_variance,
        same_means,
    )
    cluster_stats = describe_clusters(df, 4)
    assert [stats.calinski_harabasz for stats in cluster_stats] == pytest.approx(
        [None, None, 1, 0]
    )
    assert [
        overlap.davies_bouldin for overlap in measure_overlap(df, cluster_stats)
    ] == [None, None, 0, 0]
    assert [
        silhouette.overall for silhouette in exact_silhouettes(df, 4)
    ] == pytest.approx([None, None, 1, -0.5])
    assert (
        exact_silhouettes(
            create_labelled_points_df(spark, [[0.3, 0.1]] * 4, zero_variance)
        )[0].overall
        == 0
    )


def test_silhouettes_match_brute_force_across_blocks(spark, tiny_tasks):
    points = make_blobs()
    labelings = [
        (points[:, 0] > 2).astype(int),
        np.random.default_rng(0).integers(-1, 12, len(points)),
    ]
    labelings[1][0] = 99
    for labels, actual in zip(
        labelings,
        exact_silhouettes(create_labelled_points_df(spark, points, *labelings), 2),
    ):
        scores = brute_force.silhouette_scores(points, labels)
        assert actual.overall == pytest.approx(scores.mean(), abs=1e-9)
        assert actual.by_label == pytest.approx(
            {label: scores[labels == label].mean() for label in labels}, abs=1e-9
        )


def test_kmeans_with_few_candidates_is_accurate_and_independent_of_partitioning(
    spark, side_by_side, tiny_tasks
):
    points = make_blobs()
    df = create_points_df(spark, points)
    labelings = side_by_side(
        lambda n: collect_segments(fit_kmeans(df.repartition(n), 5).members), [1, 5]
    )
    assert labelings[0] == labelings[1]
    brute_force.assert_clusters_converged(points, labelings[1], 5)
    assert brute_force.within_ss(points, labelings[1]) <= 1.1 * brute_force.kmeans_cost(
        points, 5
    )


def test_kmeans_converges_with_many_more_points_than_candidates(spark, side_by_side):
    centres = np.repeat([[0, 0, 0], [4, 0, 0], [60, 60, 0]], [8_000, 4_000, 20], axis=0)
    points = centres + np.random.default_rng(0).normal(size=centres.shape)
    df = create_points_df(spark, points)
    labelings = side_by_side(
        lambda n: collect_segments(
            fit_kmeans(df.repartition(n), 3, tolerance=0).members
        ),
        [1, 5],
    )
    assert labelings[0] == labelings[1]
    assert (
        brute_force.pairwise_distances(
            points, brute_force.cluster_means(points, labelings[0])
        )
        .argmin(axis=1)
        .tolist()
        == labelings[0]
    )
    assert brute_force.within_ss(points, labelings[0]) <= 1.1 * brute_force.kmeans_cost(
        points, 3
    )


def test_cluster_count_is_limited_by_distinct_points(spark):
    two_distinct_df = create_points_df(spark, [[0.0]] * 5 + [[1.0]] * 5)
    with pytest.raises(ValueError, match="at least 3 distinct points"):
        fit_kmeans(two_distinct_df, 3)
    with pytest.raises(ValueError, match="three distinct points"):
        select_best_clustering(two_distinct_df)
    assert [row.k for row in sweep_cluster_counts(two_distinct_df).collect()] == [2]
    assert [
        row.k
        for row in sweep_cluster_counts(
            create_points_df(spark, [[0], [1], [3], [9]])
        ).collect()
    ] == [2, 3]


def make_bridged_clusters(gap: float) -> np.ndarray:
    """Return three dense 1-D groups whose first points are far apart; only their last points can connect them."""
    starts = np.repeat([2 * gap + 0.9, 0.01, gap + 0.46], 40)
    return np.concatenate([starts, [0.24, gap + 0.24, gap + 0.49, 2 * gap + 0.49]])[
        :, None
    ]


POINT_DATASETS = {
    "two squares": TWO_SQUARES,
    "all noise": np.arange(8.0)[:, None],
    "shared border point": np.array(
        [2.0, 2.1, 2.2, 2.3, 1.9, 1.4, 0.9, 0.8, 0.7, 0.6, 0.5]
    )[:, None],
    "long chain": np.random.default_rng(0).permutation(np.arange(400) * 0.2)[:, None],
    "touching crowds": make_bridged_clusters(0.495),
    "almost touching crowds": make_bridged_clusters(0.505),
    "blobs": make_blobs() * 0.8,
    "nine dimensions": np.random.default_rng(0).normal(scale=0.22, size=(300, 9)),
}


def test_dbscan_matches_brute_force_across_cells(spark, side_by_side, tiny_tasks):
    def check(dataset_name: str) -> None:
        points = POINT_DATASETS[dataset_name]
        actual_df = dbscan(create_points_df(spark, points)).drop("vector")
        assert_same_rows(
            actual_df, zip(make_point_ids(len(points)), *brute_force.dbscan(points))
        )

    side_by_side(check, POINT_DATASETS)


def test_selects_highest_silhouette_and_prefers_dbscan_on_tie(spark, side_by_side):
    cases = {
        "k-means scores higher": (TWO_SQUARES, "kmeans", 0.864912, [0] * 6 + [1] * 6),
        "the same clusters": (
            np.vstack([SQUARE + 5, SQUARE]),
            "dbscan",
            0.965875,
            [0] * 5 + [1] * 5,
        ),
        "all noise": (TWO_SQUARES * 10, "kmeans", -1, [0] * 6 + [1] * 6),
    }

    def check(case: str) -> None:
        points, method, dbscan_score, segments = cases[case]
        best = select_best_clustering(create_points_df(spark, points))
        assert (best.method, best.k, collect_segments(best.segments)) == (
            method,
            2,
            segments,
        )
        assert best.silhouette == pytest.approx(
            brute_force.silhouette_scores(points, segments).mean()
        )
        assert best.dbscan_silhouette == pytest.approx(dbscan_score, abs=1e-4)

    side_by_side(check, cases)


def test_reloaded_model_reproduces_labels(spark, side_by_side, tiny_tasks, tmp_path):
    df = create_points_df(spark, make_blobs())
    features_df = df.selectExpr(
        "customer_id", "vector[2] AS c", "vector[0] AS a", "vector[1] AS b"
    )
    space = ReducedSpace.fit(df, 3)
    kmeans_fit = fit_kmeans(space.place(df), 4)
    dbscan_df = dbscan(space.place(df))
    core_points_df = dbscan_df.filter("point_kind = 'core'").drop("point_kind")
    models = {
        "kmeans": (kmeans_fit.model, kmeans_fit.members),
        "dbscan": (DensityModel(core_points_df, 0.5), dbscan_df),
    }

    def check(method: str) -> None:
        model, assignments_df = models[method]
        SegmentModel(("a", "b", "c"), space, model).save(spark, str(tmp_path / method))
        assert collect_segments(
            SegmentModel.load(spark, str(tmp_path / method)).label(features_df)
        ) == collect_segments(assignments_df)

    side_by_side(check, models)


def test_zero_variance_points_have_no_principal_components(spark):
    points_df = create_points_df(spark, [[0.1, 7]] * 3)
    space = ReducedSpace.fit(points_df, 2)
    assert (
        space.projection.loadings(spark, ["a", "b"]).collect()
        == space.place(points_df).collect()
        == []
    )


def test_scalers_treat_rounding_error_as_zero_variance(spark):
    forward_sum = 0.1 + 0.2 + 0.3
    reverse_sum = 0.3 + 0.2 + 0.1
    assert forward_sum != reverse_sum
    points_df = create_points_df(
        spark,
        [[forward_sum, forward_sum], [reverse_sum, reverse_sum]] * 3
        + [[forward_sum, 7.6]],
    )
    assert {vector[0] for _, vector in standardize(points_df).collect()} == {0}
    robust_scaled = [
        vector
        for _, vector in sorted(
            fit_robust_scaler(points_df, 2).apply(points_df).collect()
        )
    ]
    assert robust_scaled == [[0, 0]] * 6 + [[0, pytest.approx(7)]]
