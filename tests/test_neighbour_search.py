"""Test cell-based searches against full score matrices, using small cells to exercise pruning and sharding."""

import numpy as np
import pyarrow as pa
import pytest

from basketlens.operators.similarity.lookalikes import (
    find_lookalikes,
    find_lookalikes_for_first_customers,
    measure_reach,
)
from basketlens.operators.spatial.blocks import block_nested_loop_join
from basketlens.operators.spatial.index import PointIndex
from basketlens.operators.spatial.nearest import MatchRule, find_top_matches
from basketlens.operators.spatial.ranges import (
    count_within_radius,
    find_min_label_within_radius,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.shops import make_point_ids, create_points_df


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return random vectors mixed with duplicates (a third of the total), near-ties, scaled copies and zero vectors."""
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(360, 4))
    duplicates = np.tile(base_vectors[0], (240, 1))
    near_ties = base_vectors[1] + rng.normal(scale=1e-5, size=(100, 4))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                duplicates,
                near_ties,
                3 * base_vectors[:15],
                np.zeros((5, 4)),
            ]
        )
    )


def test_exact_lookalikes_match_brute_force_across_cells(
    spark, side_by_side, tiny_tasks, vectors
):
    ids = make_point_ids(len(vectors))
    scores = brute_force.cosine_similarities(vectors)
    regions = np.random.default_rng(0).choice(
        ["big", "small", "", None], len(ids), p=[0.8, 0.02, 0.1, 0.08]
    )
    regions[5] = "alone"
    points_df = create_points_df(spark, vectors, region=regions.tolist())
    score_mask = scores.round(9) >= 0.5
    regional_mask = (
        score_mask & (regions[:, None] == regions) & np.not_equal(regions, None)
    )
    cases = {
        "plain": ({}, brute_force.top_k_matches(ids, scores)),
        "more than a cell holds": (
            {"matches": 90},
            brute_force.top_k_matches(ids, scores, count=90),
        ),
        "high floor": (
            {"min_score": 0.98},
            brute_force.top_k_matches(ids, scores, scores.round(9) >= 0.98),
        ),
        "regional": (
            {"min_score": 0.5, "within": "region"},
            [
                (*row, regions[ids.index(row[0])])
                for row in brute_force.top_k_matches(ids, scores, regional_mask)
            ],
        ),
    }
    side_by_side(
        lambda case: assert_same_rows(
            find_lookalikes(points_df, **cases[case][0]), cases[case][1]
        ),
        cases,
    )


def test_tied_perfect_matches_search_only_cells_with_lowest_ids(
    spark, tiny_tasks, monkeypatch
):
    rng = np.random.default_rng(0)
    near_duplicates = 1 + rng.normal(size=(1_600, 3)) * rng.choice(
        [4e-6, 4e-5], size=(1_600, 1), p=[0.9, 0.1]
    )
    routes, original_route = [], PointIndex.route
    monkeypatch.setattr(
        PointIndex,
        "route",
        lambda *args: routes.append(original_route(*args)) or routes[-1],
    )

    actual_df = find_lookalikes(create_points_df(spark, near_duplicates))
    assert_same_rows(
        actual_df,
        brute_force.top_k_matches(
            make_point_ids(len(near_duplicates)),
            brute_force.cosine_similarities(near_duplicates),
        ),
    )
    assert routes[0].selectExpr("avg(size(cells))").first()[0] < 10


def test_finds_top_matches_among_distant_candidates(spark, tiny_tasks, vectors):
    is_seed = vectors[:, 0] > 0.2
    points_df = create_points_df(spark, vectors, is_seed=is_seed)
    actual_df = find_top_matches(
        points_df.filter("NOT is_seed"), points_df.filter("is_seed"), MatchRule(count=1)
    )
    candidate_mask = np.outer(~is_seed, is_seed)
    assert_same_rows(
        actual_df,
        brute_force.top_k_matches(
            make_point_ids(len(vectors)),
            brute_force.cosine_similarities(vectors),
            candidate_mask,
            1,
        ),
    )


def test_lookalikes_for_first_customers_match_full_search(spark, vectors):
    expected = brute_force.top_k_matches(
        make_point_ids(len(vectors)), brute_force.cosine_similarities(vectors)
    )[:60]
    assert_same_rows(
        find_lookalikes_for_first_customers(create_points_df(spark, vectors), 20),
        expected,
    )


def test_handles_few_customers_and_numeric_ids(spark):
    points_df = create_points_df(spark, [[1, 0], [-1, 0]], number=[7, 5]).selectExpr(
        "number AS customer_id", "vector"
    )
    assert_same_rows(find_lookalikes(points_df), [(5, 1, 7, -1.0), (7, 1, 5, -1.0)])
    assert find_lookalikes(points_df, min_score=0.5).collect() == []
    assert_same_rows(measure_reach(points_df.filter("customer_id = 5")), [(5, 0, None)])


def test_min_score_is_inclusive(spark):
    points_df = create_points_df(spark, [[1, 1, 0], [0, 1, 1]])
    assert find_lookalikes(points_df, min_score=0.5).count() == 2
    assert [row.similar_count for row in measure_reach(points_df).collect()] == [1, 1]


def test_reach_matches_brute_force_across_cells(spark, tiny_tasks, vectors):
    off_diagonal = brute_force.cosine_similarities(vectors)[
        ~np.eye(len(vectors), dtype=bool)
    ].reshape(len(vectors), -1)
    expected = zip(
        make_point_ids(len(vectors)),
        (off_diagonal.round(9) >= 0.5).sum(axis=1).tolist(),
        off_diagonal.mean(axis=1).tolist(),
    )
    assert_same_rows(measure_reach(create_points_df(spark, vectors)), expected)


def test_reach_sums_counts_across_many_small_tasks(
    spark, tiny_tasks, monkeypatch, vectors
):
    monkeypatch.setattr("basketlens.operators.spatial.blocks.POINTS_PER_TASK", 20)
    is_similar = (brute_force.cosine_similarities(vectors).round(9) >= 0.5) & ~np.eye(
        len(vectors), dtype=bool
    )
    reach_df = measure_reach(create_points_df(spark, vectors)).drop("mean_similarity")
    assert_same_rows(
        reach_df, zip(make_point_ids(len(vectors)), is_similar.sum(axis=1).tolist())
    )


@pytest.mark.parametrize("holders", [1, 3, 40])
def test_block_join_pairs_each_buffered_and_streamed_row_once(
    spark, tiny_tasks, holders
):
    def summarize(buffered, blocks):
        streamed_ids = sorted(
            row_id for block in blocks for row_id in block["id"].to_pylist()
        )
        return pa.table(
            {
                "id": buffered["id"],
                "complete": [streamed_ids == list(range(500))] * len(buffered),
            }
        )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        actual_df = block_nested_loop_join(
            spark.range(30),
            spark.range(500),
            holders,
            summarize,
            "id BIGINT, complete BOOLEAN",
        )
        assert_same_rows(actual_df, [(row_id, True) for row_id in range(30)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_block_join_covers_all_streamed_rows_regardless_of_partition_count(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionByRange",
        lambda df, n, *keys: original_repartition(df, 3 * n, *keys),
    )

    def summarize(buffered, blocks):
        return pa.table(
            {"id": buffered["id"], "met": [sum(map(len, blocks))] * len(buffered)}
        )

    actual_df = block_nested_loop_join(
        spark.range(30),
        spark.range(500),
        3,
        summarize,
        "id BIGINT, met BIGINT",
        lanes=2,
    )
    assert_same_rows(
        actual_df.groupBy("id").sum("met"), [(row_id, 500) for row_id in range(30)]
    )


def test_radius_queries_include_boundary_points(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    lattice = np.vstack([rng.integers(-8, 8, size=(600, 2)) / 4, [[1e9, -1e9]]])
    labels = rng.integers(0, 200, len(lattice))
    points_df = create_points_df(spark, lattice, label=labels)
    index = PointIndex.build(points_df)
    ids = make_point_ids(len(lattice))
    within_radius = brute_force.pairwise_distances(lattice, lattice) <= 1.25
    min_labels = np.where(within_radius, labels, 999).min(axis=1).tolist()

    assert_same_rows(
        count_within_radius(index, points_df, 1.25),
        zip(ids, within_radius.sum(axis=1).tolist()),
    )
    assert_same_rows(
        find_min_label_within_radius(index, points_df.drop("label"), "label", 1.25),
        zip(ids, min_labels),
    )
    label_updates = [
        (point_id, min_label)
        for point_id, min_label, label in zip(ids, min_labels, labels)
        if min_label < label
    ]
    assert_same_rows(
        find_min_label_within_radius(index, points_df, "label", 1.25), label_updates
    )
