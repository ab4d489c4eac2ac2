"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from basketlens.operators.clustering import silhouette
from basketlens.operators.clustering.silhouette import (
    estimated_silhouettes,
    exact_silhouettes,
)
from basketlens.operators.similarity import lookalikes
from basketlens.operators.spatial import cells, index
from basketlens.queries import (
    quality,
    sales,
    sales_sql,
    segments,
    segments_sql,
    similarity,
    similarity_sql,
)
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.shops import make_point_ids, create_points_df


def assert_ranked(matches: list[tuple]) -> None:
    sorted_by_score = sorted(
        matches, key=lambda match: (match[0], -round(match[3], 9), match[2])
    )
    assert sorted_by_score == sorted(matches)
    assert len(
        {
            (query_id, match_id)
            for query_id, _, match_id, _ in matches
            if query_id != match_id
        }
    ) == len(matches)


def test_approximate_outlier_fences_within_rank_error(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        for column, count, q1, q3, lower, upper, outlier_count in collect_rows(
            result_of(quality.outlier_fences_approx, input_dir)
        ):
            values = run_sql(
                f"SELECT {column} FROM shop_transactions WHERE isfinite({column})",
                input_dir,
            )[0].to_numpy()
            assert count == len(values)
            for p, estimate in ((0.25, q1), (0.75, q3)):
                assert (values < estimate).sum() <= (p + 0.001) * count + 1
                assert (values <= estimate).sum() >= (p - 0.001) * count - 1
            assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            assert outlier_count == ((values < lower) | (values > upper)).sum()

    on_both_shops(check)


def test_approximate_distinct_counts_within_tolerance(
    result_of, side_by_side, data_dir, messy_dir, empty_dir
):
    def check(input_dir: str) -> None:
        actual = sorted(collect_rows(result_of(sales.sales_totals_approx, input_dir)))
        expected = sorted(
            collect_rows(run_sql(sales_sql.EXACT_MONTHLY_TOTALS, input_dir))
        )
        for estimate, exact in zip(actual, expected, strict=True):
            assert estimate[:2] == pytest.approx(exact[:2])
            assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)

    side_by_side(check, [data_dir, messy_dir, empty_dir])


def test_approximate_lookalikes_across_cells(spark, on_both_shops, monkeypatch):
    monkeypatch.setattr(index, "CELL_ROWS", 200)
    monkeypatch.setattr(cells, "LEAF_ROWS", 20)

    def check(input_dir: str) -> None:
        approx = collect_rows(similarity.lookalikes_approx(spark, input_dir))
        exact = collect_rows(run_sql(similarity_sql.LOOKALIKES, input_dir))
        assert sorted(match[:2] for match in approx) == sorted(
            match[:2] for match in exact
        )
        assert_ranked(approx)

        ids, _, unscaled = brute_force.preference_features(input_dir)
        cosines = brute_force.cosine_similarities(brute_force.standardize(unscaled))
        scores = [match[3] for match in approx]
        assert scores == pytest.approx(
            [
                cosines[ids.index(query_id), ids.index(match_id)]
                for query_id, _, match_id, _ in approx
            ]
        )
        cutoff_scores = {
            query_id: score for query_id, rank, _, score in exact if rank == 3
        }
        assert (
            np.mean(
                [
                    score >= cutoff_scores[query_id] - 1e-6
                    for query_id, _, _, score in approx
                ]
            )
            >= 0.9
        )
        assert np.mean(scores) >= np.mean([match[3] for match in exact]) - 0.01

    on_both_shops(check)


def test_approximate_lookalike_recall_on_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(index, "CELL_ROWS", 40)
    vectors = np.random.default_rng(0).normal(size=(4_000, 40))
    exact = brute_force.top_k_matches(
        make_point_ids(len(vectors)), brute_force.cosine_similarities(vectors)
    )
    approx = collect_rows(
        lookalikes.find_lookalikes(create_points_df(spark, vectors), exact=False)
    )
    assert len(approx) == len(exact)
    assert len(
        {match[::2] for match in approx} & {match[::2] for match in exact}
    ) >= 0.9 * len(exact)
    assert (
        max(best[3] - match[3] for best, match in zip(sorted(exact), sorted(approx)))
        <= 0.01
    )


def test_approximate_purchase_matches_within_tolerance(result_of, on_both_shops):
    def check(input_dir: str) -> None:
        approx = collect_rows(
            result_of(similarity.purchase_similarity_approx, input_dir)
        )
        exact = collect_rows(run_sql(similarity_sql.PURCHASE_MATCHES, input_dir))
        exact_scores = {
            row[:2]: row[2]
            for row in collect_rows(run_sql(similarity_sql.PURCHASE_SCORES, input_dir))
        }
        assert_ranked(approx)
        assert [match[3] for match in approx] == pytest.approx(
            [exact_scores[query_id, match_id] for query_id, _, match_id, _ in approx]
        )
        assert len(exact) >= len(approx) >= 0.98 * len(exact)
        assert sum(match[3] for match in approx) >= 0.95 * sum(
            match[3] for match in exact
        )

    on_both_shops(check)


def test_approximate_band_silhouettes_within_tolerance(
    result_of, side_by_side, data_dir, messy_dir, empty_dir
):
    def check(input_dir: str) -> None:
        exact = run_sql(segments_sql.BAND_SILHOUETTES, input_dir)
        assert_same_rows(
            result_of(segments.silhouette_approx, input_dir), exact, tolerance=0.02
        )

    side_by_side(check, [data_dir, messy_dir, empty_dir])


def test_sampled_silhouette_accounts_for_small_clusters_and_outliers(spark):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2, 3], [50_000, 9_000, 30, 1])
    points = rng.standard_t(2, size=(len(labels), 3)) + 3 * labels[:, None]
    points[:20_000], points[55_000] = 0.5, 30_000
    df = create_points_df(
        spark, points, labels=pa.array(labels[:, None].tolist(), pa.list_(pa.int32()))
    )

    [exact], [estimate] = exact_silhouettes(df), estimated_silhouettes(df)
    assert estimate.overall != exact.overall
    assert estimate.overall == pytest.approx(exact.overall, abs=0.02)
    assert estimate.by_label == pytest.approx(exact.by_label, abs=0.05)
    assert estimated_silhouettes(df.repartition(3))[0] == estimate


def test_sampled_silhouette_with_custom_sample_size(spark, data_dir):
    exact = run_sql(segments_sql.BAND_SILHOUETTES, data_dir)["silhouette"][0].as_py()
    assert (
        1e-5
        < abs(
            segments.silhouette_approx(spark, data_dir, sample_points=600)
            .first()
            .silhouette
            - exact
        )
        <= 0.05
    )


def test_approximate_reach_within_sampling_error(spark, on_both_shops):
    sample_size = 400

    def check(input_dir: str) -> None:
        approx = (
            similarity.similarity_reach_approx(spark, input_dir, sample_size)
            .toArrow()
            .sort_by("customer_id")
        )
        exact = run_sql(similarity_sql.SIMILARITY_REACH, input_dir).sort_by(
            "customer_id"
        )
        assert_same_rows(approx.drop(["similar_count"]), exact.drop(["similar_count"]))
        errors = np.abs(
            np.subtract(approx["similar_count"], exact["similar_count"])
        ) / len(exact)
        if len(exact) <= sample_size:
            assert errors.max() == 0
        else:
            assert 0 < errors.max() <= 3 * 0.5 / np.sqrt(sample_size)

    on_both_shops(check)


def test_approximate_audience_expansion_across_cells(spark, on_both_shops, tiny_tasks):
    def check(input_dir: str) -> None:
        approx = (
            similarity.audience_expansion_approx(spark, input_dir)
            .toArrow()
            .sort_by("customer_id")
        )
        exact = run_sql(similarity_sql.EXPANDED_AUDIENCE, input_dir).sort_by(
            "customer_id"
        )
        assert approx["customer_id"] == exact["customer_id"]
        assert sorted(approx["audience_rank"].to_pylist()) == list(
            range(1, len(exact) + 1)
        )
        score_errors = np.subtract(
            exact["similarity_score"], approx["similarity_score"]
        )
        assert score_errors.min() >= -1e-9
        assert np.mean(score_errors <= 1e-6) >= 0.9
        assert score_errors.mean() <= 0.01

    on_both_shops(check)


def test_cluster_sweep_with_approximate_silhouettes(
    spark, result_of, data_dir, monkeypatch
):
    exact = result_of(segments.cluster_sweep, data_dir)
    monkeypatch.setattr(silhouette, "SAMPLE_POINTS", 500)
    approx = segments.cluster_sweep_approx(spark, data_dir).toArrow()
    assert_same_rows(
        approx.drop(["silhouette", "is_best"]), exact.drop(["silhouette", "is_best"])
    )
    assert (
        0 < np.abs(np.subtract(approx["silhouette"], exact["silhouette"])).max() <= 0.02
    )
