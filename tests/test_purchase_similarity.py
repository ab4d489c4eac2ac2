"""Compare purchase similarity with a brute-force score matrix, using small limits to exercise every bound."""

from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest

from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.similarity import purchases
from basketlens.operators.similarity.baskets import score_terms
from basketlens.operators.similarity.purchases import (
    MAX_SCORE_ERROR,
    approximate_purchase_matches,
)
from tests import brute_force
from tests.compare import assert_same_rows
from tests.shops import make_point_ids


def generate_baskets(seed: int, refund_rate: float) -> np.ndarray:
    """Generate net quantities with a best seller, many duplicate baskets, and one customer who buys every product."""
    rng = np.random.default_rng(seed)
    popularity = 0.5 / np.arange(1, 61) ** 0.8
    purchased = rng.random((400, 60)) < popularity * rng.choice([0.3, 1, 3], (400, 1))
    purchased[17] = True
    signs = np.where(rng.random(purchased.shape) < refund_rate, -1, 1)
    return purchased * signs * rng.choice([1, 1, 1, 2, 9], purchased.shape)


def create_transactions_df(spark, quantities: np.ndarray):
    ids = make_point_ids(len(quantities))
    rows = [
        (ids[c], f"P{p}", int(quantities[c, p])) for c, p in zip(*quantities.nonzero())
    ]
    rows += [
        (ids[0], "returned", 2),
        (ids[0], "returned", -2),
        (ids[1], "returned", None),
    ]
    rows += [(None, "P0", 1), (ids[2], None, 1)]
    return create_local_dataframe(
        spark, rows, "customer_id STRING, product_id STRING, quantity BIGINT"
    )


def compute_expected_matches(quantities: np.ndarray) -> list[tuple]:
    scores = brute_force.cosine_similarities(quantities)
    overlap = quantities @ quantities.T > 0
    return brute_force.top_k_matches(make_point_ids(len(quantities)), scores, overlap)


def assert_exact_matches(spark, quantities: np.ndarray) -> None:
    assert_same_rows(
        purchases.exact_purchase_matches(create_transactions_df(spark, quantities)),
        compute_expected_matches(quantities),
    )


@pytest.mark.parametrize("popular_buyers", [1, 20, 120, 1_000])
def test_exact_matches_are_independent_of_popularity_threshold(
    spark, side_by_side, monkeypatch, tiny_tasks, popular_buyers
):
    monkeypatch.setattr(purchases, "POPULAR_BUYERS", popular_buyers)
    monkeypatch.setattr(purchases, "BLOCK_WORK", 25 * popular_buyers)
    side_by_side(
        lambda refund_rate: assert_exact_matches(
            spark, generate_baskets(popular_buyers, refund_rate)
        ),
        [0, 0.05, 0.4],
    )


def test_best_seller_ties_and_refunds_keep_candidate_pairs_bounded(spark, monkeypatch):
    """Each customer has the best seller and one other product, shared with a neighbour who may have refunded it."""
    customers = np.arange(600)
    quantities = np.zeros((600, 301))
    quantities[:, 0] = np.where(customers < 400, 1, -1)
    quantities[customers, 1 + customers // 2] = np.where(customers % 6 == 0, -1, 1)
    quantities[2:5, 1:4] = [[0, 1, 0], [0, 0, 1], [0, 1, 0]]
    quantities[399] = [1, -1, -1, -1, *[0] * 297]

    candidate_dfs = []
    monkeypatch.setattr(purchases, "POPULAR_BUYERS", 50)
    monkeypatch.setattr(
        purchases,
        "score_terms",
        lambda *dfs: candidate_dfs.append(dfs[0]) or score_terms(*dfs),
    )
    assert_exact_matches(spark, quantities)
    assert candidate_dfs[0].count() <= 8 * len(customers)


def test_approximate_matches_find_duplicate_baskets_and_bundle_buyers(
    spark, side_by_side, tiny_tasks, no_broadcasts
):
    """A third of the customers share four products, each of which has a higher weight in other customers' baskets."""
    other_baskets = np.vstack(
        [generate_baskets(0, 0.05), np.tile(np.eye(60)[56:], (10, 1))]
    )
    bundle = np.tile(np.arange(60) >= 56, (220, 1))
    scenarios = {
        "clones": bundle,
        "one more product each": bundle + np.eye(60)[np.arange(220) % 56],
    }

    def check(scenario: str) -> None:
        quantities = np.vstack([other_baskets, scenarios[scenario]])
        actual = approximate_purchase_matches(
            create_transactions_df(spark, quantities)
        ).collect()
        assert sum(match[3] for match in actual) >= 0.95 * sum(
            match[3] for match in compute_expected_matches(quantities)
        )

    side_by_side(check, scenarios)


@pytest.mark.parametrize("popular_buyers", [30, 3_000])
def test_approximate_matches_are_within_max_score_error(
    spark, side_by_side, monkeypatch, popular_buyers
):
    monkeypatch.setattr(purchases, "POPULAR_BUYERS", popular_buyers)
    rng = np.random.default_rng(0)
    uniform_baskets = (rng.random((500, 300)).argsort(axis=1) < 20) * rng.integers(
        1, 5, (500, 300)
    )
    scenarios = {
        "no dominant product": uniform_baskets,
        "a best seller and refunds": generate_baskets(1, 0.1),
    }

    def check(scenario: str) -> None:
        actual = sorted(
            approximate_purchase_matches(
                create_transactions_df(spark, scenarios[scenario])
            ).collect()
        )
        ids = make_point_ids(len(scenarios[scenario]))
        cosines = brute_force.cosine_similarities(scenarios[scenario])
        for (customer_id, rank, match_id, score), expected in zip(
            actual, sorted(compute_expected_matches(scenarios[scenario])), strict=True
        ):
            assert (customer_id, rank) == expected[:2] and score >= (
                1 - MAX_SCORE_ERROR
            ) * expected[3] - 1e-9
            assert score == pytest.approx(
                cosines[ids.index(customer_id), ids.index(match_id)]
            )

    side_by_side(check, scenarios)


@pytest.mark.parametrize(
    "search", [purchases.exact_purchase_matches, approximate_purchase_matches]
)
def test_many_popular_products_keep_candidate_pairs_bounded(spark, monkeypatch, search):
    """Every product exceeds the fixed buyer threshold, but only the best seller has a large share of all buyers."""
    rng = np.random.default_rng(0)
    quantities = (rng.random((800, 300)).argsort(axis=1) < 15) * rng.integers(
        1, 5, (800, 300)
    )
    quantities[::3, 0] = 1

    candidate_dfs = []
    monkeypatch.setattr(purchases, "POPULAR_BUYERS", 10)
    monkeypatch.setattr(
        purchases,
        "score_terms",
        lambda *dfs: candidate_dfs.append(dfs[0]) or score_terms(*dfs),
    )
    assert_same_rows(
        search(create_transactions_df(spark, quantities)),
        compute_expected_matches(quantities),
    )
    assert candidate_dfs[0].count() <= 8 * len(quantities)


def test_exact_matches_across_multiple_partitions_and_blocks(
    spark, side_by_side, monkeypatch
):
    monkeypatch.setattr(purchases, "POPULAR_BUYERS", 120)
    monkeypatch.setattr(purchases, "HELD_ENTRIES", 700)
    monkeypatch.setattr(purchases, "PASSING_ENTRIES", 700)
    monkeypatch.setattr(purchases, "BLOCK_ENTRIES", 150)
    side_by_side(
        lambda refund_rate: assert_exact_matches(
            spark, generate_baskets(5, refund_rate)
        ),
        [0, 0.4],
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ):
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_peak_shuffle_disk_usage_is_bounded(spark, monkeypatch):
    rng = np.random.default_rng(0)
    quantities = (rng.random((900, 600)).argsort(axis=1) < 30) * rng.integers(
        1, 5, (900, 600)
    )
    monkeypatch.setattr(purchases, "HELD_ENTRIES", 3_500)
    monkeypatch.setattr(purchases, "PASSING_ENTRIES", 3_500)

    df_class = type(spark.range(0))
    existing_files = get_shuffle_file_sizes(spark)
    disk_samples = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_disk_usage(df):
        checkpointed_df = original_checkpoint(df)
        disk_samples.append(
            {
                file: size
                for file, size in get_shuffle_file_sizes(spark).items()
                if file not in existing_files
            }
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record_disk_usage)
    assert_same_rows(
        approximate_purchase_matches(create_transactions_df(spark, quantities)),
        compute_expected_matches(quantities),
    )
    written_sizes = {
        file: size for sample in disk_samples for file, size in sample.items()
    }
    assert (
        max(sum(sample.values()) for sample in disk_samples)
        < sum(written_sizes.values()) / 3
    )
