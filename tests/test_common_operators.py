"""Test quantiles, ranks, salted joins and connected components against reference computations."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from basketlens.operators.common.components import connected_components
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.quantiles import exact_quantiles
from basketlens.operators.common.ranking import (
    top_n_per_group,
    with_rank,
    with_row_number,
)
from basketlens.operators.common.small import collect_bounded, create_local_dataframe
from tests.compare import assert_same_rows

PROBABILITIES = [0, 0.25, 0.5, 0.75, 1]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e300, 1e300)
        | st.sampled_from([None, math.nan, math.inf, 0.0, -0.0, 1.0]),
        max_size=30,
    )
)
@example([1.0, 2.0, 3.0, 10.0])
def test_quantiles_match_numpy_for_arbitrary_doubles(spark, values):
    finite = [value for value in values if value is not None and math.isfinite(value)]
    [actual] = exact_quantiles(
        create_local_dataframe(spark, zip(values), "x DOUBLE"), ["x"], PROBABILITIES
    )
    assert actual == (
        pytest.approx(np.quantile(finite, PROBABILITIES), rel=1e-14)
        if finite
        else [None] * 5
    )


def test_quantiles_match_numpy_after_multiple_refinements(spark):
    rng = np.random.default_rng(0)
    columns = np.column_stack(
        [
            1 + 0.01 * rng.random(5_002) ** 12,
            np.where(rng.random(5_002) < 1 / 3, 12.99, rng.lognormal(3, 2, 5_002)),
            rng.standard_cauchy(5_002),
        ]
    )
    actual = exact_quantiles(
        create_local_dataframe(spark, columns.tolist(), "a DOUBLE, b DOUBLE, c DOUBLE"),
        "abc",
        PROBABILITIES,
    )
    np.testing.assert_allclose(
        actual, np.quantile(columns, PROBABILITIES, axis=0).T, rtol=1e-15
    )


def test_row_numbers_and_ranks_across_range_partitions(
    spark, tiny_tasks, no_broadcasts
):
    rng = np.random.default_rng(0)
    rows = [
        (n, "big" if n % 5 else f"g{n % 3}", 7 if n % 3 == 0 else int(rng.integers(60)))
        for n in range(500)
    ]
    df = create_local_dataframe(spark, rows, "id INT, team STRING, score INT")

    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    numbered_rows = [(*row, n) for n, row in enumerate(sorted_rows, 1)]
    assert_same_rows(with_row_number(df, "n", [desc("score"), "id"]), numbered_rows)
    ranked_rows = [
        (*row, 1 + sum(team == row[1] and score > row[2] for _, team, score in rows))
        for row in rows
    ]
    assert_same_rows(
        with_rank(df, "rank", col("score"), within="team", key="id"), ranked_rows
    )


@pytest.mark.parametrize(("count", "shuffles"), [(3, 1), (1_200, 2)])
def test_top_n_prunes_skewed_group_before_final_shuffle(spark, count, shuffles):
    df = spark.range(20_000).selectExpr("if(id < 19998, 'big', 'small') AS team", "id")
    top_df = top_n_per_group(df, "place", "team", "id", count)
    assert (
        top_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )
    assert_same_rows(
        top_df,
        [("big", n, n + 1) for n in range(count)]
        + [("small", 19_998, 1), ("small", 19_999, 2)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_tasks, no_broadcasts, how):
    skewed_df = create_local_dataframe(
        spark,
        [(["hot", None, f"k{n % 50}"][n % 3], n % 2) for n in range(900)],
        "key STRING, x INT",
    )
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("k2", 4), ("unused", 5)],
        "key STRING, y INT",
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    ("threshold", "lookup_rows", "hinted"),
    [
        ("10MB", None, False),
        ("10MB", 5, True),
        ("1k", 32, True),
        ("1024b", 33, False),
        ("-1", 5, False),
    ],
)
def test_broadcast_hint_requires_known_lookup_size_within_threshold(
    spark, capsys, threshold, lookup_rows, hinted
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_df = salted_join(
        session.range(100), session.range(5), "id", lookup_rows=lookup_rows
    )
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted
    assert_same_rows(joined_df, session.range(5))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, tiny_tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = salted_join(skewed_df, session.range(30_000).toDF("key"), "key")
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 30_000 / 8


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_of_chain_star_pair_and_self_loop(spark, task_edges):
    node_ids = np.random.default_rng(0).permutation(1_000).tolist()
    groups = [node_ids[:300], node_ids[300:400], node_ids[400:402], node_ids[402:403]]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], node) for node in groups[1]),
    ]
    edges += [tuple(groups[2]), tuple(groups[2][::-1]), tuple(groups[3] * 2)]

    actual = connected_components(
        create_local_dataframe(spark, edges, "source INT, target INT"), task_edges
    ).collect()
    members = [
        sorted(node for node, label in actual if label == component)
        for component in {label for _, label in actual}
    ]
    assert sorted(members) == sorted(map(sorted, groups))
    assert all((component, component) in actual for _, component in actual)


def test_collect_bounded_raises_above_row_limit(spark):
    assert collect_bounded(spark.range(3), 3, "things") == [(0,), (1,), (2,)]
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
