"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from basketlens.llm import queries
from basketlens.llm.chosen_path import ChosenPathForest, compute_minhash_signatures
from basketlens.llm.link_classes import resolve_roots
from basketlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    create_documents_df,
    generate_text,
    split_on_space,
    table,
    generate_words,
)


def brute_force(rows):
    words_by_id = {doc_id: split_on_space(lower_ascii(text)) for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for doc_id, words in words_by_id.items()
    }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            roots[a] != roots[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"x{rng.random()}"
    return " ".join(edited)


def test_clusters_duplicates_transitive_matches_and_pairs_at_threshold(spark):
    rng = random.Random(1)
    chain_words = generate_words(rng, 400)
    long_doc = generate_words(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "one two",
        "one  Two\n",
        "É",
        "é",
        " ".join(long_doc),
        apply_random_edits(rng, long_doc, 50),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for pair_id in range(60):
        words = [f"w{pair_id}x{i}" for i in range(44)]
        texts += [" ".join(words), " ".join(words[: 34 - pair_id % 2])]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(cluster_near_duplicates(table(spark, rows)), brute_force(rows))


def test_many_similar_documents_match_brute_force_with_branching_and_tiling(
    spark, tiny_tasks, no_broadcasts
):
    rng = random.Random(2)
    base_words = generate_words(rng, 100)
    shared_prefix = generate_text(rng, 60)
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(220)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(80)
    ]
    result_df = cluster_near_duplicates(
        create_documents_df(spark, texts), ChosenPathForest(max_depth=4), small_node=24
    )
    assert_same_rows(result_df, brute_force(enumerate(texts)))


def test_tree_collision_rate_matches_theoretical_probability():
    forest = ChosenPathForest()
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, (400, 200), np.uint64)
    roots, leaves = forest.roots(), []
    for signatures in (
        compute_minhash_signatures(list(hashes[:, :175])),
        compute_minhash_signatures(list(hashes[:, 25:])),
    ):
        rows = np.arange(400 * len(roots))
        nodes = np.tile(roots, 400)
        for _ in range(forest.max_depth):
            rows, nodes = forest.branch(
                rows, nodes, np.repeat(signatures, len(roots), axis=0)
            )
        leaves.append(set(zip(rows.tolist(), nodes.tolist())))
    collisions = {row for row, _ in leaves[0] & leaves[1]}
    assert (
        abs(
            len(collisions) / (400 * len(roots))
            - (1 - forest.miss_chance(1, forest.max_depth))
        )
        < 0.08
    )
    assert len({row // len(roots) for row in collisions}) >= 398


def test_long_edge_chain_resolves_to_minimum_id(spark):
    edges_df = table(
        spark,
        [(i + 1, i) for i in range(300)] + [(900, 800)],
        "doc_id BIGINT, root BIGINT",
    )
    assert_same_rows(
        resolve_roots(edges_df), [(i, 0) for i in range(301)] + [(800, 800), (900, 800)]
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    expected = [(None, "same", "a"), (1, "same", "b"), (5, None, "e")]
    rows = [
        (1, "same", "z"),
        (1, "same", "b"),
        *expected,
        (2, "same", "c"),
        (2, "other", "d"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            table(spark, rows, "doc_id INT, text STRING, kept STRING")
        ),
        expected,
    )
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_deduplication_handles_skewed_ids_and_preserves_schema(
    spark, tiny_tasks, no_broadcasts
):
    expected = [("mine", None, "no id")] * 30 + [
        ("mine", i, f"text {i}") for i in range(30)
    ]
    rows = [*expected, *[("mine", 7, "text 7")] * 30, ("mine", 99, "text 3")]
    docs_df = table(spark, rows, "_salt STRING, doc_id BIGINT, text STRING").selectExpr(
        "*", "map(1, 2) AS `a.b`"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.drop("a.b"), expected)


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force((row["doc_id"], row["text"]) for row in corpus_rows)
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)
