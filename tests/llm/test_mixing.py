"""Tests for source mixing: word count targets, block scheduling and output chunks."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from basketlens.llm import queries
from basketlens.llm.mixing import mix_sources, with_texts
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    generate_text,
    split_on_space,
    table,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
BLOCK_SIZE = 16


def compute_reference_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_on_space(text))
    weights = dict(
        zip(
            sorted(word_counts, key=lambda name: (name is None, name)), cycle((3, 1, 2))
        )
    )
    targets, budget = {}, 1.5 * sum(word_counts.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * word_counts[name]
    ]:
        for name in capped:
            targets[name] = 2 * word_counts[name]
            budget -= 2 * word_counts[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def assert_meets_targets(documents, rows):
    targets = compute_reference_targets(rows)
    sampled_counts = Counter()
    for row, (_, text, source) in zip(documents, rows, strict=True):
        assert (
            row["size"] == len(split_on_space(text))
            and 0 <= row["taken"] <= 2 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[source])
        sampled_counts[source] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["web"] * 6 + ["", "Z", "é", "😀", "￮", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(400)),
    ]
    return [(i, text, rng.choice(sources)) for i, text in enumerate(texts)] + [
        (999, None, "wordless")
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        table(spark, rows, SOURCE_DOCUMENTS_SCHEMA),
        (3, 1, 2),
        1.5,
        2,
        block_words=BLOCK_SIZE,
    )


@pytest.fixture(scope="module")
def pieces(spark, rows, mix):
    chunks = (
        with_texts(mix.pieces, table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
        .toArrow()
        .to_pylist()
    )
    return sorted(chunks, key=lambda chunk: (chunk["slot"], chunk["place"]))


def test_each_source_meets_its_target(mix, rows):
    assert_meets_targets(collect_sorted_dicts(mix.documents), rows)


def test_chunks_match_document_text_and_fill_fixed_size_blocks(pieces, rows):
    texts = {doc_id: text for doc_id, text, _ in rows}
    words_per_slot = Counter()
    block_sizes = defaultdict(dict)
    for chunk in pieces:
        expected_words = split_on_space(texts[chunk["doc_id"]])[chunk["first_word"] :][
            : chunk["taken"]
        ]
        assert (
            split_on_space(chunk["text"]) == expected_words
            and chunk["place"] == words_per_slot[chunk["slot"]]
        )
        words_per_slot[chunk["slot"]] += len(expected_words)
        block_sizes[chunk["source"]][chunk["slot"]] = words_per_slot[chunk["slot"]]
    assert list(words_per_slot) == list(range(len(words_per_slot)))
    assert all(
        set(list(sizes.values())[:-1]) == {BLOCK_SIZE} for sizes in block_sizes.values()
    )


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = list({chunk["slot"]: chunk["source"] for chunk in pieces}.values())
    proportions = {
        source: count / len(schedule) for source, count in Counter(schedule).items()
    }
    seen = Counter()
    for prefix_length, source in enumerate(schedule, 1):
        seen[source] += 1
        assert all(
            abs(seen[name] - proportion * prefix_length) < 6
            for name, proportion in proportions.items()
        )
    for source in proportions:
        epochs = [chunk["epoch"] for chunk in pieces if chunk["source"] == source]
        assert epochs == sorted(epochs)


def test_mix_is_independent_of_partitioning_and_join_salting(
    spark, rows, mix, tiny_tasks, no_broadcasts
):
    repartitioned_mix = mix_sources(
        table(spark, rows[::-1], SOURCE_DOCUMENTS_SCHEMA, partitions=7),
        (3, 1, 2),
        1.5,
        2,
        block_words=BLOCK_SIZE,
    )
    assert_same_rows(repartitioned_mix.pieces, mix.pieces)


def test_handles_named_weights_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b", "x", 0),
        (1, "a b", "x", 0),
        (None, " c\nd ", None, 0),
        (2, "e f", "unnamed", 0),
    ]
    docs_df = table(spark, rows, f"{SOURCE_DOCUMENTS_SCHEMA}, size INT")
    result = mix_sources(docs_df, {"x": 1, None: 1})
    assert_same_rows(
        with_texts(result.pieces, docs_df).select("doc_id", "text"),
        [row[:2] for row in rows[:3]],
    )


def test_handles_empty_input(spark):
    result = queries.build_production_mix(table(spark, [], SOURCE_DOCUMENTS_SCHEMA))
    assert result.documents.count() == result.pieces.count() == 0


def test_query_meets_source_targets(spark, corpus_dir, corpus_rows):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in corpus_rows]
    assert_meets_targets(
        collect_sorted_dicts(queries.source_mix(spark, corpus_dir)), rows
    )
