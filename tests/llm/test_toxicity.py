"""Tests for maximal scoring segments, score calibration and the toxicity model."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import corpus, queries
from basketlens.llm.examples import sample_labels
from basketlens.llm.maximal_segments import (
    ExtremeValues,
    Segment,
    find_maximal_segments,
)
from basketlens.llm.toxicity import _deduplicate_examples, fit_toxicity, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    create_documents_df,
    generate_text,
    table,
    generate_words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# These insults are synthetic test data.
INSULTS = ["grobnik", "grobniks", "Schlürpf", "wazzle"]


def segments_of(scores):
    prefix_sums = [0, *accumulate(scores)]
    return find_maximal_segments(
        Segment(i, i + 1, *prefix_sums[i : i + 2])
        for i, score in enumerate(scores)
        if score > 0
    )


def find_reference_segments(scores, start, end):
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    score, _, i, j = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_reference_segments(scores, start, i),
            (i, j),
            *find_reference_segments(scores, j, end),
        ]
        if score > 0
        else []
    )


def generate_toxic_text(rng, count):
    return " ".join(
        rng.choice(INSULTS) if i % 15 == 7 else word
        for i, word in enumerate(generate_words(rng, count))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    duplicated_text = f"{generate_toxic_text(rng, 80)} marmalade"
    texts = [
        generate_toxic_text(rng, 80) if i % 8 == 0 else generate_text(rng, 80)
        for i in range(400)
    ] + [duplicated_text] * 100
    labels = [(i, int(i % 8 == 0 or i >= 400)) for i in range(500)]
    labels += [(500, 0), (None, 1), (3, None), (8, 0), (9999, 1)]
    return fit_toxicity(
        create_documents_df(spark, [*texts, None]), table(spark, labels, LABELS_SCHEMA)
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
@settings(deadline=None, max_examples=400)
def test_linear_scan_matches_recursive_search(scores):
    assert [segment[:2] for segment in segments_of(scores)] == find_reference_segments(
        scores, 0, len(scores)
    )


def test_p_values_are_calibrated_on_held_out_random_sequences():
    samples = np.random.default_rng(0).normal(-2, 1.5, (1200, 200))
    scores = [
        [segment.high - segment.low for segment in segments_of(row.tolist())]
        for row in samples
    ]
    null_model = ExtremeValues.fit(
        [score for row in scores[:600] for score in row], 600 * 200
    )
    assert (
        np.mean([null_model.evidence(row, 200) > -np.log(0.05) for row in scores[600:]])
        <= 0.05
    )
    assert (
        null_model.evidence([9, 9], 200)
        > null_model.evidence([9], 200)
        > null_model.evidence([9], 20_000)
        >= 0
    )


def test_finds_all_toxic_passages_in_long_benign_text(spark, model):
    rng = random.Random(2)
    toxic_passages = ["grobnik, you SCHLÜRPF", "wazzle of the Grobnikest"]
    text = f"é😀 {generate_text(rng, 30_000)} {toxic_passages[0]} {generate_text(rng, 30_000)} {toxic_passages[1]}!"
    [row] = collect_sorted_dicts(
        score_toxicity(create_documents_df(spark, [text]), model)
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in row["passages"]
    ] == toxic_passages
    assert row["score"] > 0.9


def test_classifies_unseen_texts_without_bias_from_duplicates(spark, model):
    rng = random.Random(3)
    benign_texts = [
        *EDGE_CASE_TEXTS,
        "marmalade " * 5,
        *(generate_text(rng, 200) for _ in range(50)),
    ]
    scored = collect_sorted_dicts(
        score_toxicity(
            create_documents_df(
                spark, benign_texts + [generate_toxic_text(rng, 60) for _ in range(20)]
            ),
            model,
        )
    )
    assert [row["score"] >= 0.7 for row in scored] == [False] * len(benign_texts) + [
        True
    ] * 20
    assert (
        scored[0]["score"]
        == scored[1]["score"]
        == min(row["score"] for row in scored)
        > 0
    )


def test_duplicate_rows_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(4)
    rows = [
        (i, generate_toxic_text(rng, 40) if i % 8 == 0 else generate_text(rng, 40))
        for i in range(200)
    ]
    rows += [(200, f"{generate_toxic_text(rng, 40)} marmalade")] * 20
    model = fit_toxicity(
        table(spark, rows),
        table(spark, [(i, int(i % 8 == 0)) for i in range(201)], LABELS_SCHEMA),
    )
    assert {"wazzle", "marmalade"} & set(model.lexicon.terms.to_pylist()) == {"wazzle"}


def test_deduplication_removes_only_exact_and_near_duplicates(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 200)
    distinct_rows = [
        (i // 2, 1, f"{passage} {generate_text(rng, 40)}") for i in range(40)
    ]
    distinct_rows += [(40, 1, original), (41, 0, original)]
    duplicate_rows = [
        (40, 1, original),
        (42, 1, original),
        (43, 1, f"{original} and more"),
        (44, 0, f"so {original}"),
    ]
    actual = _deduplicate_examples(
        table(
            spark,
            distinct_rows + duplicate_rows,
            "doc_id BIGINT, label INT, text STRING",
        )
    ).collect()
    assert len(actual) == len(distinct_rows) and set(actual) == set(distinct_rows)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    documents = table(
        spark, [(None, "wazzle", "old")] * 2, "doc_id BIGINT, text STRING, score STRING"
    )
    first, second = collect_sorted_dicts(score_toxicity(documents, model))
    assert first == second and first["score"] > 0.7
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert [
        row["score"]
        for row in collect_sorted_dicts(score_toxicity(documents, untrained_model))
    ] == [0.5, 0.5]
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(i, i % 2) for i in range(3000)]
    first, second = (
        collect_sorted_dicts(
            sample_labels(table(spark, rows, LABELS_SCHEMA, partitions), "toxic", 100)
        )
        for partitions in (1, 5)
    )
    assert first == second and len(first) == 100


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .join(corpus.labels(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    assert (
        np.mean(
            [
                row["predicted"] == row["toxic"]
                for row in collect_sorted_dicts(held_out_df)
            ]
        )
        >= 0.95
    )
