"""Tests for the quality classifier: the additive model, text features and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import corpus, queries
from basketlens.llm.additive_model import BoostingParams, fit_additive_model
from basketlens.llm.quality_classifier import fit_quality, score_quality
from basketlens.llm.quality_features import FEATURES, extract_text_features
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    create_documents_df,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_additive_model_learns_nonlinear_effects():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (30_000, 3))
    true_probs = 1 / (
        1 + np.exp(4 * features[:, 0] ** 2 - 1 - np.sin(4 * features[:, 1]))
    )
    model = fit_additive_model(
        features[:25_000], (rng.random(25_000) < true_probs[:25_000]).astype(int)
    )
    assert (
        np.abs(model.probabilities(features[25_000:]) - true_probs[25_000:]).mean()
        < 0.03
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    baseline, pairwise = (
        fit_additive_model(
            features[:5000], labels[:5000], BoostingParams(pairs=n_pairs)
        )
        for n_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[5000:]) > 0.5) == labels[5000:])
        for model in (baseline, pairwise)
    ]
    assert (
        pairwise.terms[-1].features == (1, 3)
        and accuracy[0] < 0.6
        and accuracy[1] > 0.95
    )


def test_text_features_match_hand_computed_values():
    empty_features, actual = extract_text_features(
        pa.array(["", "The cat sat 12!\nthe cat sat 12!\n# x"])
    )
    expected = {
        "words": 10,
        "digits": 4 / 35,
        "stop_words": 0.2,
        "distinct_words": 0.6,
        "repeated_lines": 1 / 3,
    }
    expected |= {"capitals": 1 / 35, "repeated_phrases": 1 / 7, "finished_lines": 2 / 3}
    assert {name: actual[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert not empty_features.any()


def test_learns_quality_from_bounded_sample_and_scores_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 50) if i % 4 else generate_text(rng, 50).replace(" ", "$$ ")
        for i in range(600)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(500)] + [
        (600, 0),
        (1, None),
        (None, 0),
        (2, 1),
    ]
    docs_df = create_documents_df(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(rng, 300_000)]
    )
    scored = collect_sorted_dicts(
        score_quality(
            docs_df,
            fit_quality(docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=200),
        )
    )
    assert [row["score"] >= 0.7 for row in scored[500:600]] == [
        i % 4 > 0 for i in range(100)
    ]
    assert (
        all(0 < row["score"] < 1 for row in scored)
        and scored[600]["score"] == scored[601]["score"]
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    untrained = fit_quality(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    docs_df = table(
        spark, [(None, "a b", "old")] * 2, "doc_id BIGINT, text STRING, score STRING"
    )
    assert [
        row["score"] for row in collect_sorted_dicts(score_quality(docs_df, untrained))
    ] == [0.5, 0.5]
    assert score_quality(create_documents_df(spark, []), untrained).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .join(corpus.labels(spark, data_dir), "doc_id")
        .filter("held_out")
    )
    assert (
        np.mean(
            [
                row["predicted"] == row["quality"]
                for row in collect_sorted_dicts(held_out_df)
            ]
        )
        >= 0.95
    )
