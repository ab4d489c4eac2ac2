"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import language_id, queries
from basketlens.llm.language_id import fit_languages, identify_languages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_dicts,
    create_documents_df,
    generate_text,
    table,
)

LABELLED_DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# These languages are synthetic test data.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "schö ün ach ter ba de".split(),
    "cc": "ка ло ми ру ba".split(),
}


def extract_ngram_contexts(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        ([padded[i - size : i] for size in range(order, -1, -1)], padded[i])
        for i in range(order, len(padded))
    ]


def compute_reference_bits(training, text, order):
    counts, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair
        for train_text in training
        for pair in extract_ngram_contexts(train_text, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    for contexts, byte in extract_ngram_contexts(text, order):
        excluded = set()
        for byte_counts in (counts[context] for context in contexts if counts[context]):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / (byte_counts[byte] or len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for i, lang in enumerate(list(SYLLABLES_BY_LANGUAGE) * 20)
    ]
    return [
        *rows,
        rows[0],
        (None, "b", "aa"),
        (1, None, "aa"),
        (2, "", "never written"),
        (3, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def models(spark, training):
    return fit_languages(table(spark, training, LABELLED_DOCUMENTS_SCHEMA))


def test_code_lengths_match_reference_coder(models, training, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK_BYTES", 37)
    texts = [
        "",
        "b",
        "",
        "ba",
        "😀?",
        *(
            generate_text(random.Random(2), 30, syllables)
            for syllables in SYLLABLES_BY_LANGUAGE.values()
        ),
    ]
    train_texts = {
        lang: [text for _, text, label in training if label == lang and text]
        for lang in SYLLABLES_BY_LANGUAGE
    }
    expected = [
        [
            compute_reference_bits(train_texts[lang], text, models.order)
            for lang in SYLLABLES_BY_LANGUAGE
        ]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_pruned_trees_remain_normalized_and_accurate(spark, training):
    pruned = fit_languages(
        table(spark, training, LABELLED_DOCUMENTS_SCHEMA), max_nodes=900
    )
    for context in (b" the", b"\xff" * 4, b"zzzz"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert [
            np.exp2(-tree.bits(ngrams, 4)).sum() for tree in pruned.trees.values()
        ] == pytest.approx([1, 1, 1])
    texts = [
        generate_text(random.Random(3), 20, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    assert pruned.code_lengths(pa.array(texts)).argmin(axis=1).tolist() == [0, 1, 2]


@pytest.mark.parametrize("order, max_nodes", [(4, 1), (4, 3000), (1, 100)])
def test_results_are_independent_of_max_nodes(spark, training, order, max_nodes):
    rng = random.Random(5)
    texts = [
        generate_text(rng, n_words, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
        for n_words in (1, 2, 3, 50)
    ]
    texts += [*EDGE_CASE_TEXTS, "12 😀!", generate_text(rng, 50) * 10_000]
    rows = [(i // 2, text, "old") for i, text in enumerate(texts)] * 2 + [
        (None, "ba", "old")
    ]
    docs_df = table(spark, rows, "doc_id BIGINT, text STRING, score STRING")
    train_df = table(spark, training, LABELLED_DOCUMENTS_SCHEMA)
    full_models = fit_languages(train_df, order)
    bounded_models = fit_languages(train_df, order, max_nodes)
    actual, expected = (
        Counter(identify_languages(docs_df, models).collect())
        for models in (bounded_models, full_models)
    )
    assert sum((actual - expected).values()) == 0 and actual.total() == len(rows)
    assert full_models.stored is None and bounded_models.stored.size > max_nodes


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, models):
    rng = random.Random(4)
    mostly_cc = f"{generate_text(rng, 5000)} {generate_text(rng, 300_000, SYLLABLES_BY_LANGUAGE['cc'])}"
    predictions = collect_sorted_dicts(
        identify_languages(
            create_documents_df(spark, [mostly_cc, "12 😀!", *EDGE_CASE_TEXTS]), models
        )
    )
    assert (predictions[0]["lang_pred"], predictions[0]["score"]) == ("cc", 1.0)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] in SYLLABLES_BY_LANGUAGE and 1 / 3 <= row["score"] <= 1
            )
        else:
            assert (row["lang_pred"], row["score"], row["bits"]) == ("und", 0.0, None)


def test_handles_ties_column_collisions_and_empty_training_set(spark):
    tied_df = table(
        spark,
        [(None, "same", "y", "old"), (None, "same", "x", "old")],
        f"{LABELLED_DOCUMENTS_SCHEMA}, score STRING",
    )
    for train_df, expected in [(tied_df, ("x", 0.5)), (tied_df.limit(0), ("und", 0.0))]:
        predictions = collect_sorted_dicts(
            identify_languages(tied_df, fit_languages(train_df))
        )
        assert [(row["lang_pred"], row["score"]) for row in predictions] == [
            expected
        ] * 2


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir, corpus_rows):
    pairs = zip(
        collect_sorted_dicts(queries.languages(spark, corpus_dir)),
        corpus_rows,
        strict=True,
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == document["lang"]
                for row, document in pairs
                if row["held_out"]
            ]
        )
        >= 0.95
    )
