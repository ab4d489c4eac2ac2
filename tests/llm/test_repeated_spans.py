"""Test suffix array construction and repeated span removal against brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import queries
from basketlens.llm.difference_cover import build_suffix_array
from basketlens.llm.repeated_spans import remove_repeated_spans
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    sha256,
    table,
)


def brute_force(rows, width=50):
    rows, min_doc_id_by_window, result = (
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
        {},
        [],
    )
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, flag in zip(data, removal_mask) if not flag),
            )
        )
    return result


@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3]), max_size=120),
    st.sampled_from([1, 2**29]),
    st.integers(1, 130),
)
@settings(deadline=None, max_examples=500)
def test_suffix_array_is_sorted_to_given_depth(symbols, scale, depth):
    suffix_array = build_suffix_array(
        np.array(symbols, np.int64) * scale, depth
    ).tolist()
    assert sorted(suffix_array) == list(range(len(symbols)))
    assert [symbols[i : i + depth] for i in suffix_array] == sorted(
        symbols[i : i + depth] for i in suffix_array
    )


@pytest.mark.parametrize(
    "width, bucket_bytes", [(50, 1 << 22), (50, 1), (23, 4000), (90, 4000)]
)
def test_span_removal_matches_brute_force(spark, width, bucket_bytes):
    rng = random.Random(width)
    source_text = generate_text(rng, 600, ["é", "😀", "a", "b", "\x00"])
    boilerplate = generate_text(rng, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        source_text[:width],
        source_text[: width - 1],
    ]
    for _ in range(50):
        starts = rng.sample(range(len(source_text)), 3)
        texts.append(
            "".join(
                source_text[start : start + rng.randint(10, 120)] for start in starts
            )
        )
    texts += [
        f"{generate_text(rng, 3)}{boilerplate}{generate_text(rng, 3)}"
        for _ in range(120)
    ] + [boilerplate * 2] * 40
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert_same_rows(
        remove_repeated_spans(table(spark, rows), width, bucket_bytes),
        brute_force(rows, width),
    )


def test_handles_long_texts_and_adjacent_matches(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 40_000)
    first = "".join(rng.choices("abc", k=50))
    second = "".join(rng.choices("xyz", k=50))
    texts = [
        long_text,
        f"{long_text[150_000:]}!{long_text[:70_000]}",
        first,
        second,
        first + second,
        first[25:] + second[:25],
    ]
    assert_same_rows(
        remove_repeated_spans(create_documents_df(spark, texts)),
        brute_force(enumerate(texts)),
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    text = generate_text(random.Random(2), 30)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, f"{text} and more"),
        (None, None),
    ]
    documents = table(
        spark,
        [(*row, "x") for row in rows],
        "doc_id BIGINT, text STRING, bucket STRING",
    )
    assert_same_rows(remove_repeated_spans(documents), brute_force(rows))
    assert remove_repeated_spans(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    reference_rows = brute_force((row["doc_id"], row["text"]) for row in corpus_rows)
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining))
        for doc_id, size, spans, remaining in reference_rows
    ]
    assert_same_rows(queries.repeated_spans(spark, corpus_dir), expected)
