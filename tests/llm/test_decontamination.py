"""Tests for benchmark contamination detection."""

import random
import re

import pytest

from basketlens.llm import queries, queries_sql
from basketlens.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    lower_ascii,
    create_documents_df,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def find_word_matches(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(text, items, ngram_size):
    matches = find_word_matches(text)
    doc_words = [match[0] for match in matches]
    hit_indices = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_word_matches(item_text)]
        size = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            i for i in range(len(doc_words)) if tuple(doc_words[i : i + size]) in ngrams
        ):
            hit_indices.update(range(start, start + size))
            matched_ids.add(item_id)
    spans = zip(
        sorted(i for i in hit_indices if i - 1 not in hit_indices),
        sorted(i + 1 for i in hit_indices if i + 1 not in hit_indices),
    )
    return {
        "n_words": len(doc_words),
        "n_hit": len(hit_indices),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "hits": [
            dict(
                first_word=i,
                end_word=j,
                start=matches[i].start(),
                end=matches[j - 1].end(),
            )
            for i, j in spans
        ],
        "contaminated": bool(hit_indices) and 20 * len(hit_indices) >= len(doc_words),
    }


@pytest.mark.parametrize("automaton_words", [10_000, 40])
def test_hits_match_brute_force(spark, automaton_words):
    rng = random.Random(1)

    def sample_text(n_words):
        return "".join(
            rng.choice("a A ab b É é1".split()) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [
        (i, sample_text(size))
        for i, size in enumerate([3, 4, 5, 9, 20, 20, 30, 0, 4, 4, 4])
    ]
    items += [
        (20, items[4][1]),
        items[3],
        (None, sample_text(4)),
        (21, None),
        (22, "word"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(sample_text(rng.randint(0, 40)) for _ in range(150)),
        sample_text(20_000),
    ]
    docs_df = create_documents_df(spark, texts)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, window_words=4, automaton_words=automaton_words
    )
    assert collect_sorted_dicts(result_df) == [
        {"doc_id": i, "text": text, **brute_force(text, items, 4)}
        for i, text in enumerate(texts)
    ]


def test_drops_documents_with_at_least_five_percent_question_or_answer_overlap(spark):
    rng = random.Random(2)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 13)
    benchmark_df = table(
        spark,
        [("q1", question, answer)],
        "item_id STRING, question STRING, answer STRING",
    )
    texts = [
        question.upper(),
        *(f"{answer} {generate_text(rng, n_extra)}" for n_extra in (247, 248)),
        answer.rsplit(" ", 1)[0],
        None,
    ]
    rows = [(i, text, "mine") for i, text in enumerate(texts)]
    docs_df = table(spark, rows, "doc_id BIGINT, text STRING, contaminated STRING")
    clean_df = drop_contaminated(docs_df, benchmark_df, ["question", "answer"])
    assert [tuple(row.values()) for row in collect_sorted_dicts(clean_df)] == rows[2:]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    docs_df = table(
        spark, [(None, "a b", "old")] * 2, "doc_id BIGINT, text STRING, n_hit STRING"
    )
    assert [
        row["n_hit"]
        for row in collect_sorted_dicts(
            find_contamination(docs_df, table(spark, [(1, "b")], ITEMS_SCHEMA))
        )
    ] == [1, 1]
    assert [
        row["n_hit"]
        for row in collect_sorted_dicts(
            find_contamination(docs_df, table(spark, [], ITEMS_SCHEMA))
        )
    ] == [0, 0]
    assert (
        find_contamination(
            create_documents_df(spark, []), table(spark, [(1, "b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, corpus_dir)
