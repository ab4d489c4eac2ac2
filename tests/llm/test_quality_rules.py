"""Tests for the document quality rules and their underlying metrics."""

import random
from collections import Counter

from basketlens.llm import queries
from basketlens.llm.quality_rules import QualityRule, apply_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_dicts,
    create_documents_df,
    generate_text,
    split_on_space,
    table,
)


def brute_force(text):
    words = split_on_space(text)
    lines = [line for line in (text or "").split("\n") if split_on_space(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "é#\r\n", "\n"], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    for row in collect_sorted_dicts(
        apply_rules(
            create_documents_df(
                spark, [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 50_000) * 2]
            )
        )
    ):
        assert brute_force(row["text"]).items() <= row.items()


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(2)
    valid_text = generate_text(rng, 100)
    lines = [generate_text(rng, 5) for _ in range(20)]
    invalid_texts = {
        "too_short": generate_text(rng, 19),
        "repeated_passages": f"{valid_text} {valid_text}",
        "odd_word_length": valid_text.replace("a", "a" * 40),
        "many_symbols": valid_text.replace(" the ", " the # # "),
        "few_stop_words": valid_text.replace(" ", "x "),
        "few_letters": valid_text.replace(" ", " 12345 "),
        "shouting": valid_text.upper(),
        "duplicate_lines": "\nhome\n".join(lines),
        "bullet_list": "".join(f"- {line}\n" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    valid_row, *invalid_rows = collect_sorted_dicts(
        apply_rules(create_documents_df(spark, [valid_text, *invalid_texts.values()]))
    )
    assert valid_row["kept"] and valid_row["failed_rules"] == []
    assert [
        name
        for name, row in zip(invalid_texts, invalid_rows)
        if row["kept"] or name not in row["failed_rules"]
    ] == []


def test_custom_rules_have_inclusive_bounds(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", at_most=0.3)]
    texts = ["# " * 3 + "a " * 7, "# " * 4 + "a " * 7, None]
    assert [
        row["kept"]
        for row in collect_sorted_dicts(
            apply_rules(create_documents_df(spark, texts), rules)
        )
    ] == [True, False, True]


def test_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    apply_rules(spark.read.parquet(f"{corpus_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Project" in plan and not any(
        node in plan for node in ("Python", "Exchange", "Generate")
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    rows = [(None, "a b", "old", "mine")] * 2
    documents = table(
        spark, rows, "doc_id BIGINT, text STRING, kept STRING, words STRING"
    )
    assert [
        (row["kept"], row["words"])
        for row in collect_sorted_dicts(apply_rules(documents))
    ] == [(False, "mine")] * 2
    assert apply_rules(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, corpus_dir, corpus_rows):
    for row, document in zip(
        collect_sorted_dicts(queries.rule_verdicts(spark, corpus_dir)),
        corpus_rows,
        strict=True,
    ):
        assert brute_force(document["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
