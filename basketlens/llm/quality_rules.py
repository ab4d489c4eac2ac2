"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

The ratios and most default thresholds follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

from basketlens.llm.columns import (
    WORD,
    let,
    null_to_empty,
    named_struct,
    total,
    with_struct_fields,
)
from basketlens.llm.stop_words import STOP_WORDS

REPEAT_WINDOW = 8


class QualityRule(NamedTuple):
    """Inclusive bounds on the count named by ``measure``, optionally divided by the count named by ``per``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", at_most=0.3),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    QualityRule("many_symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.04),
    QualityRule("few_letters", "n_letters", "word_chars", at_least=0.6),
    QualityRule("shouting", "n_capitals", "n_letters", at_most=0.5),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", at_most=0.3),
    QualityRule("bullet_list", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_words``, ``word_chars`` (code points in words), ``n_letters``, ``n_capitals``, ``n_symbols``
      (any of ``#*$%&|<>``) and ``n_stop_words`` (as given or capitalised);
    - ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.

    Null text is treated as empty. Bounds are inclusive, and a rule passes if its denominator is zero. Rows are
    evaluated independently. For languages not covered by ``STOP_WORDS``, pass their own ``stop_words``.
    """
    text = null_to_empty("text")
    tokenized = named_struct(
        words=regexp_extract_all(text, lit(WORD), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    counts = let(
        tokenized,
        lambda tokens: _counts(text, tokens["words"], tokens["lines"], stop_words),
    )
    return with_struct_fields(
        documents, let(counts, lambda metrics: _evaluate_rules(metrics, rules))
    )


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    word_chars = length(concat_ws("", words))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_letters": word_chars - count_matching_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*\z"),
        "n_repeat_words": _count_repeated_words(words),
    }
    return named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, found by sorting. Texts without duplicates skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, index - 1)["window"],
                get(sorted_ngrams, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first gap is null. ``least`` ignores nulls, so the first n-gram counts in full.
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, start: named_struct(window=ngram, start=start)
            )
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)).otherwise(
        0
    )


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    def get_name_if_failed(rule: QualityRule) -> Column:
        value = (
            try_divide(counts[rule.measure], counts[rule.per])
            if rule.per
            else counts[rule.measure]
        )
        return when(
            (value < lit(rule.at_least)) | (value > lit(rule.at_most)), rule.name
        )

    failed_rules = array_compact(
        array(*map(get_name_if_failed, rules)).cast("array<string>")
    )
    return let(
        failed_rules,
        lambda names: counts.withField("failed_rules", names).withField(
            "kept", size(names) == 0
        ),
    )
