"""Benchmark contamination detection using an Aho-Corasick automaton.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A to Z lowercased.
The automaton indexes every word n-gram of every question and answer, and scans each document once.
Each word is encoded as three symbols representing its index in the benchmark vocabulary, so only whole
words can match, and a match offset maps back to word indices and their position in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    regexp_count,
    sha2,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from basketlens.llm.batches import map_text_chunks, readable, run_start_mask
from basketlens.llm.columns import (
    let,
    null_to_empty,
    named_struct,
    total,
    temp_column_name,
    with_struct_fields,
)
from basketlens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, group_structs_by_text
from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint

NGRAM_WORDS = 13
MIN_OVERLAP_PERCENT = 5

# An automaton uses about 2.5 KB of task memory per benchmark word.
MAX_AUTOMATON_WORDS = 150_000

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_SYMBOLS_PER_WORD = 3
_MATCH_SCHEMA = """n_words BIGINT, item_ids ARRAY<STRING>,
    hits ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"""


class BenchmarkAutomaton:
    """An index of the word n-grams in benchmark texts, mapping each n-gram to the items that contain it."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: pa.Array, window_words: int
    ):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        self._vocabulary, word_ids = words.encoded()
        encoded = self._spell(word_ids)
        items_by_ngram = defaultdict(set)
        for item_id, offset, count in zip(
            item_ids, words.firsts.tolist(), words.counts.tolist()
        ):
            width = min(count, window_words)
            for start in range(offset, offset + count - width + 1 if count else offset):
                items_by_ngram[
                    encoded[
                        _SYMBOLS_PER_WORD * start : _SYMBOLS_PER_WORD * (start + width)
                    ]
                ].add(item_id)
        self._items = [tuple(items - {None}) for items in items_by_ngram.values()]
        self._widths = np.array(
            [len(ngram) // _SYMBOLS_PER_WORD for ngram in items_by_ngram], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(items_by_ngram):
            self._automaton.add_word(ngram, ngram_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> dict:
        """Return the word count, matched item IDs and maximal spans of matched words for each text."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        unknown_id = len(self._vocabulary)
        encoded = self._spell(
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        matches = np.fromiter(
            self._automaton.iter(encoded) if self._items else (),
            np.dtype((np.int64, 2)),
        )
        ends = matches[:, 0] // _SYMBOLS_PER_WORD + 1
        ngram_ids = matches[:, 1]
        starts = ends - self._widths[ngram_ids]
        rows = np.searchsorted(words.firsts, ends) - 1
        within_text = starts >= words.firsts[rows]

        item_ids = [set() for _ in range(len(texts))]
        for row, ngram_id in set(
            zip(rows[within_text].tolist(), ngram_ids[within_text].tolist())
        ):
            item_ids[row].update(self._items[ngram_id])
        hits = _build_hit_spans(words, starts[within_text], ends[within_text])
        return {
            "n_words": words.counts,
            "item_ids": [sorted(ids) for ids in item_ids],
            "hits": hits,
        }

    def _spell(self, word_ids: np.ndarray) -> str:
        """Encode word IDs as digits. Each digit position has its own symbol range, so no match starts mid-word."""
        base = math.floor(len(self._vocabulary) ** (1 / _SYMBOLS_PER_WORD)) + 2
        digits = [
            word_ids // base**position % base + 1 + position * base
            for position in range(_SYMBOLS_PER_WORD)
        ]
        return np.column_stack(digits).astype("<u4").tobytes().decode("utf-32-le")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    *,
    window_words: int = NGRAM_WORDS,
    min_percent: float = MIN_OVERLAP_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hits`` and ``contaminated`` to every row.

    Each of the benchmark's ``text_columns``, such as a question and an answer, is split into n-grams of
    ``window_words`` words, or a single n-gram if it is shorter. A word matches if it lies within any
    occurrence of an n-gram. A document is contaminated if at least one word, and at least ``min_percent``
    percent of its words, match. ``hits`` holds the maximal spans of matched words, as word offsets and as
    code point offsets into the original text, with exclusive ends. ``item_ids`` holds distinct, sorted strings.

    Null texts have no words. An item with a null ID can match but is omitted from ``item_ids``. A benchmark
    of more than ``automaton_words`` words is sharded across several automata, which gives the same result
    but requires one scan per shard.
    """
    overlap_col = temp_column_name()
    scanned = _with_overlap(
        documents,
        overlap_col,
        benchmark,
        text_columns,
        window_words,
        min_percent,
        automaton_words,
    )
    return with_struct_fields(scanned, col(overlap_col)).drop(overlap_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    *,
    window_words: int = NGRAM_WORDS,
    min_percent: float = MIN_OVERLAP_PERCENT,
    automaton_words: int = MAX_AUTOMATON_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the others unchanged."""
    overlap_col = temp_column_name()
    scanned = _with_overlap(
        documents,
        overlap_col,
        benchmark,
        text_columns,
        window_words,
        min_percent,
        automaton_words,
    )
    return scanned.filter(~col(overlap_col)["contaminated"]).drop(overlap_col)


def _with_overlap(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window_words: int,
    min_percent: float,
    automaton_words: int,
) -> DataFrame:
    texts = explode(array(*map(readable, text_columns)))
    items = benchmark.select(col("item_id").cast("string"), texts.alias("text"))
    num_words = items.agg(F.sum(regexp_count("text", lit(_WORD_PATTERN)) + 1)).first()[
        0
    ]
    num_shards = math.ceil((num_words or 1) / automaton_words)

    def scan_shard(shard_id: int) -> Column:
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        automaton = BenchmarkAutomaton(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), window_words
        )
        return map_text_chunks("text", automaton.scan, _MATCH_SCHEMA)

    scanned = documents.withColumn(name, scan_shard(0))
    if num_shards > 1:
        digest = sha2(null_to_empty("text"), 256)
        join_key = temp_column_name()
        scans_col = temp_column_name()
        scans = (
            documents.select(digest.alias(join_key), scan_shard(i).alias(scans_col))
            for i in range(1, num_shards)
        )
        checkpointed = [
            checkpoint(df.filter(size(col(scans_col)["hits"]) > 0)) for df in scans
        ]
        matches = (
            reduce(DataFrame.union, checkpointed)
            .groupBy(join_key)
            .agg(collect_set(scans_col).alias(scans_col))
        )
        digests = documents.select(digest.alias(join_key))
        joined = salted_join(
            scanned.withColumn(join_key, digest),
            matches,
            join_key,
            "left",
            origin=digests,
        )
        scanned = joined.withColumn(
            name, _merge_scan_results(array_append(scans_col, col(name)), col(name))
        ).drop(join_key, scans_col)
    return scanned.withColumn(name, _flag_contamination(col(name), min_percent))


def _flag_contamination(scan: Column, min_percent: float) -> Column:
    n_hit = total(
        transform(scan["hits"], lambda hit: hit["end_word"] - hit["first_word"])
    )
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * scan["n_words"])
    return named_struct(
        n_words=scan["n_words"],
        n_hit=n_hit,
        item_ids=scan["item_ids"],
        hits=scan["hits"],
        contaminated=contaminated,
    )


def _merge_scan_results(scans: Column, first_scan: Column) -> Column:
    """Merge the per-shard scan results for a text, falling back to ``first_scan`` when ``scans`` is null."""

    def merge_span(acc: Column, hit: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", hit["end_word"]).withField(
            "end", hit["end"]
        )
        return (
            when(hit["end_word"] <= last["end_word"], acc)
            .when(
                hit["first_word"] <= last["end_word"],
                array_append(F.slice(acc, 1, size(acc) - 1), extended),
            )
            .otherwise(array_append(acc, hit))
        )

    hits = let(
        sort_array(flatten(scans["hits"])),
        lambda spans: aggregate(spans, F.slice(spans, 1, 0), merge_span),
    )
    item_ids = sort_array(array_distinct(flatten(scans["item_ids"])))
    return when(scans.isNull(), first_scan).otherwise(
        named_struct(n_words=first_scan["n_words"], item_ids=item_ids, hits=hits)
    )


def _build_hit_spans(
    words: TokenizedTexts, match_starts: np.ndarray, match_ends: np.ndarray
) -> pa.Array:
    num_bins = len(words.starts) + 1
    matched = np.flatnonzero(
        np.cumsum(
            np.bincount(match_starts, minlength=num_bins)
            - np.bincount(match_ends, minlength=num_bins)
        )
    )
    is_span_start = run_start_mask(matched - np.arange(len(matched))) | run_start_mask(
        np.searchsorted(words.firsts, matched, "right")
    )
    first_words = matched[is_span_start]
    end_words = matched[np.roll(is_span_start, -1)] + 1
    rows, char_starts, char_ends = words.locate(first_words, end_words)
    word_offsets = {
        "first_word": first_words - words.firsts[rows],
        "end_word": end_words - words.firsts[rows],
    }
    return group_structs_by_text(
        rows, len(words.counts), **word_offsets, start=char_starts, end=char_ends
    )
