"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from every longer one. Escapes follow method C, with full exclusion of the bytes
ruled out by a longer context. Counts are not updated while a text is encoded, and the language with the
shortest code length is predicted.

A tree node is packed into an integer: a leading 1, then the bytes of its context, then its own byte.

Counts are never pruned. Tasks keep the most frequent contexts in memory, each with all its nodes. An n-gram
with any other context is scored in a shard that fetches the contexts it needs, giving an identical code length.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from basketlens.llm.batches import (
    map_text_chunks,
    lengths_to_offsets,
    to_bytes_and_offsets,
    readable,
)
from basketlens.llm.columns import temp_column_name, with_struct_fields
from basketlens.llm.words import group_structs_by_text
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.small import collect_bounded, create_local_dataframe
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

UNDETERMINED = "und"

_BLOCK_BYTES = 1 << 21
_ROOT_NODE = 1

# Code lengths are summed in fixed-point units of this size, so a text's result does not depend on its batch.
_BIT_UNIT = 2**-24

# Target number of nodes and n-grams per shard.
_SHARD_ROWS = 250_000

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, bits DOUBLE"


class ContextTree:
    """A PPM model for one language, with the cost in bits of each byte and escape precomputed from its counts."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(nodes)
        self._nodes = nodes[sort_order]
        counts = counts[sort_order]
        self._contexts, context_ids, num_symbols = np.unique(
            self._nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts) + num_symbols
        self._byte_bits = np.log2(totals[context_ids] / counts)

        # The excluded bytes depend only on the context being escaped, so include them in the escape cost here.
        backoff, _ = _search_sorted(self._nodes, _drop_oldest_byte(self._nodes))
        excluded_probs = np.where(
            self._nodes >> 8 == _ROOT_NODE,
            1 / 256,
            counts[backoff] / totals[context_ids[backoff]],
        )
        self._escape_bits = np.log2(totals / num_symbols) + np.log2(
            1 - np.bincount(context_ids, excluded_probs)
        )

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of the last byte of each n-gram, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = ngrams[pending] & (256**length - 1) | 256**length
            indices, node_found = _search_sorted(self._nodes, nodes)
            bits[pending[node_found]] += self._byte_bits[indices[node_found]]
            pending = pending[~node_found]
            indices, context_found = _search_sorted(
                self._contexts, nodes[~node_found] >> 8
            )
            bits[pending[context_found]] += self._escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


class StoredCounts(NamedTuple):
    """The full ``(lang, node, count)`` table of ``size`` rows, and the sorted contexts ``held`` in task memory."""

    nodes: DataFrame
    size: int
    held: np.ndarray


class LanguageModels(NamedTuple):
    """One context tree per language, in alphabetical order, plus the ``stored`` counts if the trees are incomplete."""

    trees: dict[str, ContextTree]
    order: int
    stored: StoredCounts | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, one column per language. Looking up stored counts runs Spark jobs."""
        if self.stored is None:
            return _code_lengths(self.trees, self.order, texts)
        costs = np.zeros((len(texts), len(self.trees)), np.int64)
        df = create_local_dataframe(
            self.stored.nodes.sparkSession,
            enumerate(texts.to_pylist()),
            "row INT, text STRING",
        )
        for result in (
            df.select("row", _text_digest())
            .join(_code_lengths_by_digest(df, self), "digest")
            .collect()
        ):
            costs[result["row"]] = result["units"]
        return costs * _BIT_UNIT


def fit_languages(
    documents: DataFrame, order: int = 4, max_nodes: int = 2_000_000
) -> LanguageModels:
    """Count contexts of up to ``order`` bytes in the full ``text`` of every row with a non-null ``lang``.

    All counts are computed and stored in Spark. Tasks receive the roots and at most ``max_nodes`` other
    nodes, which bounds their memory use without affecting the results.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must lie between 0 and 6.")
    labelled = documents.select(
        col("lang").cast("string"), readable("text").alias("text")
    ).filter("lang IS NOT NULL")
    suffixes = [
        col("gram") % 256**length + 256**length for length in range(1, order + 2)
    ]
    nodes, num_nodes = checkpoint_with_aggregates(
        labelled.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang STRING, gram BIGINT, count BIGINT",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", explode(array(*suffixes)).alias("node"), "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count")),
        "count(*)",
    )
    if num_nodes <= max_nodes:
        return LanguageModels(_build_context_trees(nodes.toArrow()), order)
    frequent_nodes = _filter_frequent_contexts(nodes, max_nodes).toArrow()
    stored = StoredCounts(
        nodes, num_nodes, np.unique(frequent_nodes["node"].to_numpy() >> 8)
    )
    return LanguageModels(_build_context_trees(frequent_nodes), order, stored)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the text's code length in ``bits``.

    The score is the posterior probability of the predicted language under a uniform prior. Ties are
    broken alphabetically. If the text is null or has no letters, or no languages were fitted, the
    prediction is ``und`` with score 0 and null bits.

    No shuffle is needed if all counts are in task memory. Otherwise the documents are read more than once
    and joined to their predictions on a digest of the text.
    """
    trees = models.trees
    order = models.order
    languages = list(models.trees)
    if models.stored is None:

        def predict_from_texts(texts: pa.Array) -> dict:
            return _build_predictions(
                languages, _code_lengths(trees, order, texts), _has_letter(texts)
            )

        return with_struct_fields(
            documents,
            map_text_chunks(
                "text", predict_from_texts, _PREDICTION_SCHEMA, 4 * _BLOCK_BYTES
            ),
        )

    def predict_from_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (
                batch["units"].flatten().to_numpy().reshape(-1, len(languages))
                * _BIT_UNIT
            )
            columns = _build_predictions(
                languages, bits, batch["lettered"].to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch({"digest": batch["digest"], **columns})

    join_key = temp_column_name()
    prediction_col = temp_column_name()
    scored = _code_lengths_by_digest(documents, models).mapInArrow(
        predict_from_costs, f"digest BINARY, {_PREDICTION_SCHEMA}"
    )
    predictions = scored.select("digest", struct(*scored.columns[1:])).toDF(
        join_key, prediction_col
    )
    joined = salted_join(
        documents.withColumn(join_key, _text_digest()), predictions, join_key, "left"
    )
    return with_struct_fields(joined, col(prediction_col)).drop(
        join_key, prediction_col
    )


def _build_predictions(
    languages: list[str], bits: np.ndarray, lettered: np.ndarray
) -> dict:
    if not languages:
        return {
            "lang_pred": [UNDETERMINED] * len(bits),
            "score": [0.0] * len(bits),
            "bits": [None] * len(bits),
        }
    labels = np.array([*languages, UNDETERMINED], object)
    min_bits = bits.min(axis=1)
    return {
        "lang_pred": labels[np.where(lettered, bits.argmin(axis=1), -1)],
        "score": lettered / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "bits": pa.array(min_bits, mask=~lettered),
    }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _text_digest() -> Column:
    return unhex(sha2(readable("text"), 256)).alias("digest")


def _code_lengths_by_digest(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``(digest, lettered, units)`` per distinct text, where ``units`` is its code length in each language."""
    score_texts = partial(
        _score_in_memory_ngrams, models.trees, models.order, models.stored.held
    )
    schema = "lettered BOOLEAN, units ARRAY<BIGINT>, rare ARRAY<STRUCT<gram: BIGINT, times: BIGINT>>"
    scored = documents.select(
        _text_digest(),
        map_text_chunks("text", score_texts, schema, 4 * _BLOCK_BYTES).alias("found"),
    )
    texts, num_texts = checkpoint_with_aggregates(
        scored.select("digest", "found.*").dropDuplicates(["digest"]),
        "count(*)",
        free_shuffles=True,
    )
    rare = texts.select("digest", "lettered", inline("rare"))
    rare_costs = salted_join(
        rare,
        _score_stored_ngrams(rare, models.stored, models.order),
        "gram",
        largest_key_rows=num_texts,
    )
    partial_costs = rare_costs.drop("gram").unionByName(
        texts.drop("rare").withColumn("times", lit(1))
    )
    total_costs = [
        F.sum(col("times") * get("units", lang_index))
        for lang_index in range(len(models.trees))
    ]
    return partial_costs.groupBy("digest", "lettered").agg(
        array(*total_costs).alias("units")
    )


def _score_in_memory_ngrams(
    trees: dict[str, ContextTree], order: int, held: np.ndarray, texts: pa.Array
) -> dict:
    """For each text, sum the costs of n-grams with an in-memory context (``units``) and count the rest (``rare``)."""
    costs = np.zeros((len(texts), len(trees)), np.int64)
    rare_blocks = [np.empty((3, 0), np.int64)]
    for ngrams, offsets in _iter_ngram_blocks(texts, order):
        unique_ngrams, indices = _factorize_ngrams(ngrams)
        in_memory = _search_sorted(held, unique_ngrams >> 8 | 256**order)[1][indices]
        costs += _sum_ngram_costs(
            trees,
            order,
            unique_ngrams,
            indices[in_memory],
            lengths_to_offsets(in_memory)[offsets],
        )
        rows = np.searchsorted(offsets, np.flatnonzero(~in_memory), "right") - 1
        pair_keys, counts = np.unique(
            rows * len(unique_ngrams) + indices[~in_memory], return_counts=True
        )
        rare_blocks.append(
            np.stack(
                [
                    pair_keys // len(unique_ngrams),
                    unique_ngrams[pair_keys % len(unique_ngrams)],
                    counts,
                ]
            )
        )
    rows, ngrams, counts = np.hstack(rare_blocks)
    rare_by_text = group_structs_by_text(rows, len(texts), gram=ngrams, times=counts)
    return {
        "lettered": _has_letter(texts),
        "units": costs.tolist(),
        "rare": rare_by_text,
    }


def _score_stored_ngrams(
    rare: DataFrame, stored: StoredCounts, order: int
) -> DataFrame:
    """Score every distinct ``gram`` against the stored counts, returning ``(gram, units)``.

    N-grams share a shard if their contexts differ at most in the oldest byte. At most 65,536 therefore have
    to be co-located, and the two longest context lengths, which hold most of the nodes, are shuffled only once.
    """

    def score_shard(ngrams: pa.Table, nodes: pa.Table) -> pa.Table:
        costs = np.column_stack(
            [
                _ngram_costs(tree, ngrams["gram"].to_numpy(), order)
                for tree in _build_context_trees(nodes).values()
            ]
        )
        offsets = np.arange(0, costs.size + 1, costs.shape[1], dtype=np.int32)
        return pa.table(
            {
                "gram": ngrams["gram"],
                "units": pa.ListArray.from_arrays(offsets, costs.ravel()),
            }
        )

    unique_ngrams, num_ngrams = checkpoint_with_aggregates(
        rare.select("gram").distinct(), "count(*)", free_shuffles=True
    )
    num_shards = max(
        math.ceil((stored.size + num_ngrams) / _SHARD_ROWS),
        rare.sparkSession.sparkContext.defaultParallelism,
    )
    contexts = [
        shiftright("gram", 8) % 256**length + 256**length for length in range(order + 1)
    ]
    shard_id = pmod(xxhash64(contexts[max(order - 1, 0)]), lit(num_shards))
    shard_contexts = unique_ngrams.select(
        shard_id.alias("asker"), explode(array(*contexts)).alias("context")
    ).distinct()
    shard_nodes = shard_contexts.join(
        stored.nodes.withColumn("context", shiftright("node", 8)), "context"
    ).drop("context")
    cogrouped = (
        unique_ngrams.withColumn("shard", shard_id)
        .groupBy("shard")
        .cogroup(shard_nodes.groupBy("asker"))
    )
    return checkpoint(
        cogrouped.applyInArrow(score_shard, "gram BIGINT, units ARRAY<BIGINT>"),
        free_shuffles=True,
    )


def _build_context_trees(nodes: pa.Table) -> dict[str, ContextTree]:
    nodes_by_lang = {
        lang: nodes.filter(pc.field("lang") == lang)
        for lang in sorted(nodes["lang"].unique().to_pylist())
    }
    return {
        lang: ContextTree(table["node"].to_numpy(), table["count"].to_numpy())
        for lang, table in nodes_by_lang.items()
    }


def _ngram_costs(tree: ContextTree, ngrams: np.ndarray, order: int) -> np.ndarray:
    return np.rint(tree.bits(ngrams, order) / _BIT_UNIT).astype(np.int64)


def _code_lengths(
    trees: dict[str, ContextTree], order: int, texts: pa.Array
) -> np.ndarray:
    costs = np.zeros((len(texts), len(trees)), np.int64)
    for ngrams, offsets in _iter_ngram_blocks(texts, order):
        costs += _sum_ngram_costs(trees, order, *_factorize_ngrams(ngrams), offsets)
    return costs * _BIT_UNIT


def _sum_ngram_costs(
    trees: dict[str, ContextTree],
    order: int,
    unique_ngrams: np.ndarray,
    indices: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Sum the costs of ``unique_ngrams[indices]`` between consecutive offsets, scoring each distinct n-gram once."""
    costs = np.zeros((len(offsets) - 1, len(trees)), np.int64)
    for lang_index, tree in enumerate(trees.values()):
        costs[:, lang_index] = np.diff(
            lengths_to_offsets(_ngram_costs(tree, unique_ngrams, order)[indices])[
                offsets
            ]
        )
    return costs


def _factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram in that array."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams, indices = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_ngrams, indices[encoded.indices.to_numpy()]


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams (each byte and the preceding ``order`` bytes) with the text offsets in each block.

    Texts are left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = to_bytes_and_offsets(texts)
    padded = np.frombuffer(bytes(order) + data, np.uint8)
    for start in range(0, len(data), _BLOCK_BYTES):
        size = min(_BLOCK_BYTES, len(data) - start)
        ngrams = np.zeros(size, np.int64)
        for shift in range(order + 1):
            ngrams <<= 8
            ngrams |= padded[start + shift : start + shift + size]
        for depth in range(order):
            pad_indices = offsets[:-1] + depth - start
            ngrams[pad_indices[(pad_indices >= 0) & (pad_indices < size)]] |= 256 ** (
                order + 1
            ) - 256 ** (depth + 1)
        yield ngrams, np.clip(offsets - start, 0, size)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            blocks = _iter_ngram_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            )
            block_counts = [
                pa.table(np.unique(ngrams, return_counts=True), ["gram", "count"])
                for ngrams, _ in blocks
            ]
            if block_counts:
                totals = (
                    pa.concat_tables(block_counts)
                    .group_by("gram", use_threads=False)
                    .aggregate([("count", "sum")])
                )
                columns = [
                    pa.repeat(language, len(totals)),
                    totals["gram"],
                    totals["count_sum"],
                ]
                yield from pa.table(columns, ["lang", "gram", "count"]).to_batches()


def _filter_frequent_contexts(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Return all nodes, across all languages, of the contexts above a frequency cutoff.

    A context is always at least as frequent as any longer context that extends it.
    """
    nodes_with_context = nodes.withColumn("context", shiftright("node", 8))
    contexts = checkpoint(
        nodes_with_context.groupBy("context").agg(
            F.length(F.bin(F.sum("count"))).alias("level"), count("*").alias("size")
        ),
        free_shuffles=True,
    )
    levels = collect_bounded(
        contexts.groupBy("level").agg(F.sum("size").alias("size")), 64, "count levels"
    )
    retained_levels = [
        level
        for level, _ in levels
        if sum(size for other, size in levels if other >= level) <= max_nodes
    ]
    frequent_contexts = contexts.filter(
        col("level").isin(retained_levels) | (col("context") == _ROOT_NODE)
    )
    return nodes_with_context.join(
        broadcast(frequent_contexts.select("context")), "context"
    ).drop("context")


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def _drop_oldest_byte(nodes: np.ndarray) -> np.ndarray:
    length_markers = 256 ** np.arange(8)
    marker = length_markers[np.searchsorted(length_markers, nodes, "right") - 2]
    return nodes & (marker - 1) | marker
