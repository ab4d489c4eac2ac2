"""All-pairs comparison within small groups of documents: sketch filtering, then exact verification on shingle sets.

Pairs are materialized only as matrix cells within a task. The sketch step emits candidate groups and the
verification step emits a spanning forest, so row counts scale with the number of documents, not of pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from basketlens.llm.batches import iter_chunks, to_bytes_and_offsets, readable
from basketlens.llm.chosen_path import NUM_MINHASHES, ChosenPathForest, connected_groups
from basketlens.llm.words import shingle_sets
from basketlens.runtime.workspace import checkpoint

# Approximate text size per block. A task holds the shingles of two blocks in memory.
BLOCK_BYTES = 3 << 20

_CANDIDATE_SCHEMA = (
    "tile BIGINT, doc_id BIGINT, class_id BIGINT, n_bytes BIGINT, leader BIGINT"
)


def seat_suspects(
    leaves: DataFrame,
    profiles: DataFrame,
    forest: ChosenPathForest,
    block_documents: int,
) -> DataFrame:
    """Return ``(doc_id, class_id, seat)`` so that each candidate pair in a leaf shares a comparison bucket (``seat``).

    ``leaves`` has columns ``(node, tile, doc_id, class_id)``, with a bounded number of rows per node and tile.
    Documents in the same class are already known to be connected, so such pairs do not trigger a text read.
    """
    member = struct("doc_id", "class_id")
    candidates = checkpoint(
        leaves.groupBy("node", "tile").agg(
            sort_array(collect_set(member)).alias("members")
        )
        # Deduplicate leaves, since the trees repeatedly produce the same small groups of documents.
        .select("tile", "members")
        .distinct()
        .select(xxhash64("members").alias("leaf"), "tile", inline("members"))
        .join(profiles.select("doc_id", "n_bytes", "n_shingles", "sketch"), "doc_id")
        .groupBy("leaf", "tile")
        .agg(
            collect_list(
                struct("tile", "doc_id", "class_id", "n_bytes", "n_shingles", "sketch")
            ).alias("members")
        )
        .select("members")
        .mapInArrow(partial(_find_candidates, forest), _CANDIDATE_SCHEMA)
        # Overlapping groups usually share a leader, so each text is shuffled a few times rather than once per tree.
        .distinct(),
        free_shuffles=True,
    )
    return _assign_block_pairs(candidates, block_documents).select(
        "doc_id", "class_id", "seat"
    )


def fetch_texts(bucket_assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per assigned document, with its ``text`` and comparison buckets (``seats``).

    A null ``seat`` sets the ``later`` flag, marking the document as needed by a later step.
    """
    buckets_by_doc = bucket_assignments.groupBy("doc_id", "class_id").agg(
        collect_list("seat").alias("seats"),
        bool_or(col("seat").isNull()).alias("later"),
    )
    return texts.join(buckets_by_doc, "doc_id")


def find_verified_links(
    candidate_texts: DataFrame, forest: ChosenPathForest, shingle_words: int
) -> DataFrame:
    """Return ``(doc_id, root)`` for classes connected to a lower class ID, ``root``, by verified links in a bucket."""
    member = struct("class_id", readable("text").alias("text"))
    return (
        candidate_texts.select(explode("seats").alias("seat"), member.alias("member"))
        .groupBy("seat")
        .agg(collect_list("member").alias("members"))
        .select("members")
        .mapInArrow(
            partial(_verify_links, forest, shingle_words), "doc_id BIGINT, root BIGINT"
        )
    )


def _assign_block_pairs(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Split each group into task-sized blocks, and assign each document a bucket for every other block in its group."""
    window = Window.partitionBy("tile", "leader").orderBy("doc_id")
    clamped_bytes = least(
        greatest("n_bytes", lit(-(-BLOCK_BYTES // block_documents))), lit(BLOCK_BYTES)
    )
    blocks = candidates.withColumn(
        "block", floor((F.sum(clamped_bytes).over(window) - 1) / BLOCK_BYTES)
    )
    last_block = F.max("block").over(Window.partitionBy("tile", "leader"))
    other_blocks = array_remove(
        sequence(lit(0), greatest("last", lit(1))), col("block")
    )
    bucket_id = xxhash64(
        "tile", "leader", least("block", "other"), greatest("block", "other")
    )
    return (
        blocks.withColumn("last", last_block)
        .withColumn("other", explode(other_blocks))
        .withColumn("seat", bucket_id)
    )


def _groups(batch: pa.RecordBatch) -> tuple[pa.StructArray, list[slice]]:
    offsets = batch["members"].offsets.to_numpy()
    return batch["members"].flatten(), [
        slice(*bounds) for bounds in pairwise((offsets - offsets[0]).tolist())
    ]


def _find_candidates(
    forest: ChosenPathForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, leaves = _groups(batch)
        doc_ids, class_ids, sizes = (
            members.field(name).to_numpy()
            for name in ("doc_id", "class_id", "n_shingles")
        )
        sketches = np.frombuffer(
            to_bytes_and_offsets(members.field("sketch"))[0], np.uint8
        ).reshape(-1, NUM_MINHASHES // 8)
        is_candidate = np.zeros(len(doc_ids), bool)
        leaders = np.zeros(len(doc_ids), np.int64)
        for leaf in leaves:
            adjacency = forest.may_be_similar(sketches[leaf], sizes[leaf]) & (
                class_ids[leaf, None] != class_ids[leaf]
            )
            for group in connected_groups(adjacency):
                is_candidate[leaf][group], leaders[leaf][group] = (
                    True,
                    doc_ids[leaf][group].min(),
                )
        columns = {
            name: members.field(name)
            for name in ("tile", "doc_id", "class_id", "n_bytes")
        }
        yield pa.record_batch({**columns, "leader": leaders}).filter(is_candidate)


def _verify_links(
    forest: ChosenPathForest, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, buckets = _groups(batch)
        class_ids = members.field("class_id").to_numpy()
        sets = (
            shingles
            for texts in iter_chunks(members.field("text"))
            for shingles in shingle_sets(texts, shingle_words)
        )
        roots = class_ids.copy()
        for bucket in buckets:
            for group in connected_groups(
                forest.are_similar([next(sets) for _ in class_ids[bucket]])
            ):
                roots[bucket][group] = class_ids[bucket][group].min()
        yield pa.record_batch({"doc_id": class_ids, "root": roots}).filter(
            roots < class_ids
        )
