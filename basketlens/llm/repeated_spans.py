"""Exact substring deduplication across documents, using a sharded difference-cover suffix array.

Suffixes with the same first 50 bytes have the same anchor, so partitioning suffixes by anchor gives
shards that can be sorted independently without losing a match. Documents are hash-partitioned into source
buckets (the ``home`` field of a record), followed by four shuffles of compressed records:

1. Source buckets emit their anchor counts.
2. Anchors that occur at least twice are sent back to the source buckets. No other suffix can have a match.
3. Source buckets send the distinct pieces of text around those anchors to the shards. Each shard sorts their
   suffixes by difference cover and compares adjacent prefixes to find the earliest document for every window.
4. Shards report the duplicate windows to the source buckets, which remove them.

Hashes are only used for partitioning; duplicates are confirmed by comparing bytes. Every stage is
deterministic and can be recomputed from the input if an executor is lost.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from basketlens.llm import parcels
from basketlens.llm.anchored_pieces import AnchorSplitter, WindowRuns, factorize_pieces
from basketlens.llm.batches import (
    slice_by_size,
    lengths_to_offsets,
    to_bytes_and_offsets,
    run_start_mask,
    expand_counts,
)
from basketlens.llm.columns import null_to_empty
from basketlens.llm.difference_cover import build_suffix_array
from basketlens.llm.words import group_structs_by_text

MIN_SPAN_BYTES = 50
BUCKET_BYTES = 4 << 20

# A shard is sorted in batches of about this many bytes, so that each batch fits in the CPU cache.
_SHARD_BYTES = 1 << 16
_NUM_SHARDS = 256

# Per-document overhead in a source bucket, excluding the text.
_ROW_OVERHEAD_BYTES = 64

_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("count", "<u4"), ("home", "<u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("crowded", "?")])

# ``flags`` marks windows to remove, relative to ``position``. Unless ``original`` is ``_ALL``, a flagged
# window is removed only if the window at the same offset from ``original`` is also removed.
_REPEAT_DTYPE = np.dtype([("position", "<i8"), ("original", "<i8"), ("flags", "u1", 4)])
_ALL = -1

_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, remainder BINARY"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove repeated spans and return ``(doc_id, n_bytes, removed, remainder)`` for every row.

    ``doc_id`` must be an integer. A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also
    occurs in the original text of a document with a smaller id. Substrings never cross document boundaries.
    ``removed`` lists the maximal byte ranges, with exclusive ends. ``remainder`` holds all other bytes;
    removal may split a multi-byte character, which ``make_valid_utf8`` repairs.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows
    with a null id are excluded from matching. ``bucket_bytes`` is the target text size per task and does not
    affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    # Scale up buckets for very large corpora, or a substring found in every source bucket would exceed the bucket size.
    bucket_bytes = max(bucket_bytes, 4 * math.isqrt(total_bytes))
    num_buckets = max(
        math.ceil(total_bytes / bucket_bytes),
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    processor = _BucketProcessor(
        AnchorSplitter(min_bytes), num_buckets, crowd=bucket_bytes // 16
    )

    def group_by_bucket() -> GroupedData:
        """Group texts by source bucket, building the same plan each time so that Spark reuses the shuffle."""
        bucket = pmod(xxhash64("doc_id", "text"), lit(num_buckets)).cast("int")
        return texts.withColumn("bucket", bucket).groupBy("bucket")

    def apply_to_shards(records: DataFrame, stage: Callable) -> DataFrame:
        return records.groupBy("bucket").applyInArrow(
            lambda packed: stage(packed), parcels.SCHEMA
        )

    def apply_to_sources(records: DataFrame, stage: Callable, schema: str) -> DataFrame:
        return (
            group_by_bucket()
            .cogroup(records.groupBy("bucket"))
            .applyInArrow(lambda docs, packed: stage(docs, packed), schema)
        )

    anchors = group_by_bucket().applyInArrow(
        lambda docs: processor.count_anchors(docs), parcels.SCHEMA
    )
    pieces = apply_to_sources(
        apply_to_shards(anchors, processor.name_shared_anchors),
        processor.send_pieces,
        parcels.SCHEMA,
    )
    return apply_to_sources(
        apply_to_shards(pieces, processor.find_repeats),
        processor.cut_out,
        _RESULT_SCHEMA,
    )


class _BucketTexts:
    """A bucket's concatenated texts, in an order that is deterministic across stages and retries."""

    def __init__(self, documents: pa.Table):
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.number = sorted_docs["bucket"][0].as_py()
        self.doc_ids = sorted_docs["doc_id"].combine_chunks()
        self.data, self.bounds = to_bytes_and_offsets(
            sorted_docs["text"].combine_chunks()
        )

    def runs(self, splitter: AnchorSplitter) -> WindowRuns:
        """Return the window runs of all texts with a non-null id. Null ids sort last."""
        num_with_id = len(self.doc_ids) - self.doc_ids.null_count
        return splitter.runs(
            self.data, self.bounds[:num_with_id], self.bounds[1 : num_with_id + 1]
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


class _BucketProcessor(NamedTuple):
    """Per-bucket logic for each deduplication stage."""

    cutter: AnchorSplitter
    buckets: int
    crowd: int

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        bucket = _BucketTexts(documents)
        anchors, counts = np.unique(
            bucket.runs(self.cutter).anchors, return_counts=True
        )
        records = parcels.build_records(
            _ANCHOR_DTYPE,
            len(anchors),
            anchor=anchors,
            count=counts,
            home=bucket.number,
        )
        return parcels.pack(records, anchors % self.buckets)

    def name_shared_anchors(self, packed: pa.Table) -> pa.Table:
        anchor_counts = parcels.unpack(packed, _ANCHOR_DTYPE)
        _, codes = np.unique(anchor_counts["anchor"], return_inverse=True)
        totals = np.bincount(codes, anchor_counts["count"])[codes]
        anchor_counts = anchor_counts[totals > 1]
        totals = totals[totals > 1]
        records = parcels.build_records(
            _SHARED_ANCHOR_DTYPE,
            len(anchor_counts),
            anchor=anchor_counts["anchor"],
            crowded=totals > self.crowd,
        )
        return parcels.pack(records, anchor_counts["home"])

    def send_pieces(self, documents: pa.Table, packed: pa.Table) -> pa.Table:
        """Route each distinct piece to its anchor's shard, splitting it into single windows if the anchor is skewed."""
        bucket = _BucketTexts(documents)
        shared = parcels.unpack(packed, _SHARED_ANCHOR_DTYPE)
        runs = bucket.runs(self.cutter)
        is_shared = np.isin(runs.anchors, shared["anchor"])
        runs = WindowRuns(*(field[is_shared] for field in runs))
        pieces, first_indices, duplicate_pieces = self._pieces(bucket, runs)
        is_skewed = np.isin(
            runs.anchors[first_indices], shared["anchor"][shared["crowded"]]
        )
        regular_indices = first_indices[~is_skewed]
        skewed_indices = first_indices[is_skewed]
        single_runs = self.cutter.single_windows(
            bucket.data, runs.positions[skewed_indices], runs.windows[skewed_indices]
        )
        windows, first_windows, duplicate_windows = self._pieces(bucket, single_runs)
        local_repeats = np.concatenate([duplicate_pieces, duplicate_windows])
        return pa.concat_tables(
            [
                parcels.pack(
                    pieces[regular_indices],
                    runs.anchors[regular_indices] % self.buckets,
                ),
                parcels.pack(
                    windows[first_windows],
                    single_runs.anchors[first_windows] % self.buckets,
                ),
                parcels.pack(
                    local_repeats, np.full(len(local_repeats), ~bucket.number)
                ),
            ]
        )

    def find_repeats(self, packed: pa.Table) -> pa.Table:
        """Flag the windows of each piece that occur in an earlier document, and route the flags to its source bucket.

        A negative bucket holds repeats found within a source bucket, which are passed through to that bucket.
        """
        if packed["bucket"][0].as_py() < 0:
            return packed.set_column(0, "bucket", pc.bit_wise_not(packed["bucket"]))
        pieces = parcels.unpack(packed, self._piece_layout())
        codes, first_indices = factorize_pieces(pieces)
        distinct = pieces[first_indices]
        np.minimum.at(distinct["doc_id"], codes, pieces["doc_id"])

        min_doc_ids = np.full(
            (len(distinct), self.cutter.most_windows), np.iinfo(np.int64).max
        )
        sort_order = np.argsort(distinct["lot"], kind="stable")
        sizes = np.bincount(distinct["lot"], minlength=_NUM_SHARDS)
        bounds = lengths_to_offsets(sizes)
        for batch in slice_by_size(sizes * self.cutter.piece_bytes, _SHARD_BYTES):
            if len(
                batch_indices := sort_order[bounds[batch.start] : bounds[batch.stop]]
            ):
                piece_indices, offsets, doc_ids = self._earliest_documents(
                    distinct[batch_indices]
                )
                min_doc_ids[batch_indices[piece_indices], offsets] = doc_ids

        is_repeat = np.zeros((len(pieces), 32), bool)
        for offset in range(self.cutter.most_windows):
            is_repeat[:, offset] = min_doc_ids[codes, offset] < pieces["doc_id"]
        flags = np.packbits(is_repeat, axis=1)
        repeats = parcels.build_records(
            _REPEAT_DTYPE,
            len(pieces),
            position=pieces["position"],
            original=_ALL,
            flags=flags,
        )
        return parcels.pack(
            repeats[flags.any(axis=1)], pieces["home"][flags.any(axis=1)]
        )

    def cut_out(self, documents: pa.Table, packed: pa.Table) -> pa.Table:
        bucket = _BucketTexts(documents)
        edges = np.flatnonzero(
            np.diff(self._doomed_windows(bucket, packed), prepend=False)
        )
        starts = edges[::2]
        ends = edges[1::2] + self.cutter.window_bytes - 1
        is_span_start = run_start_mask(bucket.rows_at(starts)) | (
            starts > np.roll(ends, 1)
        )
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        rows = bucket.rows_at(starts)
        retained_starts = [0, *ends.tolist()]
        retained_ends = [*starts.tolist(), len(bucket.data)]
        remainder = b"".join(
            bucket.data[start:end] for start, end in zip(retained_starts, retained_ends)
        )
        bounds = (
            bucket.bounds
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, bucket.bounds)]
        )
        doc_offsets = bucket.bounds[rows]
        buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(remainder)]
        return pa.table(
            {
                "doc_id": bucket.doc_ids,
                "n_bytes": np.diff(bucket.bounds),
                "removed": group_structs_by_text(
                    rows,
                    len(documents),
                    start=starts - doc_offsets,
                    end=ends - doc_offsets,
                ),
                "remainder": pa.Array.from_buffers(
                    pa.binary(), len(documents), buffers
                ),
            }
        )

    def _doomed_windows(self, bucket: _BucketTexts, packed: pa.Table) -> np.ndarray:
        repeats = parcels.unpack(packed, _REPEAT_DTYPE)
        removal_mask = np.zeros(len(bucket.data), bool)
        unconditional = repeats[repeats["original"] == _ALL]
        conditional = repeats[repeats["original"] != _ALL]
        for offset, flagged in enumerate(
            np.unpackbits(unconditional["flags"], axis=1).view(bool).T
        ):
            removal_mask[unconditional["position"][flagged] + offset] = True
        indices, offsets = np.nonzero(np.unpackbits(conditional["flags"], axis=1))
        # Propagate twice, since a piece may duplicate another whose windows are themselves duplicates.
        for _ in range(2):
            removal_mask[conditional["position"][indices] + offsets] = removal_mask[
                conditional["original"][indices] + offsets
            ]
        return removal_mask

    def _piece_layout(self) -> np.dtype:
        metadata_fields = [
            ("doc_id", "<i8"),
            ("position", "<i8"),
            ("home", "<u4"),
            ("lot", "u1"),
            ("windows", "u1"),
        ]
        return np.dtype([*metadata_fields, ("text", "u1", self.cutter.piece_bytes)])

    def _pieces(
        self, bucket: _BucketTexts, runs: WindowRuns
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pieces for ``runs``, the first index of each distinct piece, and repeat records for duplicates.

        Duplicates are resolved in the source bucket, so that no shard receives all copies of a passage. A duplicate
        in a later document is removed entirely; one in the same document is removed only where its original is.
        """
        pieces = parcels.build_records(
            self._piece_layout(),
            len(runs.positions),
            doc_id=bucket.doc_ids.drop_null().to_numpy()[
                bucket.rows_at(runs.positions)
            ],
            position=runs.positions,
            home=bucket.number,
            lot=runs.anchors // self.buckets % _NUM_SHARDS,
            windows=runs.windows,
            text=self.cutter.texts(bucket.data, runs),
        )
        codes, first_indices = factorize_pieces(pieces)
        duplicates = np.flatnonzero(first_indices[codes] != np.arange(len(pieces)))
        originals = first_indices[codes[duplicates]]
        local_repeats = parcels.build_records(
            _REPEAT_DTYPE,
            len(duplicates),
            position=runs.positions[duplicates],
            original=np.where(
                pieces["doc_id"][originals] < pieces["doc_id"][duplicates],
                _ALL,
                runs.positions[originals],
            ),
            flags=np.packbits(np.arange(32) < runs.windows[duplicates, None], axis=1),
        )
        return pieces, first_indices, local_repeats

    def _earliest_documents(
        self, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's piece index, its offset in that piece, and the minimum ``doc_id`` containing it."""
        width = self.cutter.window_bytes
        windows = pieces["windows"].astype(np.int64)
        text = pieces["text"][self.cutter.filled(windows)]
        piece_indices, offsets = expand_counts(windows)
        window_at = np.full(len(text), -1)
        window_at[lengths_to_offsets(windows + width - 1)[piece_indices] + offsets] = (
            np.arange(len(piece_indices))
        )

        suffixes = build_suffix_array(text.astype(np.int64) + 1, width)
        suffixes = suffixes[window_at[suffixes] >= 0]
        prefixes = sliding_window_view(text, width)[suffixes].view(f"S{width}").ravel()
        is_group_start = run_start_mask(prefixes)
        sort_order = window_at[suffixes]
        min_doc_ids = np.minimum.reduceat(
            pieces["doc_id"][piece_indices[sort_order]], np.flatnonzero(is_group_start)
        )
        return (
            piece_indices[sort_order],
            offsets[sort_order],
            min_doc_ids[np.cumsum(is_group_start) - 1],
        )
