"""Pack small fixed-width records into compressed rows for shuffling, one row per producer and bucket."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketlens.llm.batches import run_start_mask

SCHEMA = "bucket INT, records INT, content BINARY"

_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "records": pa.int32(), "content": pa.binary()}
)


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Compress a structured array into one ``SCHEMA`` row per bucket, preserving record order within each."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    numeric_bytes = _numeric_field_bytes(records.dtype)
    rows = records.view(np.uint8).reshape(-1, records.itemsize)[order]
    codec, packed_rows = pa.Codec("zstd"), []
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(buckets)).tolist(), len(rows)]
    ):
        # Byte-transpose the numeric fields: grouping bytes by position compresses far better.
        content = codec.compress(
            rows[start:end, :numeric_bytes].T.tobytes(), asbytes=True
        )
        if numeric_bytes < records.itemsize:
            content += codec.compress(
                rows[start:end, numeric_bytes:].tobytes(), asbytes=True
            )
        packed_rows.append(
            {"bucket": int(buckets[start]), "records": end - start, "content": content}
        )
    return pa.Table.from_pylist(packed_rows, _ARROW_SCHEMA)


def unpack(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress packed rows into a single structured array."""
    counts = packed_rows["records"].to_pylist()
    numeric_bytes = _numeric_field_bytes(dtype)
    codec = pa.Codec("zstd")
    rows = np.empty((sum(counts), dtype.itemsize), np.uint8)
    start = 0
    for count, content in zip(counts, packed_rows["content"].to_pylist()):
        data = np.frombuffer(
            codec.decompress(content, count * dtype.itemsize), np.uint8
        )
        rows[start : start + count, :numeric_bytes] = (
            data[: count * numeric_bytes].reshape(numeric_bytes, count).T
        )
        rows[start : start + count, numeric_bytes:] = data[
            count * numeric_bytes :
        ].reshape(count, -1)
        start += count
    return rows.ravel().view(dtype)


def build_records(dtype: np.dtype, count: int, /, **fields) -> np.ndarray:
    """Build a structured array from one array or scalar per field."""
    records = np.empty(count, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def _numeric_field_bytes(dtype: np.dtype) -> int:
    """Return the byte width of a record's numeric fields, which must precede the optional ``text`` field."""
    return dtype.fields["text"][1] if "text" in dtype.names else dtype.itemsize
