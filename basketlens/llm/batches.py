"""Helpers for applying NumPy functions to a text column in cache-sized chunks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketlens.llm.columns import null_to_empty

CHUNK_BYTES = 1 << 20

# Added to each text's size to bound the number of rows per chunk when texts are very short.
_ROW_OVERHEAD_BYTES = 256


def readable(text: Column | str) -> Column:
    """Sanitize text for UDFs, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def map_text_chunks(
    text: Column | str,
    func: Callable[[pa.Array], Mapping],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts, mapping its outputs by name to a struct with schema ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_chunk(texts: pa.Array) -> pa.Array:
        outputs = func(texts)
        columns = [pa.array(outputs[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on its result.
    return arrow_udf(process_batch, schema).asNondeterministic()(readable(text))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``chunk_bytes`` without splitting any text."""
    return (
        texts[rows]
        for rows in slice_by_size(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, chunk_bytes
        )
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's first item, is at most ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    ]


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated text bytes and their start offsets, with the total length as the final offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data_buffer[int(offsets[0]) : int(offsets[-1])].to_pybytes(),
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, with the total length as the final offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand item ``i`` into ``counts[i]`` entries, returning each entry's item index and position within that item."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - lengths_to_offsets(counts)[item_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
