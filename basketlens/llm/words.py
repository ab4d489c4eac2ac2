"""Vectorized tokenization and shingling for a batch of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from basketlens.llm.batches import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    run_start_mask,
    splitmix64,
    expand_counts,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()


class TokenizedTexts:
    """A batch of texts split into words on ASCII ``separators``, with words indexed across the whole batch.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` spans the bytes from ``bounds[i]`` to
    ``bounds[i + 1]`` and the words from ``firsts[i]`` to ``firsts[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        self.data, self.bounds = to_bytes_and_offsets(texts)
        self._separators = separators
        is_word_byte = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.firsts])

    def strings(self) -> pa.Array:
        """Return all words, lowercasing ASCII letters only."""
        word_bytes = pa.py_buffer(
            self.data.translate(_LOWERCASE_TABLE, self._separators)
        )
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        return pa.LargeStringArray.from_buffers(len(self.starts), offsets, word_bytes)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode ``strings``, returning the vocabulary and each word's index into it."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in ``strings``."""
        vocabulary, indices = self.encoded()
        return hash_strings(vocabulary)[indices]

    def locate(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each half-open word range to its text index and its start and end code point offsets in that text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_indices = np.searchsorted(self.firsts, start_indices, "right") - 1
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.bounds[text_indices],
                self.starts[start_indices],
                self.ends[end_indices - 1],
            )
        )
        return text_indices, starts - text_starts, ends - text_starts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def shingle_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` consecutive words, and the shingle count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded = np.zeros(len(word_hashes) + width * len(word_counts), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(width * np.arange(len(word_counts)), word_counts)
    ] = word_hashes
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = splitmix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    text_indices, positions = expand_counts(shingle_counts)
    return (
        window_hashes[
            lengths_to_offsets(word_counts + width)[text_indices] + positions
        ],
        shingle_counts,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Tokenize on whitespace and return the sorted, deduplicated ``shingle_hashes`` of each text."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    hashes, counts = shingle_hashes(words.hashes(), words.counts, width)
    return [
        ordered[run_start_mask(ordered)]
        for ordered in map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    ]


def group_structs_by_text(
    text_indices: np.ndarray, count: int, **fields: np.ndarray
) -> pa.Array:
    """Group structs into one list for each of ``count`` texts. ``text_indices`` must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(count + 1)).astype(np.int32), structs
    )
