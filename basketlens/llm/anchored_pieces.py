"""Split texts into overlapping pieces so that identical windows always fall in pieces with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its k-mers, where k is about
half the window length. It depends only on the window's content, and adjacent windows usually share it.
A piece is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from basketlens.llm.batches import run_start_mask, splitmix64, expand_counts

_BLOCK_WINDOWS = 1 << 15


class WindowRuns(NamedTuple):
    """The start offset, window count and 48-bit partitioning hash of each run of windows."""

    positions: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


class AnchorSplitter:
    """Minimizer-based text splitter for sliding windows of ``window_bytes`` bytes."""

    def __init__(self, window_bytes: int):
        if window_bytes < 20:
            raise ValueError("Repeats must be at least 20 bytes long.")
        self.window_bytes = window_bytes
        self.most_windows = min(window_bytes // 2 + 2, 32)
        self.piece_bytes = window_bytes + self.most_windows - 1

    def runs(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> WindowRuns:
        """Return ordered runs that cover every window of each text ``data[start:end]`` exactly once."""
        starts, ends = (
            starts[ends - starts >= self.window_bytes],
            ends[ends - starts >= self.window_bytes],
        )
        if not len(starts):
            return WindowRuns(starts, starts, starts.astype(np.uint64))
        block_starts = range(
            starts[0], ends[-1] - self.window_bytes + 1, _BLOCK_WINDOWS
        )
        positions, anchors = map(
            np.concatenate,
            zip(
                *(
                    self._changes(data, block_start, starts)
                    for block_start in block_starts
                )
            ),
        )
        limits = (
            ends[np.searchsorted(starts, positions, "right") - 1]
            - self.window_bytes
            + 1
        )
        run_lengths = np.maximum(
            np.minimum(np.append(positions[1:], len(data)), limits) - positions, 0
        )
        run_ids, piece_indices = expand_counts(-(-run_lengths // self.most_windows))
        offsets = piece_indices * self.most_windows
        window_counts = np.minimum(run_lengths[run_ids] - offsets, self.most_windows)
        return WindowRuns(
            positions[run_ids] + offsets,
            window_counts,
            splitmix64(anchors[run_ids]) >> 16,
        )

    def single_windows(
        self, data: bytes, positions: np.ndarray, window_counts: np.ndarray
    ) -> WindowRuns:
        """Explode runs into single-window runs, each keyed by a hash of the entire window."""
        run_ids, window_offsets = expand_counts(window_counts)
        window_starts = positions[run_ids] + window_offsets
        uint64_view = _sliding_uint64_view(data)
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in _covering_offsets(self.window_bytes):
            hashes = splitmix64(hashes + uint64_view[window_starts + offset])
        return WindowRuns(
            window_starts, np.ones(len(window_starts), np.int64), hashes >> 16
        )

    def texts(self, data: bytes, runs: WindowRuns) -> np.ndarray:
        """Return the bytes of each run's piece as a zero-padded row."""
        padded = np.frombuffer(data + bytes(self.piece_bytes), np.uint8)
        return sliding_window_view(padded, self.piece_bytes)[
            runs.positions
        ] * self.filled(runs.windows)

    def filled(self, window_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes for pieces with the given window counts."""
        lengths = np.arange(self.most_windows + 1) + self.window_bytes - 1
        return (np.arange(self.piece_bytes) < lengths[:, None])[window_counts]

    def _changes(
        self, data: bytes, block_start: int, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in a block where the anchor changes or a text starts, and the anchor at each."""
        anchor_bytes = self.window_bytes - self.most_windows + 1
        words64 = _sliding_uint64_view(
            data[block_start : block_start + _BLOCK_WINDOWS + self.window_bytes - 1]
        )
        words64 = words64 * np.uint64(0x9E3779B97F4A7C15)
        words64 ^= words64 >> 29
        min_hashes = np.zeros(len(words64) - anchor_bytes + 8, np.uint64)
        for offset in _covering_offsets(anchor_bytes):
            min_hashes += words64[offset : offset + len(min_hashes)]
            min_hashes *= np.uint64(0xBF58476D1CE4E5B9)
        covered = 1
        while covered < self.most_windows:
            step = min(covered, self.most_windows - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            starts[
                slice(
                    *np.searchsorted(
                        starts, [block_start, block_start + len(min_hashes)]
                    )
                )
            ]
            - block_start
        ] = True
        return np.flatnonzero(is_run_start) + block_start, min_hashes[is_run_start]


def factorize_pieces(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize records by ``(windows, text)``, returning each record's code and each code's first record index."""
    rows = np.column_stack([pieces["windows"], pieces["text"]])
    keys = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    codes = keys.dictionary_encode().indices.to_numpy()
    return codes, np.unique(codes, return_index=True)[1]


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at each byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _covering_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), length - 8]
