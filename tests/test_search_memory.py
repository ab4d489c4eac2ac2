"""Test the peak memory usage of a nearest-neighbour search task on a full tile."""

import tracemalloc

import numpy as np
import pyarrow as pa

from basketlens.functions.matrices import to_vectors
from basketlens.operators.spatial.index import CELL_ROWS
from basketlens.operators.spatial.nearest import MatchRule, _TileSearch


def measure_peak_memory_mb(matches: int, dimensions: int) -> float:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2 * CELL_ROWS, 3)) @ rng.normal(size=(3, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    min_scores = np.full(len(vectors), -1.0)
    tile = pa.table(
        {"customer_id": ids, "vector": to_vectors(vectors), "floor": min_scores}
    )
    tracemalloc.start()
    try:
        assert len(_TileSearch(MatchRule(matches))(tile, tile)) == (matches + 1) * len(
            tile
        )
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_full_tile_bounds_stay_within_memory_limit():
    assert measure_peak_memory_mb(matches=1, dimensions=16) < 50


def test_match_vectors_are_not_copied_all_at_once():
    assert measure_peak_memory_mb(matches=3, dimensions=48) < 120
