"""Voronoi cells and the distance bounds used to prune them during a search.

Cells are used at two levels: coarse cells determine how Spark partitions the rows, and fine cells
(*leaves*) determine which rows a task compares. The bounds follow Lu, Shen, Chen and Ooi,
"Efficient processing of k nearest neighbor joins using MapReduce" (VLDB 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from basketlens.functions.matrices import (
    CHUNK_ENTRIES,
    group_members,
    group_sums,
    nearest_centres,
    row_slices,
    squared_distances,
    squared_norms,
)

LEAF_ROWS = 256

# Bounds are widened by this fraction of the vector norms to cover floating-point error.
_DISTANCE_TOLERANCE = 3e-7
_PIVOT_ITERATIONS = 3

# Maximum (point, cell) pairs per batch of bounds (4 MB of doubles).
_MAX_BOUND_ENTRIES = 500_000

# A search radius that includes all cells except the empty ones.
MAX_DISTANCE = np.finfo(float).max


@dataclass(frozen=True)
class VoronoiCells:
    """Each point belongs to its nearest pivot and lies within that cell's radius (minus infinity if empty)."""

    pivots: np.ndarray
    radii: np.ndarray

    def bounds(
        self, points: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield row slices with lower and upper bounds on each point's distance to the members of each cell."""
        for rows in row_slices(len(points), len(self.pivots), _MAX_BOUND_ENTRIES):
            lower_bounds, upper_bounds = np.empty(
                (2, rows.stop - rows.start, len(self.pivots))
            )
            for chunk in row_slices(*lower_bounds.shape, CHUNK_ENTRIES):
                lower_bounds[chunk], upper_bounds[chunk] = self._strip_bounds(
                    points[rows][chunk]
                )
            yield rows, lower_bounds, upper_bounds

    def _strip_bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sq_distances = squared_distances(points, self.pivots)
        pivot_norms = np.sqrt(squared_norms(self.pivots))
        tolerance = (
            _DISTANCE_TOLERANCE
            * np.add.outer(np.sqrt(squared_norms(points)), pivot_norms)
            + np.finfo(float).tiny
        )
        nearest_cells, inverse_indices = np.unique(
            sq_distances.argmin(axis=1), return_inverse=True
        )
        inter_pivot_distances = np.sqrt(
            squared_distances(self.pivots[nearest_cells], self.pivots)
        )[inverse_indices]
        hyperplane_distances = (
            sq_distances - sq_distances.min(axis=1, keepdims=True) - tolerance**2
        ) / (2 * (inter_pivot_distances + tolerance))
        pivot_distances = np.sqrt(sq_distances)
        padded_radii = self.radii + tolerance
        return (
            np.maximum(hyperplane_distances, pivot_distances - padded_radii),
            pivot_distances + padded_radii,
        )


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Choose up to ``count`` pivots by running k-means on the sample. Searches are exact for any choice of pivots."""
    sample = np.random.default_rng(0).permutation(sample)[: 32 * count]
    pivots = np.unique(sample[:count], axis=0)
    for _ in range(_PIVOT_ITERATIONS):
        cell_ids = nearest_centres(sample, pivots)
        sizes = np.bincount(cell_ids, minlength=len(pivots))
        pivots = (
            group_sums(cell_ids, sample, len(pivots))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return pivots


def locate(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell id and its distance to that cell's pivot."""
    cell_ids = nearest_centres(points, pivots)
    return cell_ids, np.sqrt(squared_norms(points - pivots[cell_ids]))


def split_into_leaves(points: np.ndarray) -> tuple[VoronoiCells, list[np.ndarray]]:
    """Split one task's points into leaf cells, and return the cells and the sorted row indices in each."""
    pivots = choose_pivots(points, max(1, len(points) // LEAF_ROWS))
    cell_ids, distances = locate(points, pivots)
    radii = np.full(len(pivots), -np.inf)
    np.maximum.at(radii, cell_ids, distances)
    return VoronoiCells(pivots, radii), group_members(cell_ids, len(pivots))


def iter_selected_row_batches(
    rows: slice, mask: np.ndarray, columns: int
) -> Iterator[np.ndarray]:
    """Yield the row indices ``mask`` selects in a slice, in batches small enough to compare with ``columns`` points."""
    row_indices = rows.start + np.flatnonzero(mask)
    return (
        row_indices[chunk]
        for chunk in row_slices(len(row_indices), columns, 2 * CHUNK_ENTRIES)
    )
