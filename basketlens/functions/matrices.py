"""Moving vectors between Arrow batches and NumPy, and the distance arithmetic that tasks share."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Entries in the largest temporary matrix that a task builds (16 MB of doubles).
_MAX_MATRIX_ENTRIES = 2_000_000

# Entries per matrix where a formula has many temporaries at once (0.5 MB of doubles).
CHUNK_ENTRIES = 65_536

# Upper estimate of the rounding error of |x|^2 + |y|^2 - 2xy, relative to |x|^2 + |y|^2.
_ROUNDING_TOLERANCE = 2e-15


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long vectors as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_slices(
    rows: int, columns: int, entries: int = _MAX_MATRIX_ENTRIES
) -> Iterator[slice]:
    """Cut ``rows`` into slices whose matrix against ``columns`` others stays small."""
    step = max(1, entries // max(columns, 1))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def squared_norms(points: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices; coincident points lie at exactly 0."""
    squared = _squared_distance_lower_bounds(left, right)
    return squared.clip(0, np.inf, out=squared)


def distances_in_strips(
    points: np.ndarray, height: int
) -> Callable[[np.ndarray], Iterator[tuple[slice, np.ndarray]]]:
    """A function that yields the distances from ``height`` of the points at a time to the rows it is given."""
    left = _as_left_factor(points)

    def distances_to(others: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        right = np.ascontiguousarray(_as_right_factor(others))
        for rows in (
            slice(start, start + height) for start in range(0, len(left), height)
        ):
            squared = left[rows] @ right
            # Only coincident points come out below 0, and looking for them is cheaper than clipping.
            yield rows, np.sqrt(
                squared.clip(0, np.inf) if squared.min() < 0 else squared, out=squared
            )

    return distances_to


def within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> np.ndarray:
    """Whether each row of ``left`` lies at most ``radius`` from each row of ``right``."""
    return _squared_distance_lower_bounds(left, right) <= radius**2


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each point, the index of the nearest centre."""
    nearest = np.empty(len(points), dtype=np.int32)
    half_norms = squared_norms(centres) / 2
    for rows in row_slices(len(points), len(centres), 2 * CHUNK_ENTRIES):
        closeness = points[rows] @ centres.T
        closeness -= half_norms
        nearest[rows] = closeness.argmax(axis=1)
    return nearest


def group_sums(groups: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The sum of the matrix rows in each of ``count`` groups."""
    return np.column_stack([np.bincount(groups, column, count) for column in rows.T])


def group_members(groups: np.ndarray, count: int) -> list[np.ndarray]:
    """The ascending row numbers in each of ``count`` groups."""
    order = np.argsort(groups, kind="stable")
    return np.split(order, np.cumsum(np.bincount(groups, minlength=count))[:-1])


def encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct values of several columns, and each column as indexes into them."""
    encoded = pa.concat_arrays(
        [column.combine_chunks() for column in columns]
    ).dictionary_encode("encode")
    ends = np.cumsum([len(column) for column in columns])
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), ends[:-1])


def _squared_distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances by one matrix product, less its rounding error, so that none comes out too long."""
    return _as_left_factor(left) @ _as_right_factor(right)


def _as_left_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            points,
            squared_norms(points) * (1 - _ROUNDING_TOLERANCE),
            np.ones(len(points)),
        ]
    )


def _as_right_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            -2 * points,
            np.ones(len(points)),
            squared_norms(points) * (1 - _ROUNDING_TOLERANCE),
        ]
    ).T
