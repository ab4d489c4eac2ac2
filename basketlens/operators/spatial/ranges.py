"""Exact aggregates over all indexed points within a radius of each probe.

Point pairs are never materialized as rows. Cells outside the radius are pruned, and cells fully inside
it use their per-cell aggregate, so only cells that cross the boundary need pairwise comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from basketlens.functions.matrices import to_matrix, within_radius
from basketlens.operators.spatial.blocks import plan_pair_grid, block_nested_loop_join
from basketlens.operators.spatial.cells import (
    iter_selected_row_batches,
    split_into_leaves,
)
from basketlens.operators.spatial.index import PointIndex, get_id_type

# Maximum number of probe points per task when counting neighbours within a large radius.
HELD_POINTS = 500_000

_NO_LABEL = np.iinfo(np.int64).max


def count_within_radius(
    index: PointIndex, probes: DataFrame, radius: float, probe_count: int | None = None
) -> DataFrame:
    """Count the indexed points within ``radius`` (inclusive) of each probe, as ``(customer_id, neighbours)``."""

    def prune_cells(
        batch: pa.RecordBatch,
        min_dist: np.ndarray,
        max_dist: np.ndarray,
        cell_sizes: np.ndarray,
    ):
        fully_inside = max_dist <= radius
        return (
            _replaced(batch, "neighbours", fully_inside @ cell_sizes),
            (min_dist <= radius) & ~fully_inside,
        )

    def count_matches(probes: pa.Table, points: pa.Table) -> pa.Table:
        counts = _count_neighbours(
            to_matrix(probes["vector"]), to_matrix(points["vector"]), radius
        )
        return pa.table({"customer_id": probes["customer_id"], "neighbours": counts})

    initial = probes.select(
        "customer_id", "vector", lit(0).cast("bigint").alias("neighbours")
    )
    routed = index.route(initial, prune_cells, figure=(count("*"), 0))
    schema = f"customer_id {get_id_type(probes)}, neighbours BIGINT"
    partial_counts = index.visit(
        routed.drop("neighbours"), count_matches, schema, probe_count
    )
    return (
        routed.select("customer_id", "neighbours")
        .union(partial_counts)
        .groupBy("customer_id")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def count_within_large_radius(points: DataFrame, radius: float) -> DataFrame:
    """Self-join variant of ``count_within_radius`` for a radius that covers a large share of the points.

    Each point would be routed to most cells, so this streams the cells in a block nested loop join instead.
    """
    index = PointIndex.build(points)
    probes = index.rows.select(
        monotonically_increasing_id().alias("point"), "customer_id", "vector"
    )
    streamed = index.rows.select("cell", "customer_id", "vector")

    def count_matches(probes: pa.Table, blocks: Iterator[pa.Table]) -> pa.Table:
        probe_vectors = to_matrix(probes["vector"])
        counts = np.zeros(len(probe_vectors), dtype=np.int64)
        for block in blocks:
            counts += _count_neighbours(
                probe_vectors, to_matrix(block["vector"]), radius
            )
        return pa.table(
            {
                "point": probes["point"],
                "customer_id": probes["customer_id"],
                "neighbours": counts,
            }
        )

    probe_partitions, stream_partitions = plan_pair_grid(
        points, index.size, HELD_POINTS
    )
    schema = f"point BIGINT, customer_id {get_id_type(points)}, neighbours BIGINT"
    partial_counts = block_nested_loop_join(
        probes,
        streamed,
        probe_partitions,
        count_matches,
        schema,
        stream_partitions,
        ["cell", "customer_id"],
    )
    return (
        partial_counts.groupBy("point", "customer_id")
        .agg(F.sum("neighbours").alias("neighbours"))
        .drop("point")
    )


def find_min_label_within_radius(
    index: PointIndex,
    probes: DataFrame,
    label: str,
    radius: float,
    probe_count: int | None = None,
) -> DataFrame:
    """Find the minimum integer ``label`` of the indexed points within ``radius``, as ``(customer_id, lowest)``.

    A probe with its own label is returned only if a lower label is within the radius, and is routed
    only to cells that contain a lower label. Probes with no points within the radius are omitted.
    """

    def prune_cells(
        batch: pa.RecordBatch,
        min_dist: np.ndarray,
        max_dist: np.ndarray,
        cell_minima: np.ndarray,
    ):
        min_labels = np.minimum(
            batch["own"].to_numpy(),
            np.where(max_dist <= radius, cell_minima, _NO_LABEL).min(axis=1),
        )
        return _replaced(batch, "lowest", min_labels), (min_dist <= radius) & (
            cell_minima < min_labels[:, None]
        )

    def find_lower_labels(probes: pa.Table, points: pa.Table) -> pa.Table:
        probe_vectors = to_matrix(probes["vector"])
        point_vectors = to_matrix(points["vector"])
        labels = points[label].to_numpy().astype(np.int64)
        initial_labels = probes["lowest"].to_numpy()
        leaves, leaf_indices = split_into_leaves(point_vectors)
        leaf_minima = np.array(
            [labels[leaf].min(initial=_NO_LABEL) for leaf in leaf_indices]
        )
        min_labels = initial_labels.copy()
        for rows, min_dist, max_dist in leaves.bounds(probe_vectors):
            min_labels[rows] = np.minimum(
                min_labels[rows],
                np.where(max_dist <= radius, leaf_minima, _NO_LABEL).min(axis=1),
            )
            for leaf, leaf_min, in_range in zip(
                leaf_indices, leaf_minima, (min_dist <= radius).T
            ):
                for batch_rows in iter_selected_row_batches(
                    rows, in_range & (leaf_min < min_labels[rows]), len(leaf)
                ):
                    is_neighbour = within_radius(
                        probe_vectors[batch_rows], point_vectors[leaf], radius
                    )
                    min_labels[batch_rows] = np.minimum(
                        min_labels[batch_rows],
                        np.where(is_neighbour, labels[leaf], _NO_LABEL).min(axis=1),
                    )
        return pa.table(
            {"customer_id": probes["customer_id"], "lowest": min_labels}
        ).filter(min_labels < initial_labels)

    probe_label = coalesce(
        col(label) if label in probes.columns else lit(None), lit(_NO_LABEL)
    )
    initial = probes.select(
        "customer_id", "vector", probe_label.alias("own"), probe_label.alias("lowest")
    )
    routed = index.route(initial, prune_cells, figure=(F.min(label), _NO_LABEL))
    partial_minima = index.visit(
        routed.drop("own"),
        find_lower_labels,
        f"customer_id {get_id_type(probes)}, lowest BIGINT",
        probe_count,
    )
    return (
        routed.filter(col("lowest") < col("own"))
        .select("customer_id", "lowest")
        .union(partial_minima)
        .groupBy("customer_id")
        .agg(F.min("lowest").alias("lowest"))
    )


def _count_neighbours(
    probe_vectors: np.ndarray, point_vectors: np.ndarray, radius: float
) -> np.ndarray:
    leaves, leaf_indices = split_into_leaves(point_vectors)
    counts = np.zeros(len(probe_vectors), dtype=np.int64)
    for rows, min_dist, max_dist in leaves.bounds(probe_vectors):
        fully_inside = max_dist <= radius
        counts[rows] = fully_inside @ np.array([len(leaf) for leaf in leaf_indices])
        for leaf, crosses_boundary in zip(
            leaf_indices, ((min_dist <= radius) & ~fully_inside).T
        ):
            for batch_rows in iter_selected_row_batches(
                rows, crosses_boundary, len(leaf)
            ):
                counts[batch_rows] += within_radius(
                    probe_vectors[batch_rows], point_vectors[leaf], radius
                ).sum(axis=1, dtype=np.int32)
    return counts


def _replaced(batch: pa.RecordBatch, column: str, values: np.ndarray) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index(column), column, pa.array(values)
    )
