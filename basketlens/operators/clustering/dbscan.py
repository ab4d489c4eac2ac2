"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996) without materializing neighbour pairs.

Customer vectors are so dense that the neighbour graph is nearly complete. Following Gan and Tao,
"DBSCAN revisited" (2015), space is divided into grid *boxes* small enough that all points in a box
are neighbours. Points in a sufficiently full box are core without a neighbour count. Segments are the
connected components of a box graph, which scales with the occupied volume rather than the customer count.

1. Select *representatives* for each box: every point of a sparse box, the first point of a dense one.
2. Count neighbours for the representatives of boxes with too few points, to identify the core points.
3. Link each core representative's box to the boxes of core points within the radius, and label the components.
4. Find the lowest segment within the radius of every point. This assigns border points and checks for
   missing edges: if a core point finds a lower segment, merge the two and repeat this step.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    when,
)

from basketlens.functions.matrices import encode, to_matrix, within_radius
from basketlens.operators.common.components import connected_components, union_find
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import with_row_number
from basketlens.operators.spatial.cells import (
    iter_selected_row_batches,
    split_into_leaves,
)
from basketlens.operators.spatial.index import PointIndex
from basketlens.operators.spatial.ranges import (
    count_within_radius,
    find_min_label_within_radius,
)
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

log = logging.getLogger(__name__)

# The neighbourhood radius (eps), the core point threshold (minPts, including the point itself), and the noise label.
RADIUS = 0.5
MIN_NEIGHBOURS = 5
NOISE = -1

CROWDED_BOX = 32


@dataclass(frozen=True)
class DensityModel:
    """A fitted DBSCAN model: the core points ``(customer_id, vector, segment)`` and the neighbourhood radius."""

    core_points: DataFrame
    radius: float

    def label(self, points: DataFrame) -> DataFrame:
        """Add the lowest ``segment`` among the core points within the radius, or ``NOISE`` if there are none."""
        min_labels = find_min_label_within_radius(
            PointIndex.build(self.core_points), points, "segment", self.radius
        )
        segment = coalesce("lowest", lit(NOISE)).cast("int")
        return (
            points.join(min_labels, "customer_id", "left")
            .withColumn("segment", segment)
            .drop("lowest")
        )


def dbscan(
    points: DataFrame, radius: float = RADIUS, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Run DBSCAN and return ``(customer_id, vector, segment, point_kind)``, where the kind is core, border or noise.

    Segments are numbered from 0 by lowest core point id. Border points take the lowest segment within the radius.
    """
    if radius <= 0 or min_neighbours < 1:
        raise ValueError("DBSCAN needs a positive radius and at least one neighbour.")
    boxes_per_unit = sqrt(size("vector")) / math.nextafter(radius, 0)
    box = transform("vector", lambda x: floor(x * boxes_per_unit)).cast("string")
    index = PointIndex.build(points.select("customer_id", "vector", box.alias("box")))
    marked, core_rep_count = _mark_core_points(index, radius, min_neighbours)
    core_index = index.narrowed(marked.filter("is_core"))
    core_reps = marked.filter("is_core AND is_scout")

    # The core point with the lowest id in a box is always a representative.
    boxes = core_reps.groupBy("box").agg(F.min("customer_id"))
    segments = _label_components(
        boxes, _build_box_edges(core_index, core_reps, core_rep_count, radius)
    ).toDF("box", "segment")
    point_boxes = marked.select(
        "customer_id", "vector", "cell", when(col("is_core"), col("box")).alias("box")
    )
    while True:
        labelled = salted_join(
            point_boxes, segments, "box", "left", lookup_rows=core_rep_count
        )
        labelled = checkpoint(labelled.drop("box"))
        labelled_core = index.narrowed(labelled.filter(isnotnull("segment")))
        min_labels = find_min_label_within_radius(
            labelled_core, labelled, "segment", radius, index.size
        )
        result, conflict_count = checkpoint_with_aggregates(
            labelled.join(min_labels, "customer_id", "left"), "count(segment, lowest)"
        )
        if conflict_count == 0:
            break
        log.info(
            "%d core points reach a lower segment, so those segments are merged",
            conflict_count,
        )
        segments = _merge_segments(
            segments,
            result.selectExpr("segment AS source", "lowest AS target").dropna(),
        )

    kind = (
        when(isnotnull("segment"), "core")
        .when(isnotnull("lowest"), "border")
        .otherwise("noise")
    )
    segment = coalesce("segment", "lowest", lit(NOISE)).cast("int")
    return result.select(
        "customer_id", "vector", segment.alias("segment"), kind.alias("point_kind")
    )


def _mark_core_points(
    index: PointIndex, radius: float, min_neighbours: int
) -> tuple[DataFrame, int]:
    """Flag box representatives (``is_scout``) and core points (``is_core``), and count the points that are both."""
    is_sparse = f"box_size < {min_neighbours}"
    representatives = _select_box_representatives(
        index.rows, max(CROWDED_BOX, min_neighbours)
    )
    representatives, sparse_count = checkpoint_with_aggregates(
        representatives, f"count_if({is_sparse})"
    )
    neighbour_counts = count_within_radius(
        index, representatives.filter(is_sparse), radius, sparse_count
    )
    marked = (
        index.rows.join(
            representatives.select("customer_id", "box_size"), "customer_id", "left"
        )
        .join(neighbour_counts, "customer_id", "left")
        .selectExpr(
            *index.rows.columns,
            "box_size IS NOT NULL AS is_scout",
            # Neighbours are counted only in boxes below the threshold, so a null count implies a core point.
            f"neighbours IS NULL OR neighbours >= {min_neighbours} AS is_core",
        )
    )
    return checkpoint_with_aggregates(marked, "count_if(is_core AND is_scout)")


def _select_box_representatives(points: DataFrame, crowded: int) -> DataFrame:
    """Return representatives with ``box_size`` capped at ``crowded``. Spark applies the limit before the shuffle."""
    box_window = Window.partitionBy("box")
    return (
        points.withColumn("place", row_number().over(box_window.orderBy("customer_id")))
        .filter(col("place") <= crowded)
        .withColumn("box_size", F.max("place").over(box_window))
        .filter((col("box_size") < crowded) | (col("place") == 1))
        .drop("place")
    )


def _build_box_edges(
    core_index: PointIndex, core_reps: DataFrame, core_rep_count: int, radius: float
) -> DataFrame:
    """Build the edges of the box graph. Each tile uses union-find to emit at most one edge per box."""

    def build_tile_edges(queries: pa.Table, points: pa.Table) -> pa.Table:
        query_vectors = to_matrix(queries["vector"])
        point_vectors = to_matrix(points["vector"])
        boxes, (query_boxes, point_boxes) = encode(queries["box"], points["box"])
        roots = np.arange(len(boxes))
        leaves, members = split_into_leaves(point_vectors)
        for rows, min_dist, _ in leaves.bounds(query_vectors):
            for leaf, is_candidate in zip(members, (min_dist <= radius).T):
                leaf_roots = np.unique(roots[point_boxes[leaf]])
                if len(leaf_roots) == 1:
                    is_candidate = is_candidate & (
                        roots[query_boxes[rows]] != leaf_roots[0]
                    )
                for query_rows in iter_selected_row_batches(
                    rows, is_candidate, len(leaf)
                ):
                    query_roots = roots[query_boxes[query_rows]]
                    point_roots = roots[point_boxes[leaf]]
                    is_neighbour = within_radius(
                        query_vectors[query_rows], point_vectors[leaf], radius
                    )
                    left, right = np.nonzero(
                        is_neighbour & (query_roots[:, None] != point_roots)
                    )
                    roots = union_find(roots, query_roots[left], point_roots[right])
        return pa.table({"source": boxes, "target": boxes.take(roots)}).filter(
            roots != np.arange(len(boxes))
        )

    routed = core_index.route(
        core_reps.select("customer_id", "vector", "box"),
        lambda batch, min_dist, *_: (batch, min_dist <= radius),
    )
    return core_index.visit(
        routed, build_tile_edges, "source STRING, target STRING", core_rep_count
    )


def _merge_segments(segments: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge connected segments and return ``(box, segment)``. The old labels are already ordered by lowest id."""
    segments = checkpoint(segments.toDF("box", "old"))
    renumbered = _label_components(
        segments.select("old", "old").distinct(), edges.distinct()
    ).toDF("old", "segment")
    return salted_join(segments, renumbered, "old").select("box", "segment")


def _label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label distinct ``(node, precedence)`` rows by connected component, numbered from 0 by minimum precedence."""
    members, node_count = checkpoint_with_aggregates(
        nodes.toDF("node", "precedence")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node")),
        "count(*)",
    )
    components = members.groupBy("component").agg(F.min("precedence").alias("least"))
    numbered = with_row_number(components, "number", ["least"])
    return salted_join(members, numbered, "component", lookup_rows=node_count).select(
        "node", col("number") - 1
    )
