"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash, which shrinks the graph by
a constant factor regardless of its diameter. Once few enough edges remain, a single task computes
their components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from basketlens.functions.matrices import encode
from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint_with_aggregates

MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(source, target)``.

    Each component is identified by an arbitrary one of its nodes.
    """
    edges, edge_count = checkpoint_with_aggregates(
        edges.select("source", "target"), "count(*)"
    )
    mappings = []
    while edge_count > max_edges_per_task:
        mapping, node_count = checkpoint_with_aggregates(
            _merge_into_neighbour(edges, seed=len(mappings)), "count(*)"
        )
        edges, edge_count = checkpoint_with_aggregates(
            _contract_edges(edges, mapping, node_count), "count(*)"
        )
        mappings.append(mapping)

    node_type = edges.schema["source"].dataType.simpleString()
    components = edges.groupBy().applyInArrow(
        _compute_local_components, f"node {node_type}, component {node_type}"
    )
    for mapping in reversed(mappings):
        lookup, node_count = checkpoint_with_aggregates(
            components.withColumnRenamed("node", "merged"), "count(*)"
        )
        joined = salted_join(mapping, lookup, "merged", "left", lookup_rows=node_count)
        components = joined.select(
            "node", coalesce("component", "merged").alias("component")
        )
    return components


def union_find(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each node's root after adding the edges to a forest, given each node's current root in ``roots``."""
    roots = roots.copy()
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("node")
        )

    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(build_sort_key("source"), build_sort_key("target")).alias("ticket"),
        )
        .groupBy("node")
        .agg(F.min("ticket")["node"].alias("merged"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame, node_count: int) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = salted_join(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            lookup_rows=node_count,
        )
    return (
        edges.filter(col("new_source") != col("new_target"))
        .selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, (sources, targets) = encode(edges["source"], edges["target"])
    return pa.table(
        {
            "node": nodes,
            "component": nodes.take(
                union_find(np.arange(len(nodes)), sources, targets)
            ),
        }
    )
