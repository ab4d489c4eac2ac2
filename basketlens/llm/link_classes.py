"""Merge overlapping star graphs of document links into one class per connected component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
)

from basketlens.operators.common.components import connected_components
from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates


def resolve_roots(links: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for both endpoints of every link, where ``root`` is the smallest reachable ID.

    Input links must satisfy ``root <= doc_id``. Most documents have a single root and are resolved by one
    aggregation. Only the overlaps between stars, which are far fewer than the links, require graph contraction.
    """
    roots, num_documents, num_overlaps = checkpoint_with_aggregates(
        links.select(explode(array("doc_id", "root")).alias("doc_id"), "root")
        .groupBy("doc_id")
        .agg(F.min("root").alias("root"), collect_set("root").alias("roots")),
        "count(*)",
        "coalesce(sum(size(roots) - 1), 0)",
        free_shuffles=True,
    )
    min_roots = roots.select("doc_id", "root")
    if not num_overlaps:
        return min_roots

    other_roots = explode(array_remove("roots", col("root")))
    edges = roots.select(
        col("root").alias("source"), other_roots.alias("target")
    ).distinct()
    components, num_stars = checkpoint_with_aggregates(
        connected_components(edges), "count(*)"
    )
    component_roots = components.groupBy("component").agg(
        F.min("node").alias("smallest")
    )
    resolved = salted_join(
        components,
        component_roots,
        "component",
        lookup_rows=num_stars,
        largest_key_rows=num_stars,
    )
    root_mapping = resolved.select(col("node").alias("root"), "smallest")
    joined = salted_join(
        min_roots,
        root_mapping,
        "root",
        "left",
        lookup_rows=num_stars,
        largest_key_rows=num_documents,
    )
    return checkpoint(
        joined.select("doc_id", coalesce("smallest", "root").alias("root"))
    )
