"""Near-duplicate clustering with a chosen-path similarity join on MinHash signatures.

1. Compute each document's signature in one scan, and deduplicate documents with identical shingle sets.
2. Route the remaining documents down independent trees, branching on the MinHash values each node selects.
3. Compare all pairs in small nodes, and verify every link against the full shingle sets.
4. Compare large nodes in random blocks first, which merges a large group of near duplicates into one cluster
   at linear cost. Then count the node's outliers, its members outside the largest cluster. Stop if there are
   none, compare them with all members block by block if there are few, and split the node if there are many.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log2,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from basketlens.llm.batches import map_text_chunks, to_bytes_and_offsets
from basketlens.llm.chosen_path import (
    NUM_MINHASHES,
    ChosenPathForest,
    compute_minhash_signatures,
)
from basketlens.llm.columns import temp_column_name, with_struct_fields
from basketlens.llm.leaf_comparison import (
    find_verified_links,
    fetch_texts,
    seat_suspects,
)
from basketlens.llm.link_classes import resolve_roots
from basketlens.llm.words import shingle_sets
from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

SHINGLE_WORDS = 5
MAX_LEAF_SIZE = 1000

# Tree depth computed during the initial scan. A depth of 1 would leave a large node for every common passage.
_INITIAL_DEPTH = 2

_MEMBER_SCHEMA = "node BIGINT, doc_id BIGINT, class_id BIGINT"
_SIGNATURE_SCHEMA = "n_shingles BIGINT, n_bytes BIGINT, fingerprint BINARY, sketch BINARY, tokens BINARY, nodes ARRAY<BIGINT>"


def cluster_near_duplicates(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = SHINGLE_WORDS,
    small_node: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every input row.

    A document's shingle set is its distinct ``shingle_words``-word n-grams, or the whole text if shorter. Words
    are split on ASCII whitespace and ASCII-lowercased, and shingles are compared as 64-bit hashes.
    Documents are linked if their Jaccard similarity is at least the forest's threshold. ``component_id`` is the
    smallest id in the connected component, and the document with that id is marked ``kept``.

    ``doc_id`` is an integer. Texts that are null or have no words are never linked. Rows sharing an id count as
    one document, with the links of all their texts. Rows with a null id have no component and are kept.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    signatures = checkpoint(
        _with_signatures(texts, forest, shingle_words).drop("text", "tokens")
    )
    valid_docs = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_docs, max_copies = checkpoint_with_aggregates(
        valid_docs.groupBy("fingerprint", "n_shingles", "sketch", "nodes").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            count("*").alias("copies"),
        ),
        "coalesce(max(copies), 0)",
        free_shuffles=True,
    )
    duplicate_roots = unique_docs.filter(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("root")
    )
    exact_links = salted_join(
        valid_docs.select("fingerprint", "doc_id"),
        duplicate_roots,
        "fingerprint",
        largest_key_rows=max_copies,
    )
    clusters = _similarity_join(
        unique_docs,
        exact_links.select("doc_id", "root"),
        texts,
        forest,
        shingle_words,
        small_node,
    )

    # Null ids would never match, so give them an arbitrary join key to avoid skew.
    join_key = coalesce("doc_id", xxhash64("fingerprint")).alias("key")
    labelled = signatures.select("doc_id", "n_shingles", join_key).join(
        clusters.toDF("key", "root"), "key", "left"
    )
    component = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = SHINGLE_WORDS,
    small_node: int = MAX_LEAF_SIZE,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, unchanged.

    Rows with the same id and text are deduplicated, keeping the first by the JSON of their other columns.
    All rows with a null id are kept.
    """
    join_key = temp_column_name()
    clusters = cluster_near_duplicates(
        documents, forest, shingle_words, small_node
    ).filter("doc_id IS NOT NULL")
    duplicate_ids, num_duplicate_ids, num_kept_ids = checkpoint_with_aggregates(
        clusters.groupBy(col("doc_id").alias(join_key), "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count"),
        "count(*)",
        "count_if(kept)",
    )

    def filter_by_ids(how: str, ids: DataFrame, num_ids: int) -> DataFrame:
        keyed = documents.withColumn(join_key, col("doc_id").cast("bigint"))
        return salted_join(
            keyed, ids.select(join_key), join_key, how, lookup_rows=num_ids
        ).drop(join_key)

    unique_rows = filter_by_ids("anti", duplicate_ids, num_duplicate_ids)
    return (
        unique_rows.union(
            _drop_exact_duplicates(
                filter_by_ids("inner", duplicate_ids.filter("kept"), num_kept_ids)
            )
        )
        if num_kept_ids
        else unique_rows
    )


def _drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    grouped = documents.select(struct("*").alias("whole")).groupBy(
        "whole.doc_id", "whole.text"
    )
    return grouped.agg(
        min_by("whole", to_json(col("whole").dropFields("text"))).alias("first")
    ).select("first.*")


def _with_signatures(
    texts: DataFrame, forest: ChosenPathForest, shingle_words: int
) -> DataFrame:
    return with_struct_fields(
        texts,
        map_text_chunks(
            "text",
            partial(_compute_signatures, forest, forest.roots(), shingle_words),
            _SIGNATURE_SCHEMA,
        ),
    )


def _compute_signatures(
    forest: ChosenPathForest, roots: np.ndarray, shingle_words: int, texts: pa.Array
) -> dict:
    doc_shingles = shingle_sets(texts, shingle_words)
    minhashes = compute_minhash_signatures(doc_shingles)
    rows = np.repeat(np.arange(len(doc_shingles)), len(roots))
    nodes = np.tile(roots, len(doc_shingles))
    for _ in range(min(_INITIAL_DEPTH, forest.max_depth)):
        rows, nodes = forest.branch(rows, nodes, minhashes)
    offsets = np.searchsorted(rows, np.arange(len(doc_shingles) + 1)).astype(np.int32)
    return {
        "n_shingles": [len(shingles) for shingles in doc_shingles],
        "n_bytes": pc.binary_length(texts).to_numpy(),
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        "sketch": [row.tobytes() for row in np.packbits(minhashes >= 2**63, axis=1)],
        # One byte of each MinHash value is enough for branching at deeper levels.
        "tokens": [row.tobytes() for row in minhashes.astype(np.uint8)],
        "nodes": pa.ListArray.from_arrays(offsets, nodes.view(np.int64)),
    }


def _similarity_join(
    unique_docs: DataFrame,
    exact_links: DataFrame,
    texts: DataFrame,
    forest: ChosenPathForest,
    shingle_words: int,
    small_node: int,
) -> DataFrame:
    """Return ``(doc_id, root)`` for every linked document. The corpus is shuffled only once, to fetch texts."""
    assign_candidates = partial(
        seat_suspects, forest=forest, block_documents=max(small_node // 2, 1)
    )
    doc_nodes = unique_docs.select(explode("nodes").alias("node"), "doc_id")
    shared_nodes, max_node_size, num_large_nodes = checkpoint_with_aggregates(
        doc_nodes.groupBy("node").agg(count("*").alias("size")).filter(col("size") > 1),
        "coalesce(max(size), 0)",
        f"count_if(size > {small_node})",
        free_shuffles=True,
    )
    initial_cluster = col("doc_id").alias("class_id")
    node_members = salted_join(
        doc_nodes, shared_nodes, "node", largest_key_rows=max_node_size
    )
    large_node_members = checkpoint(
        salted_join(
            doc_nodes,
            shared_nodes.filter(col("size") > small_node),
            "node",
            lookup_rows=num_large_nodes,
        )
    )
    candidates = assign_candidates(
        node_members.select(
            "node", _tile_id(_block_id("size", small_node)), "doc_id", initial_cluster
        ),
        unique_docs,
    )
    deferred_docs = large_node_members.select(
        "doc_id", initial_cluster, lit(None).alias("seat")
    )
    candidate_texts = checkpoint(
        fetch_texts(candidates.union(deferred_docs), texts), free_shuffles=True
    )
    clusters = resolve_roots(
        exact_links.union(find_verified_links(candidate_texts, forest, shingle_words))
    )
    if not num_large_nodes:
        return clusters

    members = large_node_members.join(clusters, "doc_id", "left").selectExpr(
        "node", "doc_id", "coalesce(root, doc_id) AS class_id"
    )
    deferred_texts = candidate_texts.filter("later").select("doc_id", "text")
    signatures = checkpoint(
        _with_signatures(deferred_texts, forest, shingle_words).drop("text", "nodes")
    )
    leaves = list(
        _split_large_nodes(
            members, signatures.select("doc_id", "tokens"), forest, small_node
        )
    )
    if not leaves:
        return clusters
    second_pass_texts = fetch_texts(
        assign_candidates(reduce(DataFrame.union, leaves), signatures), deferred_texts
    )
    return resolve_roots(
        clusters.union(find_verified_links(second_pass_texts, forest, shingle_words))
    )


def _split_large_nodes(
    members: DataFrame, minhashes: DataFrame, forest: ChosenPathForest, small_node: int
) -> Iterator[DataFrame]:
    """Split large nodes level by level and yield their leaves. All nodes left at the maximum depth are tiled."""
    for depth in range(min(_INITIAL_DEPTH, forest.max_depth), forest.max_depth + 1):
        members = checkpoint(members, free_shuffles=True)
        node_stats, num_nodes, max_outliers = checkpoint_with_aggregates(
            members.groupBy("node", "class_id")
            .count()
            .groupBy("node")
            .agg(
                F.sum("count").alias("size"),
                F.max(struct("count", "class_id")).alias("main"),
            )
            .selectExpr(
                "node",
                "size",
                "size - main.count AS outsiders",
                "main.class_id AS main_class",
            )
            .filter(col("outsiders") > 0),
            "count(*)",
            "coalesce(max(outsiders), 0)",
        )
        if not max_outliers:
            return
        unresolved_members = salted_join(
            members, node_stats, "node", lookup_rows=num_nodes
        )
        if max_outliers <= small_node or depth == forest.max_depth:
            yield _build_outlier_tiles(unresolved_members, small_node)
            return
        yield _build_outlier_tiles(
            unresolved_members.filter(col("outsiders") <= small_node), small_node
        )
        members_to_split = unresolved_members.filter(
            col("outsiders") > small_node
        ).select("node", "doc_id", "class_id")
        members = members_to_split.join(minhashes, "doc_id").mapInArrow(
            partial(_assign_child_nodes, forest), _MEMBER_SCHEMA
        )


def _assign_child_nodes(
    forest: ChosenPathForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        minhashes = np.frombuffer(
            to_bytes_and_offsets(batch["tokens"])[0], np.uint8
        ).reshape(-1, NUM_MINHASHES)
        rows, nodes = forest.branch(
            np.arange(len(batch)), batch["node"].to_numpy().view(np.uint64), minhashes
        )
        yield batch.select(["doc_id", "class_id"]).take(rows).add_column(
            0, "node", pa.array(nodes.view(np.int64))
        )


def _build_outlier_tiles(members: DataFrame, small_node: int) -> DataFrame:
    """Build one comparison tile per (member block, outlier block) pair in each node."""

    def list_block_ids(count_col: str) -> Column:
        return sequence(
            _num_blocks(count_col, small_node),
            2 * _num_blocks(count_col, small_node) - 1,
        )

    member_tiles = transform(
        list_block_ids("outsiders"),
        lambda block: _tile_id(_block_id("size", small_node), block),
    )
    outlier_tiles = transform(
        list_block_ids("size"),
        lambda block: _tile_id(block, _block_id("outsiders", small_node)),
    )
    tiles = when(col("class_id") == col("main_class"), member_tiles).otherwise(
        array_union(member_tiles, outlier_tiles)
    )
    return members.select("node", explode(tiles).alias("tile"), "doc_id", "class_id")


def _num_blocks(count_col: str, small_node: int) -> Column:
    """Return the smallest power-of-two block count that averages at most ``small_node`` documents per block."""
    return F.pow(lit(2), ceil(log2(ceil(col(count_col) / small_node)))).cast("bigint")


def _block_id(count_col: str, small_node: int) -> Column:
    """Return a document's block id, from n to 2n - 1 for n blocks.

    Nodes hash-partition their members with one of only two salts. Blocks with the same salt nearly coincide,
    so their texts are shuffled together, while blocks with the other salt connect them to each other.
    """
    num_blocks = _num_blocks(count_col, small_node)
    return num_blocks + pmod(xxhash64(pmod("node", lit(2)), "doc_id"), num_blocks)


def _tile_id(member_block: Column, *outlier_block: Column) -> Column:
    salt = when(member_block > 1, pmod("node", lit(2))).otherwise(0)
    return xxhash64(salt, member_block, *outlier_block).alias("tile")
