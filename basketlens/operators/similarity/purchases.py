"""Exact top-k matches by purchase history, even when a third of all customers buy the same product.

A self-join on product would produce a row for every pair of buyers of every product. Instead:

1. Identical baskets are deduplicated: each is searched once, and only its lowest customer ids are candidates.
2. The top buyers of a popular product give all of its buyers a score threshold (``floor``): a lower
   bound on the score of their k-th match.
3. Long-tail products go through a block nested loop join. Each task keeps one partition of baskets in memory,
   streams serialized blocks, sums the partial scores and keeps the few pairs that could make the top k.
   Blocks are replicated one stream partition at a time, and each step's shuffle files are freed after its checkpoint.
4. Pairs of popular-product buyers are never fully enumerated. Pairs that share no other product are
   pruned unless their upper bound reaches the threshold.
5. The remaining pairs get the popular-product part of their scores added, and are ranked.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    nth_value,
    row_number,
    xxhash64,
    zeroifnull,
)

from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import with_row_number
from basketlens.operators.similarity.baskets import (
    compute_basket_stats,
    compute_net_quantities,
    aggregate_positive_scores,
    score_terms,
    normalize_basket_entries,
)
from basketlens.operators.similarity.best_sellers import (
    SCORE_TOLERANCE,
    find_top_buyer_pairs,
    find_popular_candidate_pairs,
    compute_score_bounds,
)
from basketlens.operators.similarity.contenders import BLOCK_ENTRIES, contending_terms
from basketlens.operators.similarity.lookalikes import DEFAULT_TOP_K
from basketlens.operators.spatial.blocks import block_nested_loop_join_in_passes
from basketlens.operators.spatial.nearest import rank_matches
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

# A product is popular if its buyers exceed both this count and this fraction of all customers. Pairs that share
# a popular product are materialized as rows, so the number of such products must not grow with the dataset.
POPULAR_BUYERS = 3_000
POPULARITY_THRESHOLD = 0.1

# Maximum relative error of an approximate match's score against the exact match at the same rank.
MAX_SCORE_ERROR = 0.045

# Target multiplications per task. Small workloads are not spread over all cores, and a basket that
# could exceed this on its own is split across tasks.
BLOCK_WORK = 30_000_000

# Limits on the average number of basket entries per task, for the build side and the stream side.
HELD_ENTRIES = 5_000_000
PASSING_ENTRIES = 30_000_000

# Default score bounds for a basket with no popular products.
_DEFAULT_BOUNDS = {"floor": 0.0, "popular_length": 0.0, "popular_hash": ""}


def exact_purchase_matches(
    transactions: DataFrame, matches: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each customer's top matches by cosine similarity of net product quantities (positive scores only)."""
    return _find_purchase_matches(transactions, matches, shortfall=0.0)


def approximate_purchase_matches(
    transactions: DataFrame,
    matches: int = DEFAULT_TOP_K,
    shortfall: float = MAX_SCORE_ERROR,
) -> DataFrame:
    """Return as many matches as the exact search, with true scores within relative error ``shortfall`` of the best.

    Long-tail products are handled exactly. Buyers of a popular product are paired only if they could
    outscore its top buyers by more than ``shortfall``, which prunes the many customers who buy little else.
    """
    if not 0 <= shortfall < 1:
        raise ValueError("The shortfall is a share from 0 to below 1.")
    return _find_purchase_matches(transactions, matches, shortfall)


def _find_purchase_matches(
    transactions: DataFrame, matches: int, shortfall: float
) -> DataFrame:
    quantities = checkpoint(compute_net_quantities(transactions), free_shuffles=True)
    baskets, (products, max_buyers, entry_count, multiplication_count) = (
        run_concurrently(
            transactions.sparkSession,
            lambda: compute_basket_stats(quantities),
            lambda: checkpoint_with_aggregates(
                quantities.groupBy("product_id").agg(count("*").alias("buyers")),
                "coalesce(max(buyers), 0)",
                "coalesce(sum(buyers), 0)",
                "coalesce(sum(pow(buyers, 2)), 0)",
                free_shuffles=True,
            ),
        )
    )
    buyer_threshold = max(POPULAR_BUYERS, POPULARITY_THRESHOLD * baskets.count())

    duplicate_rank = row_number().over(
        Window.partitionBy("signature").orderBy("customer_id")
    )
    candidates, candidate_count, max_basket_size = checkpoint_with_aggregates(
        baskets.withColumn("copy", duplicate_rank).filter(col("copy") <= matches + 1),
        "count(*)",
        "coalesce(max(size), 0)",
        free_shuffles=True,
    )
    long_tail_products = products.filter(col("buyers") <= buyer_threshold)
    product_index = with_row_number(
        long_tail_products, "product", [desc("buyers"), "product_id"]
    ).drop("buyers")
    long_tail_quantities = salted_join(
        quantities,
        product_index,
        "product_id",
        largest_key_rows=min(max_buyers, buyer_threshold),
    )
    grid = _plan_task_grid(quantities, entry_count, multiplication_count)
    long_tail_terms_fn = partial(
        _compute_long_tail_terms,
        long_tail_quantities.drop("product_id"),
        grid,
        max_basket_size,
        matches,
    )
    if max_buyers > buyer_threshold:
        popular_products = products.filter(col("buyers") > buyer_threshold)
        terms = _compute_terms_with_popular_products(
            quantities,
            popular_products,
            candidates,
            long_tail_terms_fn,
            matches,
            shortfall,
        )
    else:
        terms = long_tail_terms_fn(
            candidates.withColumns(
                {name: lit(value) for name, value in _DEFAULT_BOUNDS.items()}
            )
        )
    top_matches = rank_matches(
        aggregate_positive_scores(terms, candidates, candidate_count), matches
    ).drop("match_rank")

    # Expand back to all customers: each gets the matches of its basket's representative, plus the representative.
    representatives = candidates.filter(col("copy") == 1).select(
        "customer_id", "signature"
    )
    basket_matches = representatives.join(top_matches, "customer_id").drop(
        "customer_id"
    )
    basket_matches = basket_matches.union(
        representatives.select("signature", "customer_id", lit(1.0))
    )
    customers = baskets.select("customer_id", "signature")
    customer_matches = salted_join(
        customers,
        basket_matches,
        "signature",
        lookup_rows=candidate_count * (matches + 1),
    )
    return rank_matches(customer_matches.drop("signature"), matches)


def _compute_terms_with_popular_products(
    quantities: DataFrame,
    popular_products: DataFrame,
    candidates: DataFrame,
    long_tail_terms_fn: Callable[[DataFrame], DataFrame],
    matches: int,
    shortfall: float,
) -> DataFrame:
    """Compute the long-tail and popular-product score terms of all pairs that could make the top k."""
    popular_products, popular_count = checkpoint_with_aggregates(
        popular_products, "count(*)"
    )
    popular_quantities = checkpoint(
        salted_join(
            quantities, popular_products, "product_id", lookup_rows=popular_count
        )
    )
    entries = checkpoint(normalize_basket_entries(popular_quantities, candidates))
    bounds = checkpoint(compute_score_bounds(entries, matches))
    basket_bounds = bounds.withColumn(
        "popular_hash", col("popular_hash").cast("string")
    ).select("number", *_DEFAULT_BOUNDS)
    long_tail_terms = checkpoint(
        long_tail_terms_fn(
            candidates.join(basket_bounds, "number", "left").fillna(_DEFAULT_BOUNDS)
        ),
        free_shuffles=True,
    )
    pruning_bounds = bounds.withColumn("floor", col("floor") / (1 - shortfall))
    pairs = long_tail_terms.drop("term").union(
        find_popular_candidate_pairs(entries, pruning_bounds, long_tail_terms, matches)
    )
    if shortfall:
        pairs = pairs.union(find_top_buyer_pairs(entries, matches))
    return long_tail_terms.union(score_terms(pairs.distinct(), entries))


def _plan_task_grid(
    quantities: DataFrame, entry_count: int, multiplication_count: float
) -> tuple[int, int]:
    """Choose build and stream partition counts that bound task size and use all cores unless the workload is small."""
    cores = quantities.sparkSession.sparkContext.defaultParallelism
    build_partitions = max(
        1,
        math.ceil(entry_count / HELD_ENTRIES),
        min(cores, int(30 * multiplication_count / BLOCK_WORK)),
    )
    return build_partitions, math.ceil(
        max(1, math.sqrt(entry_count / HELD_ENTRIES), entry_count / PASSING_ENTRIES)
    )


def _compute_long_tail_terms(
    quantities: DataFrame,
    grid: tuple[int, int],
    largest: int,
    matches: int,
    candidates: DataFrame,
) -> DataFrame:
    """Return the long-tail part of the score as ``(number, partner, term)`` for pairs that could make the top k."""
    basket_size_limit = BLOCK_WORK // POPULAR_BUYERS
    if largest <= basket_size_limit:
        return _compute_block_terms(quantities, candidates, grid, matches)
    candidates = candidates.withColumn("is_large", col("size") > basket_size_limit)
    quantities = checkpoint(quantities, free_shuffles=True)
    small_basket_quantities = salted_join(
        quantities,
        candidates.filter("is_large").select("customer_id"),
        "customer_id",
        "left_anti",
    )
    block_terms = _compute_block_terms(
        small_basket_quantities, candidates, grid, matches
    )
    return block_terms.union(
        _compute_large_basket_terms(
            checkpoint(
                normalize_basket_entries(quantities, candidates), free_shuffles=True
            )
        )
    )


def _compute_block_terms(
    quantities: DataFrame, candidates: DataFrame, grid: tuple[int, int], matches: int
) -> DataFrame:
    vector_columns = ["number", "length", "popular_length", "products", "quantities"]
    baskets = checkpoint(
        # Repartition first to skip map-side aggregation, which cannot shrink collected lists.
        quantities.repartition("customer_id")
        .groupBy("customer_id")
        .agg(expr("sort_array(collect_list(struct(product, quantity))) AS entries"))
        .selectExpr(
            "customer_id",
            "entries.product AS products",
            "entries.quantity AS quantities",
        )
        .join(candidates, "customer_id")
        .select(*vector_columns, "customer_id", "popular_hash", "floor", "copy"),
        free_shuffles=True,
    )
    build_df = baskets.filter("copy = 1").select(*vector_columns, "floor")
    stream_df = baskets.drop("floor", "copy")
    # Order by a hash to spread large baskets evenly across stream partitions.
    stream_df = stream_df.withColumn("lot", xxhash64("customer_id"))
    (build_partitions, stream_partitions), search_fn = grid, partial(
        contending_terms, matches=matches, block_entries=BLOCK_ENTRIES
    )
    schema = "number BIGINT, partner BIGINT, term DOUBLE, unknown DOUBLE"
    terms = block_nested_loop_join_in_passes(
        build_df,
        stream_df,
        build_partitions,
        search_fn,
        schema,
        stream_partitions,
        ["lot"],
    )
    return (
        terms if stream_partitions == 1 else _prune_by_global_threshold(terms, matches)
    ).drop("unknown")


def _prune_by_global_threshold(terms: DataFrame, matches: int) -> DataFrame:
    """Keep the candidate pairs whose upper bound reaches the score threshold across all stream partitions."""
    lower_bound = col("term") - col("unknown")
    rank_window = Window.partitionBy("number").orderBy(lower_bound.desc())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_threshold = terms.withColumn(
        "floor", zeroifnull(nth_value(lower_bound, matches + 1).over(unbounded_window))
    )
    return with_threshold.filter(
        f"greatest(term, 0) + unknown >= floor - {SCORE_TOLERANCE}"
    ).drop("floor")


def _compute_large_basket_terms(entries: DataFrame) -> DataFrame:
    """Join on product to compute the score terms of all pairs involving a basket too large for a block."""
    large_entries = entries.filter("is_large").selectExpr(
        "product", "number AS partner", "copy their_copy", "weight theirs"
    )
    terms = checkpoint(
        salted_join(entries, large_entries, "product")
        .groupBy("number", "partner", "copy", "their_copy", "is_large")
        .agg(expr("sum(weight * theirs) AS term")),
        free_shuffles=True,
    )
    reversed_terms = terms.filter("their_copy = 1 AND NOT is_large").select(
        "partner", "number", "term"
    )
    return (
        terms.filter("copy = 1")
        .select("number", "partner", "term")
        .union(reversed_terms)
    )
