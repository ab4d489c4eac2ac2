"""Score bounds that prune candidates to avoid an all-pairs join among buyers of popular products.

In this module, ``entries`` holds each basket's popular products with their ``weight`` in its unit vector.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    lit,
    log2,
    row_number,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)

from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import top_n_per_group
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

# Tolerance for bound comparisons, covering single-precision error and score rounding.
SCORE_TOLERANCE = 1e-6


def compute_score_bounds(entries: DataFrame, matches: int) -> DataFrame:
    """Compute a lower bound (``floor``) on each buyer's k-th best score, and their popular subvector's norm and hash."""
    signed_entries = _with_refund_columns(entries)
    cutoff_buyers = _select_top_buyers(signed_entries, matches).filter(
        col("place") == matches + 1
    )
    cutoff_weights = cutoff_buyers.selectExpr(
        "product_id", "is_refund", "weight AS proven"
    )
    # At least ``matches`` other buyers reach the cutoff weight for this product. The rest of their basket
    # can lower the score only where it overlaps with the customer's other refunds.
    lower_bound_expr = "weight * proven - other_refunds * sqrt(1 - proven * proven)"
    hashes = [bit_xor(xxhash64(lit(seed), "product_id", "weight")) for seed in range(2)]
    return (
        salted_join(signed_entries, cutoff_weights, ["product_id", "is_refund"], "left")
        .groupBy("number", "customer_id")
        .agg(
            expr(f"greatest(max({lower_bound_expr}) - {SCORE_TOLERANCE}, 0) AS floor"),
            expr("sqrt(sum(weight * weight)) AS popular_length"),
            array(*hashes).alias("popular_hash"),
        )
    )


def find_top_buyer_pairs(entries: DataFrame, matches: int) -> DataFrame:
    """Return ``(number, partner)`` pairing each buyer with their products' top buyers, who set the lower bound."""
    signed_entries = _with_refund_columns(entries)
    top_buyers = _select_top_buyers(signed_entries, matches).selectExpr(
        "product_id", "is_refund", "number AS partner"
    )
    return salted_join(
        signed_entries.filter("copy = 1"), top_buyers, ["product_id", "is_refund"]
    ).select("number", "partner")


def find_popular_candidate_pairs(
    entries: DataFrame, bounds: DataFrame, long_tail_terms: DataFrame, matches: int
) -> DataFrame:
    """Return the ``(number, partner)`` pairs that could reach the top k through popular products alone.

    A pair is generated at its least popular shared product, and only if both customers have enough
    weight on that product and the more popular ones to reach the lower bound (the prefix bound of
    Anastasiu and Karypis, "L2Knng", 2015).
    """
    weight = col("weight")
    popularity_window = Window.partitionBy("number").orderBy(
        desc("buyers"), "product_id"
    )
    preceding_squares = F.sum(weight * weight).over(
        popularity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entries = checkpoint(
        entries.join(_with_duplicate_rank(bounds, long_tail_terms, matches), "number")
        .withColumn("before", sqrt(zeroifnull(preceding_squares)))
        .select(
            "number",
            "copy",
            "floor",
            "twin",
            "twins_needed",
            "product_id",
            "weight",
            "before",
        )
    )
    prefix_norm = hypot("before", weight)

    # The score is at most the product of the prefix norms, so a query joins only buckets with a large enough norm.
    queries = entries.drop("twin").filter(
        (col("copy") == 1) & (prefix_norm >= col("floor"))
    )
    queries = queries.withColumn(
        "band",
        explode(
            sequence(_norm_bucket(col("floor") / prefix_norm), _norm_bucket(lit(1.0)))
        ),
    )
    candidates = (
        entries.filter("twin IS NOT NULL")
        .withColumn("band", _norm_bucket(prefix_norm))
        .selectExpr(
            "product_id",
            "band",
            "twin",
            "number AS partner",
            "weight AS theirs",
            "before AS their_before",
        )
    )
    return (
        salted_join(queries, candidates, ["product_id", "band"])
        .filter(
            "twin <= twins_needed AND weight * theirs + before * their_before >= floor"
        )
        .select("number", "partner")
    )


def _with_refund_columns(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "*",
        "weight < 0 AS is_refund",
        "sqrt(greatest(pow(refunded, 2) - pow(least(weight, 0), 2), 0)) other_refunds",
    )


def _select_top_buyers(signed_entries: DataFrame, matches: int) -> DataFrame:
    weight_window = Window.partitionBy("product_id", "is_refund").orderBy(
        F.abs("weight").desc(), "customer_id"
    )
    ranked = signed_entries.filter("other_refunds = 0").withColumn(
        "place", row_number().over(weight_window)
    )
    return ranked.filter(col("place") <= matches + 1)


def _with_duplicate_rank(
    bounds: DataFrame, long_tail_terms: DataFrame, matches: int
) -> DataFrame:
    """Add each buyer's rank among duplicates (``twin``, null if never needed) and rank limit (``twins_needed``).

    Duplicates have the same popular subvector and tie on its score, so only those with the lowest ids can be
    selected. A customer needs one more for each candidate whose score is lowered by long-tail products.
    """
    negative_counts, max_negative_count = checkpoint_with_aggregates(
        long_tail_terms.filter("term < 0")
        .groupBy("number")
        .agg(count("*").alias("setbacks")),
        "coalesce(max(setbacks), 0)",
    )
    ranked_duplicates = top_n_per_group(
        bounds, "twin", "popular_hash", "customer_id", matches + 1 + max_negative_count
    )
    return (
        bounds.join(ranked_duplicates.select("number", "twin"), "number", "left")
        .join(negative_counts, "number", "left")
        .withColumn("twins_needed", matches + 1 + zeroifnull("setbacks"))
    )


def _norm_bucket(norm: Column) -> Column:
    """Assign a norm to a bucket. Bucket widths halve towards 1, where most lower bounds lie."""
    return floor(-log2(greatest(1 - norm, lit(SCORE_TOLERANCE))))
