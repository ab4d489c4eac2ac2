"""Sparse unit vectors of each customer's net quantity per product, and pairwise similarity scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    signum,
    sqrt,
    when,
    xxhash64,
)

from basketlens.operators.common.joins import salted_join
from basketlens.runtime.workspace import checkpoint

# ``monotonically_increasing_id`` leaves these top bits free for up to 16 million partitions.
_SIZE_CLASS_SHIFT = 57

_ZERO_TOLERANCE = 1e-15


def compute_net_quantities(transactions: DataFrame) -> DataFrame:
    """Return ``(customer_id, product_id, quantity)`` net of refunds, dropping zero quantities."""
    return (
        transactions.filter(isnotnull("customer_id") & isnotnull("product_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").cast("double").alias("quantity"))
        .filter(col("quantity") != 0)
    )


def compute_basket_stats(quantities: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute and checkpoint one row of basket statistics per customer, including any ``extra_aggs``.

    ``length`` is the vector's L2 norm and ``refunded`` is the norm of its negative part after normalization.
    Baskets with the same 128-bit ``signature`` have the same direction. ``number`` is a compact surrogate key
    that sorts small baskets before large ones.
    """
    quantity, size = col("quantity"), count("*")
    norm = sqrt(F.sum(quantity * quantity))
    hashes = [
        when(
            size == 1, bit_xor(xxhash64(lit(seed), "product_id", signum(quantity)))
        ).otherwise(bit_xor(xxhash64(lit(seed), "product_id", quantity)))
        for seed in range(2)
    ]
    size_class = shiftleft(floor(log2("size")), _SIZE_CLASS_SHIFT)
    return checkpoint(
        quantities.groupBy("customer_id")
        .agg(
            size.alias("size"),
            norm.alias("length"),
            (sqrt(F.sum(least(quantity, lit(0.0)) * quantity)) / norm).alias(
                "refunded"
            ),
            array(*hashes).alias("signature"),
            *extra_aggs,
        )
        .withColumn("number", size_class + monotonically_increasing_id()),
        free_shuffles=True,
    )


def normalize_basket_entries(quantities: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row per basket and product, with its L2-normalized ``weight`` and the other basket columns."""
    joined = salted_join(quantities, baskets.drop("signature"), "customer_id")
    return joined.withColumn("weight", col("quantity") / col("length")).drop(
        "quantity", "length"
    )


def score_terms(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(number, partner, term)`` for each product a pair shares in ``entries``, excluding self-pairs.

    The smaller basket's products are looked up in the larger one, so the cost of a pair is bounded
    by the smaller basket even if the other covers much of the catalogue.
    """
    weights = entries.select("number", "product_id", "weight")
    side_exprs = (
        "least(number, partner) AS small",
        "greatest(number, partner) AS large",
    )
    ordered_pairs = checkpoint(
        pairs.selectExpr("number", "partner", *side_exprs).filter("small < large"),
        free_shuffles=True,
    )
    # Both joins can be skewed: one basket may be paired with a large share of all customers.
    small_entries = salted_join(
        ordered_pairs, weights.toDF("small", "product_id", "small_weight"), "small"
    )
    shared_entries = salted_join(
        small_entries,
        weights.toDF("large", "product_id", "large_weight"),
        ["large", "product_id"],
    )
    return shared_entries.selectExpr(
        "number", "partner", "small_weight * large_weight AS term"
    )


def aggregate_positive_scores(
    terms: DataFrame, baskets: DataFrame, basket_count: int
) -> DataFrame:
    """Sum terms per pair and return ``(customer_id, similar_customer_id, similarity_score)`` for positive scores."""
    ids = baskets.select("number", "customer_id")
    scores = checkpoint(
        terms.groupBy("number", "partner").agg(
            expr("least(sum(term), 1) AS similarity_score")
        )
        # When refunds exactly cancel the other terms, the remaining score is only floating-point error.
        .filter(f"similarity_score > {_ZERO_TOLERANCE}"),
        free_shuffles=True,
    )
    joined = salted_join(
        scores,
        ids.toDF("partner", "similar_customer_id"),
        "partner",
        lookup_rows=basket_count,
    )
    joined = salted_join(joined, ids, "number", origin=scores, lookup_rows=basket_count)
    return joined.select("customer_id", "similar_customer_id", "similarity_score")
