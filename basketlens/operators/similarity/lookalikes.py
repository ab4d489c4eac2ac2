"""Lookalike customer search using the cosine similarity of standardized features."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, try_divide, zeroifnull

from basketlens.functions.numeric import uniform
from basketlens.functions.vectors import array_literal, dot, l2_normalize
from basketlens.operators.spatial.index import PointIndex
from basketlens.operators.spatial.nearest import (
    MIN_COSINE_SCORE,
    SCORE_DECIMALS,
    MatchRule,
    find_top_matches,
    find_top_matches_broadcast,
)
from basketlens.operators.spatial.ranges import (
    count_within_radius,
    count_within_large_radius,
)
from basketlens.runtime.workspace import checkpoint_with_aggregates

# Default number of matches per customer, and the minimum score for a good match.
DEFAULT_TOP_K = 3
SIMILARITY_THRESHOLD = 0.5

# This sample size estimates the proportion of similar customers with a standard error below 0.004.
PANEL_SIZE = 16_000

# A zero vector always scores 0, so it is never counted as similar.
_IS_NONZERO_VECTOR = "exists(vector, x -> x != 0)"


def find_lookalikes(
    points: DataFrame,
    matches: int = DEFAULT_TOP_K,
    min_score: float = MIN_COSINE_SCORE,
    within: str | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return each customer's top matches as ``(customer_id, match_rank, similar_customer_id, similarity_score)``.

    With ``within``, matches must have the same value in that column, and customers with a null value are excluded.
    With ``exact=False``, fewer index cells are searched, but a few matches may score up to 0.01 below the best.
    """
    return find_top_matches(
        points, points, MatchRule(matches, min_score, within, exact)
    )


def find_lookalikes_for_first_customers(
    points: DataFrame, customer_count: int, matches: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find lookalikes for the ``customer_count`` customers with the lowest ids, searching all customers."""
    return find_top_matches_broadcast(
        points.orderBy("customer_id").limit(customer_count), points, MatchRule(matches)
    )


def measure_reach(
    points: DataFrame,
    min_score: float = SIMILARITY_THRESHOLD,
    exact: bool = True,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """For each customer, count the others scoring at least ``min_score`` and compute the mean similarity to all others.

    The mean is derived from the dot product with the sum of all unit vectors, which avoids pairwise comparisons.
    With ``exact=False``, counts are extrapolated from a sample of about ``panel_size`` customers.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score has to lie above 0 and at most at 1.")
    radius = math.sqrt(2 - 2 * (min_score - 10.0**-SCORE_DECIMALS / 2))
    unit_vectors = points.select("customer_id", l2_normalize("vector").alias("vector"))
    sums = sorted(
        unit_vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum("col"), count("*"))
        .collect()
    )
    dimensions = len(sums)
    customer_count = sums[0][-1] if sums else 0
    counts = (
        _count_similar(unit_vectors, radius)
        if exact
        else _estimate_similar(unit_vectors, radius, panel_size)
    )
    similarity_sum = dot("vector", "everyone", dimensions) - dot(
        "vector", "vector", dimensions
    )
    return (
        unit_vectors.join(counts, "customer_id", "left")
        .withColumn(
            "everyone", array_literal([total for _, total, _ in sums], "double")
        )
        .select(
            "customer_id",
            zeroifnull("similar_count").alias("similar_count"),
            try_divide(similarity_sum, lit(customer_count - 1)).alias(
                "mean_similarity"
            ),
        )
    )


def _count_similar(unit_vectors: DataFrame, radius: float) -> DataFrame:
    counts = count_within_large_radius(unit_vectors.filter(_IS_NONZERO_VECTOR), radius)
    return counts.selectExpr("customer_id", "neighbours - 1 AS similar_count")


def _estimate_similar(
    unit_vectors: DataFrame, radius: float, panel_size: int
) -> DataFrame:
    nonzero_vectors, vector_count = checkpoint_with_aggregates(
        unit_vectors.filter(_IS_NONZERO_VECTOR), "count(*)"
    )
    is_sampled = uniform("customer_id") * vector_count < panel_size
    sample_index = PointIndex.build(nonzero_vectors.filter(is_sampled))
    self_count = is_sampled.cast("int")
    similar_fraction = try_divide(
        col("neighbours") - self_count, sample_index.size - self_count
    )
    estimate = (
        F.round(similar_fraction * (vector_count - 1))
        .cast("bigint")
        .alias("similar_count")
    )
    return count_within_radius(
        sample_index, nonzero_vectors, radius, vector_count
    ).select("customer_id", estimate)
