"""Queries for lookalike customers, audience expansion and product recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from basketlens.operators.features.history import split_by_recency
from basketlens.operators.features.preferences import (
    get_favourite_categories,
    build_preference_features,
)
from basketlens.operators.features.scaling import standardize
from basketlens.operators.features.value import find_high_value_customers
from basketlens.operators.sales.star import get_customer_profiles
from basketlens.operators.similarity.campaigns import (
    expand_audience,
    compute_match_accuracy,
    find_mutual_match_groups,
    suggest_offers,
)
from basketlens.operators.similarity.lookalikes import (
    SIMILARITY_THRESHOLD,
    DEFAULT_TOP_K,
    PANEL_SIZE,
    find_lookalikes,
    find_lookalikes_for_first_customers,
    measure_reach,
)
from basketlens.operators.similarity.purchases import (
    approximate_purchase_matches,
    exact_purchase_matches,
)
from basketlens.operators.spatial.nearest import MIN_COSINE_SCORE
from basketlens.plans.headers import CSV_HEADERS, LOOKALIKE_COLUMNS
from basketlens.plans.preference_analysis import build_demographic_points
from basketlens.queries.points import load_preference_points, load_value_points
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables
from basketlens.sources.sinks import write_csv

FIRST_CUSTOMERS_LIMIT = 20
HOLDOUT_DAYS = 90


def lookalikes(
    spark: SparkSession, data_dir: str, matches: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find each customer's top lookalikes (three by default) by RFM and category preferences."""
    return find_lookalikes(load_preference_points(spark, data_dir), matches)


def lookalikes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate lookalikes per customer, each scoring at most 0.01 below the exact result."""
    return find_lookalikes(load_preference_points(spark, data_dir), exact=False)


def lookalikes_thresholded(
    spark: SparkSession,
    data_dir: str,
    matches: int = DEFAULT_TOP_K,
    min_score: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find up to ``matches`` lookalikes per customer by value features, each scoring at least ``min_score``."""
    return find_lookalikes(load_value_points(spark, data_dir), matches, min_score)


def lookalikes_first_n(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return lookalikes for the 20 lowest customer IDs, using all customers as candidates."""
    matches = find_lookalikes_for_first_customers(
        load_preference_points(spark, data_dir), FIRST_CUSTOMERS_LIMIT
    )
    return _written(matches, output_dir, "first_lookalikes")


def profile_lookalikes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matches: int = DEFAULT_TOP_K,
    min_score: float = MIN_COSINE_SCORE,
) -> DataFrame:
    """Write and return each customer's lookalikes by region, tenure and purchase behaviour."""
    points = standardize(
        build_demographic_points(tables.read_shop_tables(spark, data_dir))
    )
    return _written(
        find_lookalikes(points, matches, min_score), output_dir, "profile_lookalikes"
    )


def lookalikes_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three same-region lookalikes per customer that meet the score threshold, for regional campaigns."""
    regions = get_customer_profiles(
        tables.customers(spark, data_dir).filter(isnotnull("region"))
    )
    points_with_region = load_preference_points(spark, data_dir).join(
        regions, "customer_id"
    )
    return find_lookalikes(
        points_with_region, min_score=SIMILARITY_THRESHOLD, within="region"
    )


def similarity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lookalike count and mean similarity to all other customers by value features."""
    return measure_reach(load_value_points(spark, data_dir))


def similarity_reach_approx(
    spark: SparkSession, data_dir: str, panel_size: int = PANEL_SIZE
) -> DataFrame:
    """Estimate lookalike counts at a bounded cost per customer. Mean similarity is still exact."""
    return measure_reach(
        load_value_points(spark, data_dir), exact=False, panel_size=panel_size
    )


def purchase_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's top three matches by product-level purchase history."""
    return exact_purchase_matches(tables.transactions(spark, data_dir))


def purchase_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate purchase-history matches per customer, each scoring at most 4.5% below the exact result."""
    return approximate_purchase_matches(tables.transactions(spark, data_dir))


def audience_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-seed customers by similarity to their nearest high-value seed customer."""
    return expand_audience(*_load_points_and_seeds(spark, data_dir))


def audience_expansion_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-seed customers by approximate nearest high-value seed, scoring at most 0.01 below the exact result."""
    return expand_audience(*_load_points_and_seeds(spark, data_dir), exact=False)


def lookalike_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per customer that their lookalikes bought and they did not."""
    return suggest_offers(
        lookalikes(spark, data_dir), tables.transactions(spark, data_dir)
    )


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into small audiences using the connected components of mutual lookalike matches."""
    points = load_preference_points(spark, data_dir)
    return find_mutual_match_groups(points, find_lookalikes(points))


def lookalike_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers matched on earlier purchases share a favourite category in the 90-day holdout."""
    products = tables.products(spark, data_dir)
    train_transactions, holdout_transactions = split_by_recency(
        tables.transactions(spark, data_dir), HOLDOUT_DAYS
    )
    matches = find_lookalikes(
        standardize(build_preference_features(train_transactions, products).points)
    )
    return compute_match_accuracy(
        matches, get_favourite_categories(holdout_transactions, products)
    )


def _written(matches: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    target_dir = output_dir or new_scratch_path(matches.sparkSession, "lookalikes")
    return write_csv(
        matches.select(*LOOKALIKE_COLUMNS), target_dir, name, CSV_HEADERS
    ).select(*matches.columns)


def _load_points_and_seeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: load_preference_points(spark, data_dir),
        lambda: find_high_value_customers(tables.transactions(spark, data_dir)),
    )
