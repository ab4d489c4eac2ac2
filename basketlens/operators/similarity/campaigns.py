"""Marketing applications of lookalikes: audience expansion, grouping, recommendations and match evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    try_divide,
)

from basketlens.operators.common.components import connected_components
from basketlens.operators.common.joins import salted_join
from basketlens.operators.common.ranking import with_row_number
from basketlens.operators.similarity.lookalikes import DEFAULT_TOP_K
from basketlens.operators.spatial.nearest import (
    SCORE_DECIMALS,
    MatchRule,
    find_top_matches,
)
from basketlens.runtime.parallel import run_concurrently, repartition_small_scan
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates


def expand_audience(
    points: DataFrame, seeds: DataFrame, exact: bool = True
) -> DataFrame:
    """Match each customer not in ``seeds`` to the most similar seed, and rank the customers by that score.

    With ``exact=False``, a few matches may be approximate and the work per customer is bounded.
    """
    non_seeds, seeds = (
        points.join(seeds, "customer_id", how) for how in ("left_anti", "left_semi")
    )
    nearest = find_top_matches(non_seeds, seeds, MatchRule(count=1, exact=exact))
    audience = nearest.select(
        "customer_id",
        col("similar_customer_id").alias("seed_customer_id"),
        "similarity_score",
    )
    return with_row_number(
        audience,
        "audience_rank",
        [F.round("similarity_score", SCORE_DECIMALS).desc(), "customer_id"],
    )


def find_mutual_match_groups(customers: DataFrame, matches: DataFrame) -> DataFrame:
    """Label each customer with the lowest id and size of their connected component in the mutual-match graph."""
    endpoint_cols = ("customer_id", "similar_customer_id")
    mutual_edges = (
        matches.groupBy(
            least(*endpoint_cols).alias("source"),
            greatest(*endpoint_cols).alias("target"),
        )
        .count()
        .filter(col("count") == 2)
    )
    members, member_count = checkpoint_with_aggregates(
        customers.select("customer_id")
        .join(
            connected_components(mutual_edges).withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .withColumn("component", coalesce("component", "customer_id")),
        "count(*)",
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, "component", lookup_rows=member_count).drop(
        "component"
    )


def suggest_offers(
    matches: DataFrame, transactions: DataFrame, max_offers: int = 3
) -> DataFrame:
    """Recommend products that a customer's matches have bought but the customer has not.

    Products are ranked by the number of matches who bought them, then by units, then by id.
    """
    purchases = (
        transactions.filter(
            isnotnull("customer_id") & isnotnull("product_id") & (col("quantity") > 0)
        )
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    # Include the customer as an extra source so that products they already bought can be filtered out.
    sources = checkpoint(
        matches.selectExpr(
            "customer_id",
            "explode(if(match_rank = 1, array(similar_customer_id, customer_id), array(similar_customer_id))) AS buyer",
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("supporters"), desc("units"), "product_id"
    )
    return (
        salted_join(
            repartition_small_scan(sources),
            purchases.withColumnRenamed("customer_id", "buyer"),
            "buyer",
        )
        .groupBy("customer_id", "product_id")
        .agg(
            count("*").cast("int").alias("supporters"),
            F.sum("units").alias("units"),
            bool_or(col("buyer") == col("customer_id")).alias("is_owned"),
        )
        .filter(~col("is_owned"))
        .select(
            "customer_id",
            row_number().over(rank_window).alias("offer_rank"),
            "product_id",
            "supporters",
            "units",
        )
        .filter(col("offer_rank") <= max_offers)
    )


def compute_match_accuracy(
    matches: DataFrame, favourites: DataFrame, max_rank: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the share of pairs with the same ``favourite`` per match rank, along with a random baseline.

    Only pairs in which both customers have a favourite are counted.
    """
    matches, (favourites, customer_count) = run_concurrently(
        matches.sparkSession,
        lambda: checkpoint(matches),
        lambda: checkpoint_with_aggregates(favourites, "count(*)"),
    )
    frequency = col("count").cast("double")
    chance_rate = (
        favourites.groupBy("favourite")
        .count()
        .agg(F.sum(frequency * frequency) / F.pow(F.sum(frequency), 2))
        .scalar()
    )
    pairs = salted_join(
        matches.join(favourites, "customer_id"),
        favourites.toDF("similar_customer_id", "their_favourite"),
        "similar_customer_id",
        origin=matches,
        lookup_rows=customer_count,
    )
    all_ranks = matches.sparkSession.range(1, max_rank + 1, numPartitions=1)
    return (
        pairs.select(
            "match_rank", (col("favourite") == col("their_favourite")).alias("is_hit")
        )
        .union(all_ranks.select(col("id").cast("int"), lit(None).cast("boolean")))
        .groupBy("match_rank")
        .agg(count("is_hit").alias("pair_count"), count_if("is_hit").alias("hit_count"))
        .withColumns(
            {
                "hit_rate": try_divide("hit_count", "pair_count"),
                "chance_rate": chance_rate,
            }
        )
    )
