"""Preference analysis: lookalikes and clusters from RFM and category features, plus sales metrics and charts."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, isnotnull, transform

from basketlens.functions.dates import elapsed_days
from basketlens.functions.vectors import array_literal
from basketlens.operators.clustering.kmeans import fit_kmeans
from basketlens.operators.clustering.scores import davies_bouldin
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.preferences import (
    get_distinct_labels,
    build_preference_features,
)
from basketlens.operators.features.scaling import standardize
from basketlens.operators.features.value import latest
from basketlens.operators.quality.validation import DEFAULT_PARSING_RULES, ParsingRules
from basketlens.operators.sales.star import get_customer_profiles
from basketlens.operators.similarity.lookalikes import DEFAULT_TOP_K, find_lookalikes
from basketlens.plans.headers import CSV_HEADERS, LOOKALIKE_COLUMNS
from basketlens.plans.reports import write_charts, write_sales_report
from basketlens.plans.shop_folder import ColumnRequirements, loaded_shop
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint
from basketlens.sources.sinks import write_csv
from basketlens.sources.tables import ShopTables

log = logging.getLogger(__name__)

CLUSTERS = 3

COLUMN_REQUIREMENTS = ColumnRequirements(
    present={
        "customers": ("customer_id", "region", "signup_date"),
        "products": ("product_id", "category"),
        "transactions": (
            "transaction_id",
            "customer_id",
            "product_id",
            "transaction_date",
            "quantity",
            "total_value",
        ),
    },
    valid={"customers": ("signup_date",), "transactions": ("transaction_date",)},
)


@dataclass(frozen=True)
class PreferenceResults:
    """Output tables of the preference analysis, read back from storage."""

    lookalikes: DataFrame
    customer_segments: DataFrame
    cluster_quality: DataFrame
    analysis_metrics: DataFrame
    charts: DataFrame

    def figures(self) -> DataFrame:
        """Union all outputs in long format, with computed metrics in ``amount`` and model outputs in ``fitted``."""
        outputs = [
            self.lookalikes.selectExpr("'lookalikes'", *LOOKALIKE_COLUMNS[:3], "NULL"),
            self.analysis_metrics.selectExpr(
                "'analysis_metrics'", "metric", "group_label", "amount", "NULL"
            ),
            self.charts.selectExpr(
                "'charts'", "chart", "point_label", "amount", "NULL"
            ),
            self.customer_segments.selectExpr(
                "'customer_segments'", "customer_id", "''", "NULL", "cluster_no"
            ),
            self.cluster_quality.selectExpr(
                "'cluster_quality'", "metric", "''", "NULL", "score"
            ),
        ]
        return reduce(DataFrame.union, outputs).toDF(
            "output_name", "subject", "detail", "amount", "fitted"
        )


def run_preference_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    clusters: int = CLUSTERS,
    matches: int = DEFAULT_TOP_K,
    exact: bool = True,
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> PreferenceResults:
    """Run the preference analysis on the three CSV files in ``data_dir``, overwriting previous output.

    ``exact=False`` uses an approximate lookalike search, which is needed to scale to millions of customers.
    No output is written if loading or clustering fails.
    """
    with loaded_shop(spark, data_dir, COLUMN_REQUIREMENTS, rules) as shop:
        clustered = cluster_customers(
            standardize(
                build_preference_features(shop.transactions, shop.products).points
            ),
            clusters,
        )

        def write_lookalikes() -> DataFrame:
            lookalikes = find_lookalikes(clustered, matches, exact=exact)
            return write_csv(
                lookalikes.select(*LOOKALIKE_COLUMNS),
                output_dir,
                "lookalikes",
                CSV_HEADERS,
            )

        def write_segments() -> DataFrame:
            labels = clustered.select("customer_id", col("segment").alias("cluster_no"))
            return write_csv(labels, output_dir, "customer_segments", CSV_HEADERS)

        def write_quality() -> DataFrame:
            score = create_local_dataframe(
                spark,
                [("davies_bouldin", davies_bouldin(clustered))],
                "metric STRING, score DOUBLE",
            )
            return write_csv(score, output_dir, "cluster_quality")

        report_tasks = [
            partial(write, shop, output_dir)
            for write in (write_sales_report, write_charts)
        ]
        outputs = run_concurrently(
            spark, write_lookalikes, write_segments, write_quality, *report_tasks
        )
    log.info("Preference analysis written to %s", output_dir)
    return PreferenceResults(*outputs)


def cluster_customers(points: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Assign a K-means ``segment`` to each standardized point. The result is materialized for reuse."""
    fit = fit_kmeans(points, clusters)
    if fit.size <= clusters:
        raise ValueError(
            f"Splitting customers into {clusters} clusters takes more than {clusters} customers."
        )
    return fit.members


def build_demographic_points(shop: ShopTables) -> DataFrame:
    """Build unscaled preference features extended with ``tenure_days`` and a one-hot encoded ``region``.

    Tenure is measured from signup to the latest transaction. Customers without a signup date are excluded.
    """
    features = checkpoint(
        build_preference_features(shop.transactions, shop.products)
        .points.join(get_customer_profiles(shop.customers), "customer_id")
        .filter(isnotnull("signup_date"))
        .withColumn(
            "tenure_days", elapsed_days(col("signup_date"), latest(shop.transactions))
        )
        .select("customer_id", "region", "tenure_days", "vector")
    )
    regions = array_literal(get_distinct_labels(features, "region"), "string")
    one_hot = transform(
        regions, lambda name: name.eqNullSafe(col("region")).cast("double")
    )
    return features.withColumn(
        "vector", concat("vector", array(col("tenure_days").cast("double")), one_hot)
    )
