"""Customer value analysis: RFM, lifetime value, segments and lookalikes from transactions with outliers removed."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from basketlens.operators.clustering.saved_model import SegmentModel
from basketlens.operators.clustering.selection import (
    CLUSTER_COUNTS,
    SelectionResult,
    select_best_clustering,
)
from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.projection import ReducedSpace
from basketlens.operators.features.scaling import standardize
from basketlens.operators.features.value import (
    EXTENDED_RFM,
    VALUE_FEATURES,
    checkpoint_value_metrics,
    select_complete_features,
    find_missing_features,
    with_feature_vector,
)
from basketlens.operators.quality.outliers import remove_outliers
from basketlens.operators.quality.validation import DEFAULT_PARSING_RULES, ParsingRules
from basketlens.operators.similarity.lookalikes import (
    SIMILARITY_THRESHOLD,
    DEFAULT_TOP_K,
    find_lookalikes,
)
from basketlens.plans.headers import CSV_HEADERS, LOOKALIKE_COLUMNS
from basketlens.plans.shop_folder import ColumnRequirements, loaded_shop
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint
from basketlens.sources.sinks import write_csv

log = logging.getLogger(__name__)

MODEL_FOLDER = "segmentation_model"

COLUMN_REQUIREMENTS = ColumnRequirements(
    present={
        "customers": ("signup_date",),
        "transactions": (
            "transaction_id",
            "customer_id",
            "transaction_date",
            "quantity",
            "total_value",
            "price",
        ),
    },
    valid={
        "customers": ("signup_date",),
        "transactions": ("transaction_date", "quantity", "total_value", "price"),
    },
)


@dataclass(frozen=True)
class ValueResults:
    """Output tables of the value analysis, read back from storage."""

    rfm: DataFrame
    clv: DataFrame
    segments: DataFrame
    lookalikes: DataFrame
    segmentation_score: DataFrame
    left_out: DataFrame

    def per_customer(self, matches: int = DEFAULT_TOP_K) -> DataFrame:
        """Join the outputs into one row per customer. Segment and matches are null for excluded customers."""
        pivot_exprs = [
            F.max(when(col("match_rank") == rank, col(column))).alias(
                f"{prefix}_{rank}"
            )
            for rank in range(1, matches + 1)
            for prefix, column in (
                ("similar", "similar_customer_id"),
                ("score", "similarity_score"),
            )
        ]
        return (
            self.rfm.join(self.clv, "customer_id")
            .join(
                self.lookalikes.groupBy("customer_id").agg(*pivot_exprs),
                "customer_id",
                "left",
            )
            .join(self.segments, "customer_id", "left")
            .withColumn(
                "segmentation_score",
                self.segmentation_score.select("silhouette").scalar(),
            )
        )


def run_value_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    clusters: int | None = None,
    matches: int = DEFAULT_TOP_K,
    min_score: float = SIMILARITY_THRESHOLD,
    exact: bool = True,
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> ValueResults:
    """Analyse the three CSV files in ``data_dir``, overwrite previous output, and save the best model.

    ``clusters`` fixes k for K-means instead of searching for it. ``exact=False`` uses estimated silhouette
    scores and an approximate lookalike search, which is needed to scale to millions of customers.
    No output is written if validation or segmentation fails.
    """
    with loaded_shop(spark, data_dir, COLUMN_REQUIREMENTS, rules) as shop:
        metrics = compute_inlier_metrics(shop.transactions)
    features = select_complete_features(metrics)
    (model, selection), lookalikes = run_concurrently(
        spark,
        lambda: fit_value_segments(features, clusters, exact),
        lambda: checkpoint(
            find_lookalikes(
                standardize(with_feature_vector(features)),
                matches,
                min_score,
                exact=exact,
            )
        ),
    )
    log.info("%s won with a silhouette of %.4f", selection.method, selection.silhouette)

    tables = {
        "rfm": metrics.select("customer_id", *EXTENDED_RFM),
        "clv": metrics.select("customer_id", "clv"),
        "segments": selection.segments,
        "lookalikes": lookalikes.select(*LOOKALIKE_COLUMNS),
        "segmentation_score": create_local_dataframe(
            spark,
            [(selection.method, selection.silhouette)],
            "model STRING, silhouette DOUBLE",
        ),
        "left_out": find_missing_features(metrics),
    }
    write_tasks = [
        partial(write_csv, table, output_dir, name, CSV_HEADERS)
        for name, table in tables.items()
    ]
    *outputs, _ = run_concurrently(
        spark, *write_tasks, lambda: model.save(spark, f"{output_dir}/{MODEL_FOLDER}")
    )
    log.info("Value analysis written to %s", output_dir)
    return ValueResults(**dict(zip(tables, outputs)))


def run_relabelling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_path: str,
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> DataFrame:
    """Apply a saved model to the customers in a newer dataset, then write and return their ``segments``."""
    model = SegmentModel.load(spark, model_path)
    with loaded_shop(spark, data_dir, COLUMN_REQUIREMENTS, rules) as shop:
        features = select_complete_features(compute_inlier_metrics(shop.transactions))
    return write_csv(model.label(features), output_dir, "segments", CSV_HEADERS)


def compute_inlier_metrics(transactions: DataFrame) -> DataFrame:
    """Remove outlier transactions, compute the value metrics, and checkpoint them for reuse."""
    return checkpoint_value_metrics(remove_outliers(transactions))


def fit_value_space(features: DataFrame) -> tuple[ReducedSpace, DataFrame]:
    """Fit a dimensionality reduction on the value features and return it with the projected customer vectors."""
    unscaled = with_feature_vector(features)
    space = ReducedSpace.fit(unscaled, len(VALUE_FEATURES))
    return space, space.place(unscaled)


def fit_value_segments(
    features: DataFrame, clusters: int | None = None, exact: bool = True
) -> tuple[SegmentModel, SelectionResult]:
    """Select the best clustering of the value features; return a persistable model and the selection result."""
    space, points = fit_value_space(features)
    selection = select_best_clustering(
        points, CLUSTER_COUNTS if clusters is None else [clusters], exact=exact
    )
    return SegmentModel(VALUE_FEATURES, space, selection.model), selection


def compare_segments(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Full outer join two sets of segment assignments to show added, removed and reassigned customers."""
    joined = previous.withColumnRenamed("segment", "earlier_segment").join(
        current.withColumnRenamed("segment", "current_segment"), "customer_id", "full"
    )
    return joined.select(
        "customer_id",
        isnotnull("earlier_segment").alias("in_earlier"),
        isnotnull("current_segment").alias("in_current"),
        "earlier_segment",
        "current_segment",
    )
