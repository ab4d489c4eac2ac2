"""Customer value metrics: recency, frequency, monetary value (RFM) and customer lifetime value (CLV).

Every metric is derived from one *purchase summary* per customer. Summaries from separate loads can
be merged, so batch, incremental and streaming jobs share the same definitions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from basketlens.functions.dates import elapsed_days, timestamp_ntz_literal
from basketlens.functions.numeric import to_cents
from basketlens.operators.common.quantiles import exact_quantiles
from basketlens.runtime.workspace import checkpoint, checkpoint_with_aggregates

DAYS_PER_YEAR = 365

_LOG_FEATURES = ("frequency_log", "total_value_log", "avg_value_log")
EXTENDED_RFM = (
    "recency",
    "frequency",
    "total_value",
    "avg_value",
    "std_value",
    *_LOG_FEATURES,
)
VALUE_FEATURES = (*EXTENDED_RFM, "clv")


def latest(transactions: DataFrame) -> Column:
    """Return the latest transaction date, the default reference date for recency, as a scalar subquery."""
    return transactions.agg(F.max("transaction_date")).scalar()


def summarize_purchases(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases by customer id. Guests are kept under the null id because they affect the reference date."""
    return _aggregate_by_customer(
        transactions,
        "min(transaction_date) AS first_purchase",
        "max(transaction_date) AS last_purchase",
        "count(transaction_id) AS frequency",
        "count(total_value) AS value_count",
        "coalesce(sum(total_value), 0) AS total_value",
        "min(total_value) AS min_value",
        "max(total_value) AS max_value",
        "var_pop(total_value) * count(total_value) AS squared_deviations",
    )


def merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries from a few loads into one per customer (Chan, Golub and LeVeque, 1979)."""
    customer_window = "OVER (PARTITION BY customer_id)"
    mean = expr(
        f"try_divide(sum(total_value) {customer_window}, sum(value_count) {customer_window})"
    )
    return _aggregate_by_customer(
        partial_summaries.withColumn(
            "shift", try_divide("total_value", "value_count") - mean
        ),
        "min(first_purchase) AS first_purchase",
        "max(last_purchase) AS last_purchase",
        "sum(frequency) AS frequency",
        "sum(value_count) AS value_count",
        "sum(total_value) AS total_value",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        "sum(squared_deviations + value_count * shift * shift) AS squared_deviations",
    )


def compute_metrics_from_summaries(
    summaries: DataFrame, reference_date: Column
) -> DataFrame:
    """Compute ``last_purchase``, ``lifespan_days`` and the nine ``VALUE_FEATURES`` per customer, keeping nulls.

    CLV is annualized spend per day of customer lifespan, with a minimum lifespan of one day.
    """
    return _with_recency(_compute_static_metrics(summaries), reference_date)


def compute_metrics_from_stored_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Compute metrics from the stored summaries of a few loads, using the latest purchase as the reference date."""
    [reference_date] = partial_summaries.agg(F.max("last_purchase")).first()
    return compute_metrics_from_summaries(
        merge_summaries(partial_summaries), timestamp_ntz_literal(reference_date)
    )


def compute_value_metrics(
    transactions: DataFrame, reference_date: Column | None = None
) -> DataFrame:
    """Compute all value metrics for each customer with a purchase, in a single aggregation.

    Recency is relative to ``reference_date``, which defaults to the latest transaction date.
    Transactions after that date are not filtered out, so recency can be negative.
    """
    reference_date = latest(transactions) if reference_date is None else reference_date
    return compute_metrics_from_summaries(
        summarize_purchases(transactions), reference_date
    )


def checkpoint_value_metrics(transactions: DataFrame) -> DataFrame:
    """Compute and checkpoint value metrics for reuse. The single transaction scan also yields the reference date."""
    metrics, reference_date = checkpoint_with_aggregates(
        _compute_static_metrics(summarize_purchases(transactions)), "max(last_purchase)"
    )
    return _with_recency(metrics, timestamp_ntz_literal(reference_date))


def rfm(transactions: DataFrame, reference_date: Column | None = None) -> DataFrame:
    """Compute recency (whole days), frequency (line items with a transaction id) and total spend per customer."""
    return select_rfm(compute_value_metrics(transactions, reference_date))


def select_rfm(metrics: DataFrame) -> DataFrame:
    """Select the last purchase date and the RFM columns from the value metrics."""
    return metrics.selectExpr(
        "customer_id",
        "last_purchase",
        "recency",
        "frequency",
        "total_value AS monetary",
    )


def select_complete_features(metrics: DataFrame) -> DataFrame:
    """Select customers with all nine features. A null ``std_value``, as for a single purchase, is filled with 0."""
    return (
        metrics.select("customer_id", *VALUE_FEATURES)
        .fillna({"std_value": 0.0})
        .dropna()
    )


def find_missing_features(metrics: DataFrame) -> DataFrame:
    """Return ``(customer_id, missing_feature)`` for customers dropped by ``select_complete_features``."""
    missing = [
        when(isnull(name), name) for name in VALUE_FEATURES if name != "std_value"
    ]
    return metrics.select(
        "customer_id", explode(array_compact(array(*missing))).alias("missing_feature")
    )


def with_feature_vector(
    features: DataFrame, columns: Sequence[str] = VALUE_FEATURES
) -> DataFrame:
    """Assemble the given feature columns into a ``vector`` column."""
    return features.withColumn("vector", array(*columns).cast("array<double>"))


def find_high_value_customers(
    transactions: DataFrame, quantile: float = 0.75
) -> DataFrame:
    """Return customers at or above the quantile in both frequency and spend, along with both cutoffs."""
    totals_df = checkpoint(
        rfm(transactions).select(
            "customer_id", "frequency", to_cents("monetary").alias("monetary")
        )
    )
    [[frequency], [monetary]] = exact_quantiles(
        totals_df, ["frequency", "monetary"], [quantile]
    )
    cutoffs = {
        "frequency_cutoff": lit(frequency).cast("double"),
        "monetary_cutoff": lit(monetary).cast("double"),
    }
    return totals_df.withColumns(cutoffs).filter(
        "frequency >= frequency_cutoff AND monetary >= monetary_cutoff"
    )


def backtest_clv(transactions: DataFrame, reference_date: datetime) -> DataFrame:
    """Compute extended RFM and CLV from purchases before ``reference_date``, with the following year's actual spend.

    ``actual_value`` is 0 for customers with no purchases that year. ``mean_absolute_error`` is the same in all rows.
    """
    transaction_date = col("transaction_date")
    start = timestamp_ntz_literal(reference_date)
    holdout_df = transactions.filter(
        (transaction_date >= start)
        & (
            transaction_date
            < timestamp_ntz_literal(reference_date + timedelta(DAYS_PER_YEAR))
        )
    )
    comparison_df = checkpoint(
        compute_value_metrics(transactions.filter(transaction_date < start), start)
        .join(
            _aggregate_by_customer(holdout_df, "sum(total_value) AS actual_value"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            *VALUE_FEATURES,
            coalesce("actual_value", lit(0.0)).alias("actual_value"),
        )
    )
    return comparison_df.withColumn(
        "mean_absolute_error",
        comparison_df.selectExpr("avg(abs(clv - actual_value))").scalar(),
    )


def _compute_static_metrics(summaries: DataFrame) -> DataFrame:
    """Compute the metrics that do not depend on the reference date (all except recency)."""
    lifespan = elapsed_days(col("first_purchase"), col("last_purchase"))
    return summaries.withColumn("lifespan_days", lifespan).selectExpr(
        "customer_id",
        "last_purchase",
        "frequency",
        "total_value",
        "try_divide(total_value, value_count) AS avg_value",
        "sqrt(try_divide(if(min_value = max_value, 0, squared_deviations), value_count - 1)) AS std_value",
        "lifespan_days",
        f"total_value / if(lifespan_days < 1, 1, lifespan_days) * {DAYS_PER_YEAR} AS clv",
        "log1p(frequency) AS frequency_log",
        "log1p(total_value) AS total_value_log",
        "log1p(try_divide(total_value, value_count)) AS avg_value_log",
    )


def _with_recency(metrics: DataFrame, reference_date: Column) -> DataFrame:
    return metrics.filter("customer_id IS NOT NULL").withColumn(
        "recency", elapsed_days(col("last_purchase"), reference_date)
    )


def _aggregate_by_customer(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return df.groupBy("customer_id").agg(*map(expr, agg_exprs))
