"""Time-based transaction features: calendar parts, recency splits and monthly RFM snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    lead,
    quarter,
    weekday,
    year,
)

from basketlens.functions.dates import elapsed_days, month_start, timestamp_ntz_literal
from basketlens.functions.numeric import sum_or_zero
from basketlens.functions.vectors import array_literal
from basketlens.runtime.workspace import checkpoint_with_aggregates


def with_calendar_parts(
    transactions: DataFrame, date_col: str = "transaction_date"
) -> DataFrame:
    """Add year, month, weekday (Monday is 0) and quarter columns."""
    return transactions.withColumns(
        {
            "sale_year": year(date_col),
            "sale_month": F.month(date_col),
            "day_of_week": weekday(date_col),
            "sale_quarter": quarter(date_col),
        }
    )


def split_by_recency(transactions: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split dated transactions into those before and those at or after a cutoff ``days`` before the latest one."""
    # Use a literal cutoff so that the filter is pushed down to the Parquet scan.
    [latest_date] = transactions.agg(F.max("transaction_date")).first()
    is_before_cutoff = col("transaction_date") < timestamp_ntz_literal(
        latest_date and latest_date - timedelta(days)
    )
    return transactions.filter(is_before_cutoff), transactions.filter(~is_before_cutoff)


def monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute each customer's RFM snapshot at the end of every month that had any sales.

    Running totals are computed over the customer's purchase months and forward-filled until their
    next purchase month. Windows and arrays hold at most one entry per calendar month, regardless of
    how many transactions a customer has.
    """
    dated = transactions.filter(isnotnull("transaction_date")).withColumn(
        "month", month_start("transaction_date")
    )
    monthly, active_months = checkpoint_with_aggregates(
        dated.groupBy("customer_id", "month").agg(
            F.max("transaction_date").alias("last_purchase"),
            count("transaction_id").alias("frequency"),
            sum_or_zero("total_value").alias("monetary"),
        ),
        "collect_set(month)",
    )
    months = [month.isoformat() for month in sorted(active_months)]
    calendar = array_literal(months, "date")
    month_labels = array_literal([month[:7] for month in months], "string")

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month_index = array_position(calendar, col("month")).cast("int")
    cutoff = add_months(element_at(calendar, col("snapshot")), 1).cast("timestamp_ntz")
    return (
        monthly.filter(isnotnull("customer_id"))
        .withColumn("place", month_index)
        .withColumns(
            {
                "frequency": F.sum("frequency").over(customer_window),
                "monetary": F.sum("monetary").over(customer_window),
                "next_place": lead("place", 1, len(months) + 1).over(customer_window),
            }
        )
        .withColumn("snapshot", expr("explode(sequence(place, next_place - 1))"))
        .select(
            element_at(month_labels, col("snapshot")).alias("snapshot_month"),
            "customer_id",
            elapsed_days(col("last_purchase"), cutoff).alias("recency"),
            "frequency",
            "monetary",
        )
    )
