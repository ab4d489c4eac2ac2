"""Upsert of staged records into the customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by, struct

from basketlens.operators.common.joins import salted_join
from basketlens.operators.quality.validation import split_valid
from basketlens.sources.layouts import CUSTOMERS


def merge_customers(customers: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Upsert staged records into ``customers``, setting ``change_kind`` to kept, updated or inserted.

    Staged records with a missing id or an invalid date are ignored. For each customer id, the valid
    record with the highest ``record_id`` replaces all existing rows. The merge is idempotent apart
    from ``change_kind``.
    """
    valid_df, _ = split_valid(staged_df, CUSTOMERS)
    non_key_columns = [
        column for column in CUSTOMERS.columns if column != "customer_id"
    ]
    latest_df = (
        valid_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(max_by(struct(*non_key_columns), "record_id").alias("latest"))
    )
    existing_keys_df = (
        customers.select("customer_id")
        .distinct()
        .withColumn("change_kind", lit("updated"))
    )
    upserts_df = latest_df.join(existing_keys_df, "customer_id", "left").select(
        "customer_id",
        "latest.*",
        coalesce("change_kind", lit("inserted")).alias("change_kind"),
    )
    unchanged_df = salted_join(
        customers, latest_df.select("customer_id"), "customer_id", "left_anti"
    )
    return upserts_df.unionByName(unchanged_df.withColumn("change_kind", lit("kept")))
