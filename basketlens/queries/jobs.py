"""End-to-end jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans.exploration import run_exploration
from basketlens.plans.refresh import refresh_shop
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables


def exploratory_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values, remove outliers, then write and return the exploratory reports.

    The reports cover distributions, customers, products, seasonality and regions.
    """
    return run_exploration(
        tables.read_shop_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "exploration"),
    )


def delivery_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge valid staged batches into the historical data, and return the sales metrics before and after."""
    customers = tables.staged_customers(spark, data_dir)
    transactions = tables.staged_transactions(spark, data_dir)
    output_path = f"{output_dir or new_scratch_path(spark, 'refresh')}/refreshed_shop"
    return refresh_shop(
        tables.read_shop_tables(spark, data_dir), customers, transactions, output_path
    )
