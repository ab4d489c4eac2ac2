"""Exploratory data analysis: impute missing values, remove outliers, and report on the cleaned data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.value import find_high_value_customers
from basketlens.operators.quality.imputation import impute_transactions
from basketlens.operators.quality.outliers import remove_outliers
from basketlens.operators.quality.profiling import correlate_columns, describe_columns
from basketlens.operators.sales.catalogue import rank_products, rank_seasons
from basketlens.operators.sales.regions import compute_demographics, rank_regions
from basketlens.runtime.observing import store_and_observe
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import scratch_folder
from basketlens.sources.sinks import write_table
from basketlens.sources.tables import ShopTables

_NUMERIC_COLUMNS = ("price", "quantity", "total_value")

# Report name -> (compute function, key columns).
_REPORTS = {
    "univariate_profile": (
        lambda shop: describe_columns(shop.transactions, _NUMERIC_COLUMNS),
        ["column_name"],
    ),
    "bivariate_profile": (
        lambda shop: correlate_columns(shop.transactions, _NUMERIC_COLUMNS),
        ["column_a", "column_b"],
    ),
    "customer_demographics": (
        lambda shop: compute_demographics(shop.transactions, shop.customers),
        ["region", "signup_year"],
    ),
    "high_value_customers": (
        lambda shop: find_high_value_customers(shop.transactions),
        ["customer_id"],
    ),
    "product_performance": (
        lambda shop: rank_products(shop.transactions, shop.products),
        ["category", "product_id"],
    ),
    "seasonal_sales": (
        lambda shop: rank_seasons(shop.transactions),
        ["grain", "period_no"],
    ),
    "region_order_value": (
        lambda shop: rank_regions(shop.transactions, shop.customers),
        ["region"],
    ),
}


def run_exploration(shop: ShopTables, output_dir: str) -> DataFrame:
    """Write ``prepared_transactions``, the ``preparation`` row counts and seven reports, overwriting previous output.

    Returns the written reports and counts in long format: ``(report, subject, detail, measure, amount)``.
    """
    spark = shop.transactions.sparkSession
    with scratch_folder(spark, "filled") as scratch_dir:
        imputed, input_count, imputed_count = store_and_observe(
            impute_transactions(shop.transactions),
            partial(write_table, output_dir=scratch_dir, name="transactions"),
            ["count(*)", "count_if(filled_fields > 0)"],
        )
        prepared = write_table(
            remove_outliers(imputed), output_dir, "prepared_transactions"
        )

    def write_report(name: str) -> DataFrame:
        compute, keys = _REPORTS[name]
        return _unpivot_report(
            write_table(
                compute(replace(shop, transactions=prepared)), output_dir, name
            ),
            name,
            keys,
        )

    def write_counts() -> DataFrame:
        counts = [("transactions", input_count, imputed_count, prepared.count())]
        table = create_local_dataframe(
            spark,
            counts,
            "table_name STRING, input_rows BIGINT, filled_rows BIGINT, kept_rows BIGINT",
        )
        return _unpivot_report(
            write_table(table, output_dir, "preparation"), "preparation", ["table_name"]
        )

    report_tasks = [partial(write_report, name) for name in _REPORTS]
    return reduce(DataFrame.union, run_concurrently(spark, *report_tasks, write_counts))


def _unpivot_report(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    value_columns = report.drop(*keys).columns
    id_exprs = [lit(name), *[col(key).cast("string") for key in keys], lit("")][:3]
    wide = report.select(
        *id_exprs, *[col(column).cast("double") for column in value_columns]
    )
    id_columns = ["report", "subject", "detail"]
    return wide.toDF(*id_columns, *value_columns).unpivot(
        id_columns, value_columns, "measure", "amount"
    )
