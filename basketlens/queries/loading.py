"""Queries for ingesting raw data into typed tables and exporting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from basketlens.operators.quality.upsert import merge_customers
from basketlens.operators.quality.validation import (
    extract_invalid_values,
    with_parse_outcome,
    parse_records,
    build_validation_report,
    with_failing_columns,
)
from basketlens.operators.sales.star import denormalize_sales
from basketlens.plans.deliveries import (
    load_clean_batches,
    load_exports,
    load_with_quarantine,
)
from basketlens.runtime.parallel import repartition_small_scan
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables
from basketlens.sources.csv_text import read_records
from basketlens.sources.layouts import CUSTOMERS, PRODUCTS, TRANSACTIONS, Field
from basketlens.sources.sinks import write_csv, write_table


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all customer CSV files into typed records, regardless of column order, quoting or line endings."""
    return parse_records(
        read_records(
            tables.read_export_files(spark, data_dir).drop("export_id"), CUSTOMERS
        ),
        CUSTOMERS,
    )


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all product CSV files into typed records."""
    return parse_records(
        read_records(
            tables.read_export_files(spark, data_dir).drop("export_id"), PRODUCTS
        ),
        PRODUCTS,
    )


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all transaction CSV files into typed records, with a count of invalid fields per record."""
    raw_records = read_records(
        tables.read_export_files(spark, data_dir).drop("export_id"), TRANSACTIONS
    )
    parsed_records = parse_records(
        with_failing_columns(raw_records, TRANSACTIONS), TRANSACTIONS
    )
    return parsed_records.withColumn("invalid_fields", size("failing_columns")).drop(
        "failing_columns"
    )


def load_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each three-file export, and return one row per export with its load status and any failure reason."""
    return load_exports(
        tables.read_export_files(spark, data_dir),
        output_dir or new_scratch_path(spark, "exports"),
    )


def load_clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reject batches with any invalid value, and load the remaining transactions with outliers removed."""
    customers = tables.staged_customers(spark, data_dir)
    transactions = tables.staged_transactions(spark, data_dir)
    return load_clean_batches(
        customers, transactions, output_dir or new_scratch_path(spark, "clean")
    )


def quarantine_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine only the records that fail validation, and return one row per invalid value."""
    invalid_records = load_with_quarantine(
        tables.staged_transactions(spark, data_dir),
        output_dir or new_scratch_path(spark, "checked"),
    )
    return extract_invalid_values(invalid_records, TRANSACTIONS).select(
        "record_id", "column_name", "batch_id", "raw_text"
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged signup and transaction dates as timestamps, distinguishing missing from invalid values."""
    signup_dates, transaction_dates = (
        with_parse_outcome(records, field).select(
            lit(field.name).alias("column_name"),
            "record_id",
            col("parsed").alias("parsed_at"),
            "outcome",
        )
        for records, field in _load_staged_date_fields(spark, data_dir)
    )
    return signup_dates.union(transaction_dates)


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all dates can be parsed, per batch and date column."""
    signup_report, transaction_report = (
        build_validation_report(records, [field], by=["batch_id"])
        for records, field in _load_staged_date_fields(spark, data_dir)
    )
    return signup_report.union(transaction_report)


def validate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all quantities, total values and prices are numeric, per batch."""
    return build_validation_report(
        tables.staged_transactions(spark, data_dir),
        TRANSACTIONS.of_kind("number"),
        ["batch_id"],
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest valid staged record, then write and return the merged customer table."""
    merged = merge_customers(
        tables.customers(spark, data_dir), tables.staged_customers(spark, data_dir)
    )
    return write_table(
        merged, output_dir or new_scratch_path(spark, "merged"), CUSTOMERS.table
    )


def export_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export transactions joined with customers and products to CSV, and return the rows read back.

    All values round-trip except empty strings, which are written as empty fields, the same as nulls.
    """
    transactions = repartition_small_scan(tables.transactions(spark, data_dir))
    sales = denormalize_sales(
        transactions,
        tables.customers(spark, data_dir),
        tables.products(spark, data_dir),
    )
    return write_csv(
        sales.replace("", None),
        output_dir or new_scratch_path(spark, "export"),
        "sales",
    )


def _load_staged_date_fields(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, Field]]:
    return [
        (tables.staged_customers(spark, data_dir), *CUSTOMERS.of_kind("timestamp")),
        (
            tables.staged_transactions(spark, data_dir),
            *TRANSACTIONS.of_kind("timestamp"),
        ),
    ]
