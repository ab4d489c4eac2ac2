"""Ingestion of CSV export folders and batches of raw text records."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    when,
)

from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.common.joins import salted_join
from basketlens.operators.quality.outliers import remove_outliers
from basketlens.operators.quality.validation import (
    DEFAULT_PARSING_RULES,
    split_valid,
    parse_records,
    build_validation_report,
)
from basketlens.runtime.parallel import run_concurrently
from basketlens.runtime.workspace import checkpoint
from basketlens.sources.csv_text import parse_chunks, split_files_into_chunks
from basketlens.sources.layouts import (
    CUSTOMERS,
    LAYOUTS,
    PRODUCTS,
    TRANSACTIONS,
    FileLayout,
)
from basketlens.sources.sinks import write_table


def load_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Write ``customers``, ``products`` and ``transactions`` from valid exports, and return a report on all exports.

    Each export folder (``export_id``) is rejected with the first ``problem`` that applies: one of the three
    files is missing or empty, a date column is missing, or a date is invalid. No records from a rejected
    export are written, and other exports are unaffected.
    """
    chunks = checkpoint(split_files_into_chunks(files))
    date_fields = [
        (layout, field) for layout in LAYOUTS for field in layout.of_kind("timestamp")
    ]

    def matches_file(layout: FileLayout) -> Column:
        return (col("file_name") == layout.file_name) & isnotnull("header")

    def read_records(layout: FileLayout) -> DataFrame:
        return parse_chunks(
            chunks.filter(matches_file(layout)).drop("file_name"), layout
        )

    def count_records(layout: FileLayout) -> Column:
        return sum_or_zero(when(matches_file(layout), size("records")))

    missing_column_checks = [
        matches_file(layout) & ~array_contains("header", field.header)
        for layout, field in date_fields
    ]
    export_stats = chunks.groupBy("export_id").agg(
        count_records(CUSTOMERS).alias("customer_rows"),
        count_records(PRODUCTS).alias("product_rows"),
        count_records(TRANSACTIONS).alias("transaction_rows"),
        when(
            ~least(*[bool_or(matches_file(layout)) for layout in LAYOUTS]),
            "missing_file",
        )
        .when(bool_or(greatest(*missing_column_checks)), "missing_column")
        .alias("problem"),
    )
    invalid_date_dfs = [
        read_records(layout)
        .filter(DEFAULT_PARSING_RULES.is_invalid(field))
        .select("export_id")
        for layout, field in date_fields
    ]
    date_errors = (
        reduce(DataFrame.union, invalid_date_dfs)
        .distinct()
        .withColumn("date_problem", lit("invalid_date"))
    )
    report = write_table(
        export_stats.join(date_errors, "export_id", "left")
        .withColumn("problem", coalesce("problem", "date_problem"))
        .withColumn("loaded", isnull("problem"))
        .drop("date_problem"),
        output_dir,
        "load_report",
    )

    def write_valid_records(layout: FileLayout) -> None:
        valid_chunks = salted_join(
            chunks.filter(matches_file(layout)),
            report.filter("loaded").select("export_id"),
            "export_id",
        )
        write_table(
            parse_records(parse_chunks(valid_chunks.drop("file_name"), layout), layout),
            output_dir,
            layout.table,
        )

    run_concurrently(
        files.sparkSession,
        *[partial(write_valid_records, layout) for layout in LAYOUTS]
    )
    return report


def check_batches(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each staged ``batch_id`` with its ``failing_columns`` across both tables (empty for a valid batch)."""
    customer_checks = build_validation_report(
        customers, CUSTOMERS.checked, by=["batch_id"]
    )
    transaction_checks = build_validation_report(
        transactions, TRANSACTIONS.checked, by=["batch_id"]
    )
    failing_columns = sort_array(
        collect_list(when(~col("is_valid"), col("column_name")))
    )
    return (
        customer_checks.union(transaction_checks)
        .groupBy("batch_id")
        .agg(failing_columns.alias("failing_columns"))
    )


def load_clean_batches(
    customers: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Load the batches that have no invalid values, and return their transactions with outliers removed.

    Writes ``rejected_batches`` with their failing columns, plus the typed ``customers`` and cleaned
    ``transactions`` of accepted batches. Rejected batches are excluded when computing the outlier fences.
    """
    checks = check_batches(customers, transactions)
    rejected = write_table(
        checks.filter("size(failing_columns) > 0"), output_dir, "rejected_batches"
    )

    def parse_accepted(records: DataFrame, layout: FileLayout) -> DataFrame:
        accepted = salted_join(
            records, rejected.select("batch_id"), "batch_id", "left_anti"
        )
        return parse_records(accepted.select(*records.columns), layout)

    _, cleaned = run_concurrently(
        customers.sparkSession,
        lambda: write_table(
            parse_accepted(customers, CUSTOMERS), output_dir, CUSTOMERS.table
        ),
        lambda: write_table(
            remove_outliers(checkpoint(parse_accepted(transactions, TRANSACTIONS))),
            output_dir,
            TRANSACTIONS.table,
        ),
    )
    return cleaned


def load_with_quarantine(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records to ``transactions`` and invalid ones, unchanged, to ``quarantine``; return the latter."""
    valid, invalid = split_valid(transactions, TRANSACTIONS)
    _, quarantine = run_concurrently(
        transactions.sparkSession,
        lambda: write_table(valid, output_dir, TRANSACTIONS.table),
        lambda: write_table(invalid, output_dir, "quarantine"),
    )
    return quarantine
