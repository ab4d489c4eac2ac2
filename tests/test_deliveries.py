"""Test ingestion of CSV exports and staged batches. The files built here and their errors are synthetic."""

import csv
import io
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from basketlens.functions.parsing import MISSING_MARKERS
from basketlens.operators.quality.upsert import merge_customers
from basketlens.queries import jobs, jobs_sql, loading
from basketlens.sources import tables
from basketlens.sources.csv_text import parse_chunks, split_files_into_chunks
from basketlens.sources.layouts import CUSTOMERS, LAYOUTS, PRODUCTS, TRANSACTIONS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import EDGE_CASE_TEXTS, generate_dirty_shop, write_shop

INVALID = object()

VALID_CSV_FILES = {
    "Customers.csv": "CustomerID,CustomerName,Region,SignupDate\nC1,One,North,NA\n",
    "Products.csv": "ProductID\nP1\nP1\n",
    "Transactions.csv": "TransactionDate,Quantity\n2026-01-01,two\n",
}


def make_edge_case_csv(**dialect) -> str:
    buffer = io.StringIO()
    rows = [
        [text, "web", "2026-01-01", text, text]
        for text in (*EDGE_CASE_TEXTS, 'long "note",\n' * 20_000)
    ]
    csv.writer(buffer, **dialect).writerows(
        [["Region", "Channel", "SignupDate", "CustomerID", "CustomerName"], *rows]
    )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def exports_dir(tmp_path_factory) -> str:
    exports = [
        VALID_CSV_FILES
        | {"notes.txt": "SignupDate\nsoon\n", "customers.csv": "SignupDate\nsoon\n"},
        VALID_CSV_FILES
        | {
            "Customers.csv": "\N{BYTE ORDER MARK}"
            + make_edge_case_csv(quoting=csv.QUOTE_ALL)
        },
        VALID_CSV_FILES
        | {
            "Customers.csv": make_edge_case_csv(lineterminator="\n"),
            "Products.csv": "Price",
        },
        VALID_CSV_FILES
        | {
            "Customers.csv": '\r\n\nCustomerID,SignupDate\r\n\r\n""\n \n,\nC2,,extra\n5" nail,\n\nC3'
        },
        VALID_CSV_FILES
        | {"Products.csv": "\n\r\n", "Customers.csv": "CustomerID\nC1\n"},
        VALID_CSV_FILES
        | {
            "Transactions.csv": "transactiondate\n2026-01-01\n",
            "Customers.csv": "SignupDate\nsoon",
        },
        VALID_CSV_FILES
        | {"Transactions.csv": "TransactionDate,Price\n2026-01-01,1d\n2026-02-30,$1\n"},
        {"notes.txt": "", "Products.csv": ""},
    ]
    files = [
        (export_id, name, text)
        for export_id, export in enumerate(exports)
        for name, text in export.items()
    ]
    files.append((0, "Products.csv", "Price,ProductID\n1e1,P2\n"))
    return write_shop(
        tmp_path_factory.mktemp("exports"),
        export_files=[(n, *file) for n, file in enumerate(files)],
    )


def parse_value(text: str | None, data_type: str):
    if text is None or text in MISSING_MARKERS:
        return None
    try:
        if data_type == "number":
            return float(re.fullmatch(r"[ \d.eE+-]+", text)[0])
        if data_type == "timestamp":
            return datetime.fromisoformat(
                re.fullmatch(r" *([\d-]{10}([ T]\d\d:[\d:.]{2,12})?) *", text)[1]
            )
    except (TypeError, ValueError):
        return INVALID
    return text


def read_reference_files(
    input_dir: str, layout
) -> list[tuple[dict, list[str], list[list]]]:
    """Return (file, header, records) for each of the layout's files with a header, using Python's CSV reader."""
    csv.field_size_limit(10**7)
    parsed_files = []
    for file in pq.read_table(f"{input_dir}/export_files.parquet").to_pylist():
        rows = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(file["csv_text"].removeprefix("\N{BYTE ORDER MARK}"))
                ),
            )
        )
        if file["file_name"] == layout.file_name and rows:
            raw_records = [dict(zip(rows[0], row)) for row in rows[1:]]
            records = [
                [
                    parse_value(raw.get(field.header), field.kind)
                    for field in layout.fields
                ]
                for raw in raw_records
            ]
            parsed_files.append((file, rows[0], records))
    return parsed_files


def nullify_invalid(record: list) -> list:
    return [None if value is INVALID else value for value in record]


@pytest.mark.parametrize(
    ("scan", "layout"),
    [
        (loading.scan_customers, CUSTOMERS),
        (loading.scan_products, PRODUCTS),
        (loading.scan_transactions, TRANSACTIONS),
    ],
)
def test_scans_match_standard_csv_reader(
    spark, side_by_side, data_dir, exports_dir, scan, layout
):
    def check(input_dir: str) -> None:
        expected = [
            (
                file["file_id"],
                *nullify_invalid(record),
                *([record.count(INVALID)] if layout is TRANSACTIONS else []),
            )
            for file, _, records in read_reference_files(input_dir, layout)
            for record in records
        ]
        assert_same_rows(scan(spark, input_dir), expected)

    side_by_side(check, [data_dir, exports_dir])


def test_chunking_neither_drops_nor_duplicates_records(spark, exports_dir):
    files_df = tables.read_export_files(spark, exports_dir)
    assert_same_rows(
        parse_chunks(split_files_into_chunks(files_df, 2), CUSTOMERS),
        parse_chunks(split_files_into_chunks(files_df), CUSTOMERS),
    )


def test_load_reports_first_error_per_export(spark, exports_dir):
    expected = [
        (0, 1, 3, 1, None, True),
        (1, len(EDGE_CASE_TEXTS) + 1, 2, 1, None, True),
        (2, len(EDGE_CASE_TEXTS) + 1, 0, 1, None, True),
        (3, 6, 2, 1, None, True),
        (4, 1, 0, 1, "missing_file", False),
        (5, 1, 2, 1, "missing_column", False),
        (6, 1, 2, 2, "invalid_date", False),
        (7, 0, 0, 0, "missing_file", False),
    ]
    assert_same_rows(loading.load_tables(spark, exports_dir), expected)


def test_load_overwrites_tables_with_records_from_valid_exports(
    spark, data_dir, exports_dir, tmp_path
):
    for input_dir in (data_dir, exports_dir):
        report = loading.load_tables(spark, input_dir, str(tmp_path)).collect()
        loaded_ids = {row.export_id for row in report if row.loaded}
        assert 0 < len(loaded_ids) < len(report)
        for layout in LAYOUTS:
            expected = [
                (file["export_id"], file["file_id"], *nullify_invalid(record))
                for file, _, records in read_reference_files(input_dir, layout)
                for record in records
                if file["export_id"] in loaded_ids
            ]
            assert_same_rows(spark.read.parquet(str(tmp_path / layout.table)), expected)


def test_rejected_batches_are_reported_and_not_loaded(spark, messy_dir, tmp_path):
    loading.load_clean_tables(spark, messy_dir, str(tmp_path))
    checks_df = loading.validate_dates(spark, messy_dir).union(
        loading.validate_numeric(spark, messy_dir)
    )
    failed_checks = (
        checks_df.filter("NOT is_valid").select("batch_id", "column_name").collect()
    )

    rejected_df = spark.read.parquet(str(tmp_path / "rejected_batches"))
    assert_same_rows(
        rejected_df.selectExpr("batch_id", "explode(failing_columns)"), failed_checks
    )
    accepted_df = tables.staged_customers(spark, messy_dir).join(
        rejected_df, "batch_id", "left_anti"
    )
    customers_df = spark.read.parquet(str(tmp_path / "customers"))
    assert_same_rows(customers_df.select("record_id"), accepted_df.select("record_id"))
    assert dict(customers_df.dtypes)["signup_date"] == "timestamp_ntz"


def test_every_record_is_either_loaded_or_quarantined_unchanged(
    spark, messy_dir, tmp_path
):
    invalid_df = loading.quarantine_transactions(spark, messy_dir, str(tmp_path))
    staged_df = tables.staged_transactions(spark, messy_dir)
    loaded_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("transactions", "quarantine")
    )
    assert_same_rows(
        loaded_df.select("record_id").union(quarantined_df.select("record_id")),
        staged_df.select("record_id"),
    )
    assert_same_rows(
        quarantined_df.drop("failing_columns"),
        staged_df.join(invalid_df, "record_id", "left_semi"),
    )


def test_customer_upsert_is_idempotent(spark, messy_dir):
    first_merge_df = loading.upsert_customers(spark, messy_dir)
    second_merge_df = merge_customers(
        first_merge_df, tables.staged_customers(spark, messy_dir)
    )
    assert_same_rows(
        second_merge_df.drop("change_kind"), first_merge_df.drop("change_kind")
    )


def test_refresh_applies_each_batch_once_regardless_of_arrival_order(
    spark, messy_dir, tmp_path
):
    shop = generate_dirty_shop()
    for table_name in ("staged_customers", "staged_transactions"):
        shop[table_name] = [record for record in shop[table_name] if record[1] % 2]
    (tmp_path / "odd batches").mkdir()
    for input_dir in (write_shop(tmp_path / "odd batches", **shop), messy_dir):
        refreshed_df = jobs.delivery_refresh_job(
            spark, input_dir, str(tmp_path / "output")
        )
        assert_matches_sql(refreshed_df, jobs_sql.REFRESHED_METRICS, input_dir)
