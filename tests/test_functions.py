"""Test the parsing, date and currency rounding functions. The malformed values are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col

from basketlens.functions.dates import (
    elapsed_days,
    month_label,
    month_start,
    timestamp_ntz_literal,
)
from basketlens.functions.numeric import to_cents
from basketlens.functions.parsing import is_missing, parse_number, parse_timestamp
from basketlens.operators.common.small import create_local_dataframe


def evaluate_column_function(spark, function, values, data_type="STRING") -> dict:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(df.select("value", function(col("value"))).collect())


def test_is_missing_requires_exact_marker_match(spark):
    expected = dict.fromkeys([None, "", "NA", "N/A", "null", "NULL", "NaN"], True)
    expected |= dict.fromkeys([" ", " NA", "na", "nan", "None", "0"], False)
    assert evaluate_column_function(spark, is_missing, expected) == expected


def test_parse_number(spark):
    expected = {
        "2": 2.0,
        "+2": 2.0,
        "002": 2.0,
        "2.": 2.0,
        "-.5": -0.5,
        " 4.9E+01 ": 49.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [
            "1d",
            "3f",
            "0x1F",
            "1,299.00",
            "$19.99",
            ".",
            "1.2.3",
            "e5",
            "1e",
            "1e999",
            "Infinity",
            "٣",
        ]
        + ["2\n", "\t2", "- 2"]
    )
    assert evaluate_column_function(spark, parse_number, expected) == expected


def test_parse_timestamp_with_iso_format(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        " 2023-10-01 00:30 ": datetime(2023, 10, 1, 0, 30),
        "2026-01-05T23:59:59.5": datetime(2026, 1, 5, 23, 59, 59, 500_000),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    expected |= dict.fromkeys(["2026-02-30", "2025-02-29", "0000-01-01"])
    expected |= dict.fromkeys(["01/02/2026", "2026", "2026-1-5", "2026-01-05\n"])
    expected |= dict.fromkeys(
        f"2026-01-05{time}"
        for time in ["T", " 10", " 24:00", " 10:00:60", "  10:00", "T10:00Z"]
    )
    expected |= dict.fromkeys(
        [
            "2026-01-05 10:00:00.",
            "2026-01-05 10:00:00.1234567",
            "2026-01-05 10:00:00+01:00",
        ]
    )
    assert evaluate_column_function(spark, parse_timestamp, expected) == expected


def test_parse_timestamp_with_custom_format(spark):
    expected = {
        "01/10/2023 00:30": datetime(2023, 10, 1, 0, 30),
        "30/02/2026 10:00": None,
        "2026-01-05": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda text: parse_timestamp(text, "dd/MM/yyyy HH:mm"), expected
        )
        == expected
    )


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    start_in_session_dst_gap = timestamp_ntz_literal(datetime(2023, 10, 1, 0, 30))
    expected = {
        datetime(2023, 10, 2, 0, 29, 59, 999_999): 0,
        datetime(2023, 10, 2, 0, 30): 1,
        datetime(2023, 10, 1, 0, 29): -1,
        datetime(2023, 9, 30, 0, 30): -1,
        datetime(2023, 9, 30, 0, 29): -2,
        None: None,
    }
    actual = evaluate_column_function(
        spark,
        lambda end: elapsed_days(start_in_session_dst_gap, end),
        expected,
        "TIMESTAMP_NTZ",
    )
    assert actual == expected


def test_month_labels(spark):
    expected = {
        datetime(2023, 9, 30, 23, 59): "2023-09",
        datetime(987, 1, 31): "0987-01",
        None: None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda timestamp: month_label(month_start(timestamp)),
            expected,
            "TIMESTAMP_NTZ",
        )
        == expected
    )


def test_half_cents_round_away_from_zero_despite_floating_point_error(spark):
    expected = {
        0.125: 0.13,
        0.12499999999999: 0.13,
        -0.12499999999999: -0.13,
        0.1249: 0.12,
    }
    assert evaluate_column_function(spark, to_cents, expected, "DOUBLE") == expected
