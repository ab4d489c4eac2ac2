"""A data folder with ``Customers.csv``, ``Products.csv`` and ``Transactions.csv``.

Each of the three is a file, or a folder of part files that share one header. Files of every size are
split over tasks and read by the same rules: LF and CRLF in any mix, and line breaks inside quoted fields.
"""

import csv
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from basketlens.sources.csv_lines import has_unclosed_quote, merge_multiline_records
from basketlens.sources.csv_text import parse_fields
from basketlens.sources.layouts import FileLayout

_IS_NONEMPTY_LINE = r"value != '' AND value != '\r'"


class InvalidInputError(ValueError):
    """Raised when the input data is invalid and cannot be analysed."""


def read_text_records(
    spark: SparkSession,
    data_dir: str,
    layout: FileLayout,
    required: Collection[str] = (),
) -> DataFrame:
    """Read the layout's fields as strings, matched by header name. Unquoted empty fields are null.

    Extra columns are ignored and missing optional columns are null. Raises ``InvalidInputError``
    if a ``required`` column is missing or a quoted field is never closed.
    """
    path = f"{data_dir}/{layout.file_name}"
    headers, records = _read_with_header(spark, path)
    if missing_columns := [
        field.header
        for field in layout.fields
        if field.header not in headers and field.name in required
    ]:
        raise InvalidInputError(
            f"{path} lacks the columns {', '.join(missing_columns)}."
        )
    field_indices = [
        headers.index(field.header) if field.header in headers else -1
        for field in layout.fields
    ]
    string_cols = [
        col(f"fields.field_{index}") if index >= 0 else lit(None).cast("string")
        for index in field_indices
    ]
    parsed = records.select(
        parse_fields(col("value"), max(field_indices) + 1).alias("fields")
    )
    return parsed.select(*string_cols).toDF(*layout.columns)


def _read_with_header(
    spark: SparkSession, path: str, line_end: str = "\n"
) -> tuple[list[str], DataFrame]:
    """Return the header's column names and a DataFrame with the raw data records in ``value``."""
    lines = spark.read.text(path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file", "_metadata.file_block_start AS split", "value"
    )
    first_line = lines.filter(f"split = 0 AND {_IS_NONEMPTY_LINE}").first()
    if first_line is None:
        return [], lines.limit(0)
    header = first_line.value.removesuffix("\r")
    if "\r" in header:
        return _read_with_header(spark, path, line_end="\r")

    records = lines
    file_stats = _collect_file_stats(lines, header)
    if file_stats.any_open:
        records, unclosed_quote_file = merge_multiline_records(lines)
        if unclosed_quote_file:
            raise InvalidInputError(
                f"{unclosed_quote_file} ends inside a quoted field."
            )
        # Recompute the stats, since a line matching the header may have been part of a multiline field.
        file_stats = (
            _collect_file_stats(records, header) if file_stats.repeats else file_stats
        )
    if file_stats.fewest_headers == 0:
        raise InvalidInputError(
            f"The files of {path} do not all have the same header of one line."
        )
    data_records = (
        records.filter(_IS_NONEMPTY_LINE)
        .filter(~col("value").isin(header, f"{header}\r"))
        .select("value")
    )
    if file_stats.repeats:
        # Only a file's first record is its header. Later identical records are data, so add them back.
        data_records = data_records.union(
            spark.range(file_stats.repeats).select(lit(header))
        )
    return next(csv.reader([header])), data_records


def _collect_file_stats(records: DataFrame, header: str) -> Row:
    value = col("value")
    header_count = count_if(value.isin(header, f"{header}\r"))
    any_unclosed_quote = F.max(has_unclosed_quote(value))
    per_file_stats = (
        records.filter(_IS_NONEMPTY_LINE)
        .groupBy("file")
        .agg(header_count.alias("heads"), any_unclosed_quote.alias("open"))
    )
    return per_file_stats.selectExpr(
        "max(open) AS any_open",
        "min(heads) AS fewest_headers",
        "sum(heads - 1) repeats",
    ).first()
