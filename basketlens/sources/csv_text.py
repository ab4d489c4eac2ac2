"""Parse CSV files stored as table rows, each with its own header.

Spark's CSV reader applies one column order to every file in a read. This module resolves each
file's columns from its own header, using only built-in expressions.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    from_csv,
    get,
    greatest,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from basketlens.functions.vectors import array_literal
from basketlens.sources.layouts import FileLayout

# A quote opens a quoted section only at the start of a field. A doubled quote matches as two
# consecutive sections. The quantifiers are possessive, so long inputs need no backtracking stack.
_FIELD_PATTERN = r'(?:"[^"]*+"?)*+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_WELL_FORMED_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WELL_FORMED_RECORD_PATTERN = (
    rf"\A{_WELL_FORMED_FIELD_PATTERN}(?:,{_WELL_FORMED_FIELD_PATTERN})*+\z"
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

RECORDS_PER_CHUNK = 5_000
_PARSER_MAX_COLUMNS = 20_480


def split_files_into_chunks(
    files: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Replace ``csv_text`` with the file's ``header`` and its unparsed ``records``, one row per chunk.

    Chunks are repartitioned so that many tasks can parse a single large file.
    Every file produces at least one row; a file with no lines has a null header.
    """
    key_cols = [name for name in files.columns if name != "csv_text"]
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    offsets = sequence(lit(1), greatest(size("lines"), lit(1)), lit(chunk_size))
    chunks = transform(offsets, lambda offset: F.slice("lines", offset + 1, chunk_size))
    return (
        files.select(
            *key_cols, regexp_extract_all(text, lit(_RECORD_PATTERN), 0).alias("lines")
        )
        .withColumn("header", _split_and_unquote_fields(get("lines", 0)))
        .select(*key_cols, "header", posexplode(chunks).alias("chunk", "records"))
        .repartition(*key_cols, "chunk")
        .drop("chunk")
    )


def parse_chunks(chunks: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the output of ``split_files_into_chunks`` into one row per record, with the layout's fields as strings.

    Extra columns are ignored. Columns missing from a file and fields missing from a short record
    are null.
    """
    key_cols = [name for name in chunks.columns if name not in ("header", "records")]
    headers = array_literal([field.header for field in layout.fields], "string")
    positions = transform(headers, lambda header: array_position("header", header))
    return (
        chunks.withColumn("places", positions)
        .select(*key_cols, "places", explode("records").alias("record"))
        .withColumn("fields", _split_and_unquote_fields(col("record")))
        .selectExpr(
            *key_cols,
            *[
                f"get(fields, int(places[{i}]) - 1) AS {name}"
                for i, name in enumerate(layout.columns)
            ],
        )
    )


def read_records(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Read the records of all files matching the layout's ``file_name``, with fields as strings."""
    matching_files = files.filter(col("file_name") == layout.file_name).drop(
        "file_name"
    )
    return parse_chunks(split_files_into_chunks(matching_files), layout)


def parse_fields(record: Column, num_fields: int) -> Column:
    """Parse a record into a struct of strings (``field_0``, ...). Missing and unquoted empty fields are null.

    Uses Spark's CSV parser, with a fallback for records it would mishandle: it treats stray quotes differently,
    drops a quoted NUL, reads U+FFFF as a line ending, and fails above a fixed number of columns.
    """
    field_names = ["lead", *(f"field_{i}" for i in range(num_fields))]
    # Prepend an empty field so that no record is treated as a blank line or loses its byte order mark.
    prefixed_record = concat(lit(","), record)
    line = _strip_carriage_return(prefixed_record)
    # Use a null sentinel that never occurs in the data, so quoted empty fields stay empty strings.
    options = {
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
        "maxColumns": str(_PARSER_MAX_COLUMNS),
    }
    parsed = from_csv(
        line, ", ".join(f"{name} STRING" for name in field_names), options
    )
    field_values = transform(
        split_fields(prefixed_record), lambda field: when(field != "", unquoted(field))
    )
    # Bind the values to a lambda argument so the record is split once rather than once per field.
    fallback = transform(
        array(field_values),
        lambda values: struct(
            *[get(values, i).alias(name) for i, name in enumerate(field_names)]
        ),
    )
    has_stray_quote = line.contains('"') & ~line.rlike(_WELL_FORMED_RECORD_PATTERN)
    has_too_many_columns = (
        octet_length(line) - octet_length(replace(line, lit(",")))
        >= _PARSER_MAX_COLUMNS - 1
    )
    return when(
        has_stray_quote
        | line.contains("\0")
        | line.contains("\uffff")
        | has_too_many_columns,
        fallback[0],
    ).otherwise(parsed)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = _strip_carriage_return(record)
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    content, suffix = (
        regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _split_and_unquote_fields(record: Column) -> Column:
    return when(
        record.contains('"'), transform(split_fields(record), unquoted)
    ).otherwise(split_fields(record))
