"""Column expressions that parse raw strings into typed values.

A field is *missing* when it is null or one of the missing markers, and *invalid* when it is
neither missing nor well formed. Both parse to null; only invalid fields fail validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    lit,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)

from basketlens.functions.numeric import finite_or_null
from basketlens.functions.vectors import array_literal

# Strings that represent a missing value in source exports.
MISSING_MARKERS = ("", "NA", "N/A", "null", "NULL", "NaN")

# Spark's casts are lenient (they accept "1d" as a number and "2026" as a timestamp), so validate
# strings against these patterns before casting.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"
_ISO_TIMESTAMP_PATTERN = rf"^ *{_ISO_DATE_PATTERN}(?:[ T]{_ISO_TIME_PATTERN})? *\z"


def is_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Check whether the text is null or exactly matches a missing-value marker."""
    # ``isin`` generates so much code per field that the JVM would stop compiling the code for a full record.
    return coalesce(array_contains(array_literal(markers, "string"), text), lit(True))


def parse_text(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(~is_missing(text, markers), text)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null on failure."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_timestamp(text: Column, date_format: str | None = None) -> Column:
    """Parse text as ``TIMESTAMP_NTZ``, returning null on failure.

    By default, accepts ISO dates with an optional time, and variants may be mixed within a column.
    For other formats, pass a Spark datetime pattern as ``date_format``.
    """
    if date_format is None:
        return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    # ``to_timestamp_ntz`` has no non-raising variant, so guard it with ``try_to_timestamp``.
    trimmed = trim(text)
    pattern = lit(date_format)
    return to_timestamp_ntz(
        when(try_to_timestamp(trimmed, pattern).isNotNull(), trimmed), pattern
    )
