"""Column expressions for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    format_string,
    isnotnull,
    lit,
    make_dt_interval,
    month,
    to_date,
    trunc,
    when,
    year,
)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, avoiding the local time zone conversion that ``F.lit`` applies."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    23:00 to 01:00 the next day is 0, and the reverse is -1. ``datediff`` would count date boundaries,
    and ``timestamp_diff`` applies the session time zone's daylight-saving rules.
    """
    interval = end - start
    whole_days = extract(lit("DAY"), interval)
    return whole_days.cast("bigint") - (interval < make_dt_interval(whole_days)).cast(
        "int"
    )


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month, which is a cheap grouping key."""
    return trunc(to_date(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, preserving nulls."""
    return when(isnotnull(date), format_string("%04d-%02d", year(date), month(date)))
