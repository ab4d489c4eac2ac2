"""Column expressions for numeric and monetary values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

# Floating-point sums vary slightly with summation order. Digits beyond this many decimal places
# are discarded as rounding error before an amount is rounded to cents or compared with zero.
_MONEY_DECIMALS = 7


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null (relies on Spark ordering NaN above infinity)."""
    column = col(column) if isinstance(column, str) else column
    return when(F.abs(column) < math.inf, column)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount to remove floating-point error caused by summation order."""
    return F.round(amount, _MONEY_DECIMALS)


def to_cents(amount: Column | str) -> Column:
    """Round a monetary amount to two decimals, half away from zero, independently of summation order."""
    return F.round(round_money(amount), 2)


def uniform(key: Column | str) -> Column:
    """Hash the key to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(key), 11) / 2.0**53
