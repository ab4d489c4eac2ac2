"""The van der Corput sequence in base 2, as Spark expressions.

Its first 2^bits points, scaled by 2^bits, are the integers in [0, 2^bits) in bit-reversed order. The sequence has
low discrepancy: every prefix covers any interval in proportion to its length, to within ``bits`` points.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bit_reverse(index: str, bits: int) -> Column:
    """Reverse the low ``bits`` bits of column ``index``, mapping an index to its scaled point and vice versa."""
    return expr(
        " | ".join(
            f"shiftleft(shiftright({index}, {bit}) & 1L, {bits - 1 - bit})"
            for bit in range(bits)
        )
    )


def count_earlier_points_below(index: str, bound_index: str, bits: int) -> Column:
    """Count the points before ``index`` that are less than the point at ``bound_index``, without a sort or window.

    Each set bit of the bound corresponds to an aligned interval whose points have indexes in one residue class.
    """
    interval_counts = (
        f"(shiftright({bound_index}, {bit}) & 1L)"
        f" * shiftright({index} - ({bound_index} & {2**bit - 1}L) + {2 ** (bit + 1) - 1}L, {bit + 1})"
        for bit in range(bits)
    )
    return expr(" + ".join(interval_counts))
