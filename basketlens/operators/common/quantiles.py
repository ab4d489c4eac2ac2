"""Exact quantiles for DataFrames of any size.

Spark's ``percentile`` collects every distinct value in one task. This module instead uses a histogram
to find the bin containing each target rank, then refines only those bins until the value is known.
Every pass is a map-side aggregation into a bounded number of bins. Two passes are enough for prices
and counts, and each additional pass resolves about 2,000 times as many distinct values.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, posexplode

from basketlens.functions.vectors import sql_double

# The first histogram is logarithmic, so it needs no value range up front and is robust to outliers.
_BINS_PER_DOUBLING = 16
_BINS_PER_REFINEMENT = 2048


class _Bin(NamedTuple):
    low: float
    high: float
    size: int

    @property
    def holds_value(self) -> str:
        return f"value >= {sql_double(self.low)} AND value <= {sql_double(self.high)}"

    @property
    def finer_bin(self) -> str:
        """SQL expression for a value's sub-bin. If the bin is small enough, each value gets its own sub-bin."""
        if self.size <= _BINS_PER_REFINEMENT:
            return "value"
        return f"floor((value - {sql_double(self.low)}) / {sql_double(self.high - self.low)} * {_BINS_PER_REFINEMENT})"


class _RankSearch(NamedTuple):
    """A zero-based rank among the values of one bin."""

    bin: _Bin
    position: int

    @property
    def value(self) -> float | None:
        if self.position == 0 or self.bin.low == self.bin.high:
            return self.bin.low
        return self.bin.high if self.position == self.bin.size - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[Column | str], probabilities: Sequence[float]
) -> list[list[float | None]]:
    """Compute each column's quantiles, interpolating linearly at rank ``p(n - 1)``.

    Null, NaN and infinite values are ignored; a column without values gives None. The input is
    scanned several times and must return the same values each time.
    """
    value_array = array(*columns).cast("array<double>")
    values = df.select(posexplode(value_array).alias("column", "value")).filter(
        F.abs("value") < math.inf
    )
    histograms = _compute_histograms(
        values, "column", "value < 0", f"floor(log2(abs(value)) * {_BINS_PER_DOUBLING})"
    )

    target_ranks = {
        column: [p * (sum(bin_.size for bin_ in bins) - 1) for p in probabilities]
        for column, bins in histograms.items()
    }
    searches = {
        (column, rank): _locate_rank(histograms[column], rank)
        for column in target_ranks
        for target_rank in target_ranks[column]
        for rank in (math.floor(target_rank), math.ceil(target_rank))
    }
    while unresolved := {
        key: search for key, search in searches.items() if search.value is None
    }:
        searches |= _refine_searches(values, unresolved)

    def interpolate(column: int, rank: float) -> float:
        lower, upper = (
            searches[column, round_fn(rank)].value
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (rank - math.floor(rank))

    return [
        (
            [interpolate(column, rank) for rank in target_ranks[column]]
            if column in target_ranks
            else [None] * len(probabilities)
        )
        for column in range(len(columns))
    ]


def _refine_searches(
    values: DataFrame, searches: dict[tuple[int, int], _RankSearch]
) -> dict[tuple[int, int], _RankSearch]:
    """Narrow every search using a finer histogram of its bin, in a single pass."""
    active_bins = sorted(
        {(column, search.bin) for (column, _), search in searches.items()}
    )
    range_cases = " ".join(
        f"WHEN column = {column} AND {bin_.holds_value} THEN {i}"
        for i, (column, bin_) in enumerate(active_bins)
    )
    sub_bin_cases = " ".join(
        f"WHEN {i} THEN {bin_.finer_bin}" for i, (_, bin_) in enumerate(active_bins)
    )
    values_in_range = values.selectExpr(
        "value", f"CASE {range_cases} END AS range"
    ).filter("range IS NOT NULL")
    histograms = _compute_histograms(
        values_in_range, "range", f"CASE range {sub_bin_cases} END"
    )
    return {
        (column, rank): _locate_rank(
            histograms[active_bins.index((column, search.bin))], search.position
        )
        for (column, rank), search in searches.items()
    }


def _compute_histograms(
    values: DataFrame, key: str, *bin_exprs: str
) -> dict[int, list[_Bin]]:
    bin_stats = (
        values.groupBy(key, *map(expr, bin_exprs))
        .agg(F.min("value"), F.max("value"), count("*"))
        .toArrow()
    )
    histograms = defaultdict(list)
    for histogram_id, *_, low, high, size in zip(
        *(column.to_pylist() for column in bin_stats.columns)
    ):
        histograms[histogram_id].append(_Bin(low, high, size))
    return {histogram_id: sorted(bins) for histogram_id, bins in histograms.items()}


def _locate_rank(bins: list[_Bin], rank: int) -> _RankSearch:
    for bin_ in bins:
        if rank < bin_.size:
            return _RankSearch(bin_, rank)
        rank -= bin_.size
    raise RuntimeError("The table changed while its quantiles were being computed.")
