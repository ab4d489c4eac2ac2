"""Segment profiles for business reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from basketlens.operators.clustering.scores import MAX_CLUSTERS
from basketlens.operators.common.small import collect_bounded, create_local_dataframe
from basketlens.operators.features.preferences import get_name_at_index
from basketlens.operators.features.projection import fit_projection

# Display names of the three customer types.
OCCASIONAL = "Occasional Shoppers"
HIGH_SPENDERS = "High-Spenders"
FREQUENT = "Frequent Buyers"

# The bin width of the density map, in feature standard deviations.
DENSITY_BIN_SIZE = 0.25


def name_segments(members: DataFrame) -> DataFrame:
    """Return the size, mean RFM and name of each ``segment``, given customers with unscaled RFM values.

    The segment with the lowest mean frequency is ``OCCASIONAL``. Of the others, the one with the highest average
    order value is ``HIGH_SPENDERS``, and the rest are ``FREQUENT``. Ties go to the lower segment number.
    """
    profiles = members.groupBy("segment").agg(
        count("*").alias("customer_count"),
        avg("recency").alias("mean_recency"),
        avg("frequency").alias("mean_frequency"),
        avg("monetary").alias("mean_monetary"),
        coalesce(try_divide(F.sum("monetary"), F.sum("frequency")), lit(0.0)).alias(
            "avg_order_value"
        ),
    )
    rows = collect_bounded(profiles, MAX_CLUSTERS, "segments")
    occasional = min(rows, key=lambda row: row.mean_frequency, default=None)
    spenders = max(
        (row for row in rows if row is not occasional),
        key=lambda row: row.avg_order_value,
        default=None,
    )
    names = {occasional: OCCASIONAL, spenders: HIGH_SPENDERS}
    return create_local_dataframe(
        members.sparkSession,
        [(row.segment, names.get(row, FREQUENT), *row[1:]) for row in rows],
        f"segment INT, segment_name STRING, {profiles.drop('segment').schema.toDDL()}",
    )


def category_mix(members: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return units, within-segment share and lift over the overall share for each ``segment`` and category."""
    units = col("units")
    segment_units = F.sum(units).over(Window.partitionBy("segment"))
    total_units = (
        members.select(explode("units").alias("units")).agg(F.sum("units")).scalar()
    )
    return (
        members.select("segment", posexplode("units").alias("position", "units"))
        .groupBy("segment", "position")
        .agg(F.sum(units).alias("units"))
        .withColumn("unit_share", when(segment_units > 0, units / segment_units))
        .withColumn(
            "usual_share",
            try_divide(F.sum(units).over(Window.partitionBy("position")), total_units),
        )
        .select(
            "segment",
            get_name_at_index(categories).alias("category"),
            "units",
            "unit_share",
            when(col("usual_share") > 0, col("unit_share") / col("usual_share")).alias(
                "lift"
            ),
        )
    )


def value_profiles(members: DataFrame) -> DataFrame:
    """Return the customer count, revenue and mean value features of each ``segment``."""
    means = [
        avg(name).alias(f"mean_{name}")
        for name in ("recency", "frequency", "avg_value", "clv")
    ]
    return members.groupBy("segment").agg(
        count("*").alias("customer_count"),
        F.sum("total_value").alias("revenue"),
        *means,
    )


def density_map(
    members: DataFrame, dimensions: int, bin_size: float = DENSITY_BIN_SIZE
) -> DataFrame:
    """Count customers per ``segment`` and 2D bin of the first two principal components, for a compact scatter plot.

    ``x`` and ``y`` are the lower edges of a bin. Empty bins are omitted.
    """
    pca = fit_projection(members, dimensions, explained=1.0).leading(2)
    x, y = (floor(get("vector", axis) / bin_size) * bin_size for axis in range(2))
    return (
        pca.apply(members)
        .groupBy("segment", x.alias("x"), y.alias("y"))
        .agg(count("*").alias("customer_count"))
    )
