"""Ranking over a whole DataFrame or a few very large groups, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from basketlens.functions.vectors import array_literal
from basketlens.operators.common.joins import salted_join, get_shuffle_partitions
from basketlens.runtime.workspace import checkpoint_with_aggregates

# Up to this total row count, one window per group is cheaper than range partitioning.
WINDOW_ROWS = 200_000

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_PARTITION_ROW_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based global row number sorted by ``order``, which must have no ties.

    Rows are numbered within sorted range partitions, and only the partition sizes are collected.
    """
    index_cols = {
        "_range": spark_partition_id(),
        name: monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK),
    }
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed, max_partition_id = checkpoint_with_aggregates(
        sorted_df.withColumns(index_cols), "coalesce(max(_range), 0)"
    )
    sizes = (
        dict(indexed.groupBy("_range").count().collect())
        if max_partition_id > 0
        else {}
    )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max_partition_id)),
        initial=1,
    )
    return indexed.withColumn(
        name, get(array_literal(offsets, "bigint"), "_range") + col(name)
    ).drop("_range")


def with_rank(
    df: DataFrame, name: str, score: Column, within: str, key: str
) -> DataFrame:
    """Add each row's SQL ``RANK`` by descending ``score`` within its group. Score and group must be non-null.

    ``key`` must be unique within a group. It lets a large set of tied rows span several range partitions.
    """
    scored, row_count = checkpoint_with_aggregates(
        df.withColumn("_score", score), "count(*)"
    )
    if row_count <= WINDOW_ROWS:
        rank = F.rank().over(Window.partitionBy(within).orderBy(desc("_score")))
        return scored.select(*df.columns, rank.cast("bigint").alias(name))

    numbered = with_row_number(scored, "_place", [within, desc("_score"), key])
    tie_starts = numbered.groupBy(within, "_score").agg(
        F.min("_place").alias("_tie_start")
    )
    group_starts = numbered.groupBy(within).agg(F.min("_place").alias("_group_start"))
    joined = salted_join(
        salted_join(numbered, tie_starts, [within, "_score"]),
        group_starts,
        within,
        origin=numbered,
    )
    return joined.select(
        *df.columns, (col("_tie_start") - col("_group_start") + 1).alias(name)
    )


def top_n_per_group(
    df: DataFrame, name: str, group_col: str, order: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows per group by the unique column ``order``, with a one-based rank as ``name``.

    Spark only pushes a window group limit below the shuffle for small limits. For larger ones, each group is
    first split into one hash bucket per partition and limited per bucket, so no task receives a whole large group.
    """

    def limit_per_group(rows: DataFrame, *bucket_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(group_col, *bucket_cols).orderBy(order)
        )
        return rows.withColumn(name, row_number).filter(col(name) <= count)

    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, pmod(xxhash64(order), lit(get_shuffle_partitions(spark)))
        )
    return limit_per_group(df)
