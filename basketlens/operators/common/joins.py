"""Equi-joins that handle skewed join keys."""

import math
import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    get,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from basketlens.functions.vectors import array_literal

# With four hash buckets per shuffle partition, replicating the lookup rows of skewed buckets grows
# the lookup side by at most about 25%.
_BUCKETS_PER_PARTITION = 4

# A single task joins this many rows quickly enough that salting is not worth the overhead.
TASK_ROWS = 100_000

# Conservative size estimate for an ID or numeric field in a broadcast table.
_FIELD_BYTES = 32

# Grid join limits: replicated lookup rows per input row, in-memory bytes per lookup per tile,
# and the ratio of a tile's row count to the mean.
_MAX_GRID_REPLICATION_RATIO = 0.4
_TILE_BYTES = 128 * 2**20
_TILE_SKEW_FACTOR = 4


class JoinKeyStats:
    """Row counts per hash bucket for several join keys, computed in a single pass on first use."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._rows = rows
        self._keys = [_as_list(key) for key in keys]
        self._partitions = get_shuffle_partitions(rows.sparkSession)

    def bucket(self, keys: list[str]) -> Column:
        """Return the hash bucket of each row's join key."""
        return pmod(
            xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * self._partitions)
        ).cast("int")

    def tasks_per_bucket(self, keys: list[str]) -> list[int]:
        """Return the number of tasks each bucket needs to stay within the target row count per task."""
        bucket_counts = {
            bucket: count
            for key_index, bucket, count in self._counts
            if self._keys[key_index] == keys
        }
        target_rows_per_task = max(
            sum(bucket_counts.values()) / self._partitions, TASK_ROWS
        )
        buckets = range(_BUCKETS_PER_PARTITION * self._partitions)
        return [
            math.ceil(bucket_counts.get(bucket, 1) / target_rows_per_task)
            for bucket in buckets
        ]

    @cached_property
    def _counts(self) -> list:
        return (
            self._rows.select(posexplode(array(*map(self.bucket, self._keys))))
            .groupBy(1, 2)
            .count()
            .collect()
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | JoinKeyStats | None = None,
    lookup_rows: int | None = None,
    largest_key_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting the skewed keys of ``rows``. Supports inner, left and anti joins.

    ``lookup_rows`` is an upper bound on the row count of a lookup containing only IDs and numbers. If the
    estimated size fits the session's broadcast threshold, the lookup is broadcast without salting.
    Otherwise, Spark chooses the join strategy, and one counting pass finds the key buckets that exceed
    the target partition size. Their rows are salted across as many tasks as needed, and their lookup
    rows are replicated for each salt value.

    If ``rows`` is expensive to recompute, pass its source DataFrame or a ``JoinKeyStats`` as ``origin`` to
    use those counts instead. Skew detection is skipped if ``largest_key_rows``, an upper bound on the
    row count of any key, is small enough for a single task.
    """
    keys = _as_list(on)
    if lookup_rows is not None and lookup_rows * len(
        lookup.columns
    ) * _FIELD_BYTES <= _get_broadcast_threshold(rows):
        return rows.join(broadcast(lookup), keys, how)
    if largest_key_rows is not None and largest_key_rows <= TASK_ROWS:
        return rows.join(lookup, keys, how)

    key_stats = (
        origin
        if isinstance(origin, JoinKeyStats)
        else JoinKeyStats(rows if origin is None else origin, keys)
    )
    tasks_per_bucket = key_stats.tasks_per_bucket(keys)
    if max(tasks_per_bucket) == 1:
        return rows.join(lookup, keys, how)

    num_salts = get(array_literal(tasks_per_bucket, "int"), key_stats.bucket(keys))
    salt_col = f"_salt_{uuid.uuid4().hex}"
    # Salt by input partition ID, which also spreads duplicate rows and is stable across task retries.
    salted_df = rows.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
    replicated_df = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def join_two_lookups(
    rows: DataFrame,
    first: DataFrame,
    first_key: str,
    second: DataFrame,
    second_key: str,
) -> DataFrame:
    """Inner-join ``rows`` to two lookups on one key each, shuffling ``rows`` only once if possible.

    Sequential joins shuffle the rows twice, the second time including the first lookup's columns. Here the
    two keys hash to a tile in a square grid, and each lookup row is replicated along its grid row or column
    (Afrati and Ullman, "Optimizing joins in a map-reduce environment", 2010). Falls back to ``salted_join``
    if a lookup is small enough to broadcast or too large to replicate, key types differ, or tiles are skewed.
    """
    grid_size = _choose_grid_size(rows, first, second)
    tile_col = f"_tile_{uuid.uuid4().hex}"
    grid_x, grid_y = (
        pmod(xxhash64(key), lit(grid_size)).cast("int")
        for key in (first_key, second_key)
    )
    tiled_df = rows.filter(isnotnull(first_key) & isnotnull(second_key)).withColumn(
        tile_col, grid_y * grid_size + grid_x
    )
    lookups = ((first, first_key), (second, second_key))
    # Equal keys of different types hash differently.
    key_types_match = all(
        rows.schema[key].dataType == lookup.schema[key].dataType
        for lookup, key in lookups
    )
    if (
        grid_size == 1
        or not key_types_match
        or _is_skewed(tiled_df, tile_col, grid_size**2)
    ):
        return salted_join(
            salted_join(rows, first, first_key), second, second_key, origin=rows
        )

    tile_ids_per_lookup = (
        sequence(grid_x, lit(grid_size**2 - 1), lit(grid_size)),
        sequence(grid_y * grid_size, grid_y * grid_size + grid_size - 1),
    )
    joined_df = tiled_df.repartitionById(grid_size**2, tile_col)
    for (lookup, key), tile_ids in zip(lookups, tile_ids_per_lookup):
        replicated_df = lookup.withColumn(tile_col, explode(tile_ids)).repartitionById(
            grid_size**2, tile_col
        )
        joined_df = joined_df.join(replicated_df.hint("shuffle_hash"), [tile_col, key])
    return joined_df.drop(tile_col)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _choose_grid_size(rows: DataFrame, *lookups: DataFrame) -> int:
    """Return a grid side length within the replication budget, or 1 if a grid join is not worthwhile."""
    row_counts, byte_sizes = zip(*map(_estimate_table_size, lookups))
    if min(byte_sizes) <= max(_get_broadcast_threshold(rows), 0):
        return 1
    max_side = int(_MAX_GRID_REPLICATION_RATIO * rows.count() / sum(row_counts))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    min_side = math.ceil(max(max(byte_sizes) / _TILE_BYTES, math.sqrt(parallelism)))
    return (
        min(
            max_side,
            max(min_side, math.isqrt(get_shuffle_partitions(rows.sparkSession))),
        )
        if max_side >= min_side
        else 1
    )


def _estimate_table_size(table: DataFrame) -> tuple[int, int]:
    string_bytes = [
        zeroifnull(octet_length(table[i]))
        for i, (_, dtype) in enumerate(table.dtypes)
        if dtype == "string"
    ]
    row_bytes = sum(string_bytes, lit(_FIELD_BYTES // 2 * len(table.columns)))
    return tuple(table.agg(F.count("*"), zeroifnull(F.sum(row_bytes))).first())


def _is_skewed(tiled_df: DataFrame, tile_col: str, num_tiles: int) -> bool:
    row_counts = [count for _, count in tiled_df.groupBy(tile_col).count().collect()]
    return max(row_counts, default=0) > max(
        _TILE_SKEW_FACTOR * sum(row_counts) / num_tiles, TASK_ROWS
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
