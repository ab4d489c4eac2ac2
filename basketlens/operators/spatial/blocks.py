"""Block nested loop joins that aggregate over all pairs of points, for metrics that an index cannot prune well.

Each task keeps one build partition in memory and reads one stream partition, one serialized block at a time.
Blocks contain only the columns being compared. Build and stream partitions form a grid, so the replication
factor grows only with the square root of the task count. A symmetric metric needs only half of the grid.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from basketlens.runtime.workspace import checkpoint

BLOCK_POINTS = 10_000

# Smaller partitions are not worth the task overhead.
_MIN_POINTS_PER_PARTITION = 1_000

# An all-pairs comparison uses one task per POINTS_PER_TASK points, or more if a task would exceed the pair limit.
POINTS_PER_TASK = 4_000
_MAX_PAIRS_PER_TASK = 20_000_000_000

# Approximate cost of replicating a build point relative to a stream point, as build points emit partial results.
_BUILD_TO_STREAM_RATIO = 4

# (build partition, stream blocks) -> results
SummarizeFn = Callable[[pa.Table, Iterator[pa.Table]], pa.Table]

# (partition, other partition or None for a self-comparison) -> results
CompareFn = Callable[[pa.Table, pa.Table | None], Iterator[pa.RecordBatch]]


def choose_build_partition_count(
    points: DataFrame, size: int, max_build_rows: int
) -> int:
    """Choose enough partitions to fit ``size`` points at ``max_build_rows`` each and keep all cores busy."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(size / max_build_rows),
        min(cores, size // _MIN_POINTS_PER_PARTITION),
    )


def plan_pair_grid(
    points: DataFrame, size: int, max_build_rows: int
) -> tuple[int, int]:
    """Choose build and stream partition counts for all pairs of ``size`` points, bounding task compute and memory."""
    task_count = math.ceil(max(size / POINTS_PER_TASK, size**2 / _MAX_PAIRS_PER_TASK))
    min_build_partitions = choose_build_partition_count(points, size, max_build_rows)
    stream_partitions = max(
        1,
        min(
            math.isqrt(task_count // _BUILD_TO_STREAM_RATIO),
            task_count // min_build_partitions,
        ),
    )
    return (
        max(min_build_partitions, math.ceil(task_count / stream_partitions)),
        stream_partitions,
    )


def choose_self_join_partition_count(
    points: DataFrame, size: int, max_build_rows: int
) -> int:
    """Choose a partition count whose pairs give as many tasks as ``plan_pair_grid``, each with half the compute."""
    return max(
        math.isqrt(2 * math.prod(plan_pair_grid(points, size, max_build_rows))),
        math.ceil(size / max_build_rows),
    )


def compare_partition_pairs(
    points: DataFrame,
    shares: int,
    compare_fn: CompareFn,
    schema: str,
    order: Sequence[str],
) -> DataFrame:
    """Split the points into ``shares`` partitions and run ``compare_fn`` on each unordered pair, including self-pairs.

    Each pair is one task. Rows are range-partitioned by the ``order`` columns, which are dropped before serialization.
    """

    def compare_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks_by_side = defaultdict(list)
        for batch in batches:
            for side, block in zip(batch["side"].to_pylist(), batch["block"]):
                blocks_by_side[side].append(_deserialize_block(block))
        if 0 in blocks_by_side:
            yield from compare_fn(pa.concat_tables(blocks_by_side[0]), None)
        elif len(blocks_by_side) == 2:
            yield from compare_fn(
                pa.concat_tables(blocks_by_side[-1]),
                pa.concat_tables(blocks_by_side[1]),
            )

    low = "least(lane, other)"
    high = "greatest(lane, other)"
    return (
        _pack_stream_partitions(points, shares, order)
        .selectExpr("*", f"explode(sequence(0, {shares - 1})) AS other")
        .selectExpr(
            "block",
            "int(sign(lane - other)) AS side",
            f"int({high} * ({high} + 1) div 2) + {low} AS task",
        )
        .repartitionById(shares * (shares + 1) // 2, "task")
        .mapInArrow(compare_partitions, schema)
    )


def block_nested_loop_join(
    build_df: DataFrame,
    stream_df: DataFrame,
    build_partitions: int,
    summarize_fn: SummarizeFn,
    schema: str,
    lanes: int = 1,
    order: Sequence[str] = (),
) -> DataFrame:
    """Run ``summarize_fn`` on each partition of ``build_df`` against each of the ``lanes`` partitions of ``stream_df``.

    Stream rows are range-partitioned and sorted by the ``order`` columns, which are dropped before serialization.
    Build rows are hash-partitioned by value, so the assignment is deterministic across task retries.
    """
    return _summarize_partitions(
        build_df,
        _pack_stream_partitions(stream_df, lanes, order),
        build_partitions,
        summarize_fn,
        schema,
        range(lanes),
    )


def block_nested_loop_join_in_passes(
    build_df: DataFrame,
    stream_df: DataFrame,
    build_partitions: int,
    summarize_fn: SummarizeFn,
    schema: str,
    lanes: int,
    order: Sequence[str],
) -> DataFrame:
    """Run ``block_nested_loop_join`` in one checkpointed pass per stream partition to limit replicated data on disk.

    Every pass rereads ``build_df``, so it should be checkpointed first.
    """
    blocks = checkpoint(
        _pack_stream_partitions(stream_df, lanes, order), free_shuffles=True
    )
    pass_results = (
        _summarize_partitions(
            build_df,
            blocks,
            build_partitions,
            summarize_fn,
            schema,
            range(partition_id, partition_id + 1),
        )
        for partition_id in range(lanes)
    )
    return reduce(
        DataFrame.union,
        [checkpoint(result, free_shuffles=True) for result in pass_results],
    )


def _pack_stream_partitions(
    points: DataFrame, lanes: int, order: Sequence[str]
) -> DataFrame:
    """Serialize the points into ``(block, lane)`` rows, where ``lane`` is the stream partition id."""
    block_size = BLOCK_POINTS
    splits_per_partition = math.ceil(
        points.sparkSession.sparkContext.defaultParallelism / lanes
    )
    if order or lanes > 1:
        sort_keys = order or points.columns
        points = (
            points.repartitionByRange(lanes * splits_per_partition, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop(*order)
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield pa.record_batch(
                    {"block": [_serialize_block(batch.slice(start, block_size))]}
                )

    partition_id = expr(
        f"int(spark_partition_id() div {splits_per_partition}) % {lanes}"
    )
    return points.mapInArrow(serialize_batches, "block BINARY").withColumn(
        "lane", partition_id
    )


def _summarize_partitions(
    build_df: DataFrame,
    blocks: DataFrame,
    build_partitions: int,
    summarize_fn: SummarizeFn,
    schema: str,
    lanes: range,
) -> DataFrame:
    """Run ``summarize_fn`` on each build partition against each stream partition in ``lanes``."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        build_table, stream_blocks = _read_build_side(iter(batches))
        if build_table is not None:
            yield from summarize_fn(build_table, stream_blocks).to_batches()

    task_count = build_partitions * len(lanes)
    first_task_id = pmod(F.hash(*build_df.columns), lit(build_partitions)) * len(lanes)
    replicated_build = build_df.withColumn(
        "task", explode(sequence(first_task_id, first_task_id + len(lanes) - 1))
    )
    replicated_blocks = blocks.filter(
        col("lane").between(lanes[0], lanes[-1])
    ).selectExpr(
        "block",
        f"explode(sequence(lane - {lanes[0]}, {task_count - 1}, {len(lanes)})) AS task",
    )
    return (
        replicated_build.unionByName(replicated_blocks, allowMissingColumns=True)
        .repartitionById(task_count, "task")
        .sortWithinPartitions(col("block").isNotNull())
        .mapInArrow(summarize_partition, schema)
    )


def _read_build_side(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Table | None, Iterator[pa.Table]]:
    """Return the leading build rows (None if there are none) and a lazy iterator over the stream blocks that follow."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["block"].null_count < len(batch):
            break
    build_batches = [
        batch.drop_columns(["task", "block"]).slice(0, batch["block"].null_count)
        for batch in buffered
    ]
    blocks = (
        _deserialize_block(block)
        for batch in chain(buffered[-1:], batches)
        for block in batch["block"]
        if block.is_valid
    )
    return (
        pa.Table.from_batches(build_batches) if any(map(len, build_batches)) else None
    ), blocks


def _serialize_block(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_py()).read_all()
