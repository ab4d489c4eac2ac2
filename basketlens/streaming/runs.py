"""Helpers for starting and awaiting streaming queries.

Each job stores its checkpoint alongside its results, in ``<output_dir>/_progress``. Restarting a job
with the same directory resumes from that checkpoint. No job uses a watermark, because late-arriving
rows must never be dropped.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The load ID used for a stream in a snapshot store; its version is the last micro-batch ID.
STREAM_LOAD = "stream"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTING_LOCK = threading.Lock()


def start_append_stream(
    stream: DataFrame, output_dir: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``name``."""
    return _configure_writer(
        stream.writeStream.format("parquet"), output_dir, name, interval
    ).start(f"{output_dir}/{name}")


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    name: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id)`` for each micro-batch. A batch replayed after a restart keeps its ID."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
    return _configure_writer(writer, output_dir, name, interval).start()


@contextmanager
def state_stores(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set shuffle partitions so that stateful queries started in the block use ``count`` state stores.

    Spark creates one store per shuffle partition when a query first starts, and commits all of them in every batch.
    """
    with _SETTING_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for queries started without a trigger interval to finish; if one fails, stop them all."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _configure_writer(
    writer: DataStreamWriter, output_dir: str, name: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", f"{output_dir}/_progress/{name}")
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
