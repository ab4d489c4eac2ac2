"""Helpers for moving small data, such as model parameters and summaries, between the driver and Spark."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, so that Spark knows its size and launches no task for it."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows in ascending order. Raise ``ValueError`` rather than truncate if there are over ``limit``."""
    rows = df.orderBy(*df.columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}, which is more than this operation supports."
        )
    return rows


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, a vector of length ``size``, over all Arrow batches of the DataFrame.

    Each task sums its own batches and a shuffle merges the partial sums, so the driver receives only
    ``size`` values regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (batch_fn(batch) for batch in batches if batch.num_rows), np.zeros(size)
        )
        yield pa.record_batch({"slot": np.arange(size), "total": totals})

    summed = (
        df.mapInArrow(sum_partition, "slot BIGINT, total DOUBLE")
        .groupBy("slot")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(size)
    totals[summed["slot"].to_numpy()] = summed["total"].to_numpy()
    return totals
