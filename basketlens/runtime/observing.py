"""Collect observed metrics while a DataFrame is being written."""

import logging
import queue
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

# Timeout for observed metrics. They arrive through Spark's event queue, which drops events when overloaded.
PATIENCE_SECONDS = 30


def store_and_observe(
    df: DataFrame, store_fn: Callable[[DataFrame], DataFrame], aggregates: Sequence[str]
) -> tuple:
    """Return the result of ``store_fn(df)``, followed by the values of the SQL aggregates over its rows.

    The write tasks collect the metrics, and Spark counts each task once even if it is retried.
    Task order is nondeterministic, so this suits counts and min/max better than floating-point sums.
    """
    metric_exprs = [
        expr(f"{aggregate} AS figure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    observation = Observation()
    result_queue = queue.SimpleQueue()
    stored_df = store_fn(df.observe(observation, *metric_exprs))
    threading.Thread(
        target=lambda: result_queue.put(observation.get), daemon=True
    ).start()
    try:
        return stored_df, *result_queue.get(timeout=PATIENCE_SECONDS).values()
    except queue.Empty:
        log.warning(
            "Spark did not report %s, so the stored table is read once more.",
            ", ".join(aggregates),
        )
        return stored_df, *stored_df.agg(*metric_exprs).first()
