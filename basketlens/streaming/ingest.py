"""Streaming validation and outlier detection for raw transactions.

Without a trigger ``interval``, such as ``"1 minute"``, a job processes all available data and then stops.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.quality.outliers import IqrBounds, find_outlier_values
from basketlens.operators.quality.validation import split_valid, parse_records
from basketlens.sources.layouts import TRANSACTIONS
from basketlens.streaming.runs import start_append_stream


class _AppendingJob:
    """Base class for jobs that append each stream to its own table in the output directory."""

    def __init__(self, output_dir: str, **streams: DataFrame):
        self._output_dir = output_dir
        self._streams = streams

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start or resume the job."""
        return [
            start_append_stream(stream, self._output_dir, name, interval)
            for name, stream in self._streams.items()
        ]

    def _stored(self, name: str) -> DataFrame:
        stream = self._streams[name]
        return stream.sparkSession.read.schema(stream.schema).parquet(
            f"{self._output_dir}/{name}"
        )


class TransactionIngest(_AppendingJob):
    """Writes each record exactly once: to the typed table if valid, otherwise unchanged to the quarantine table."""

    def __init__(self, records: DataFrame, output_dir: str):
        valid_df, invalid_df = split_valid(records, TRANSACTIONS)
        super().__init__(output_dir, transactions=valid_df, quarantine=invalid_df)

    def transactions(self) -> DataFrame:
        """Return the valid, typed records ingested so far."""
        return self._stored("transactions")

    def quarantine(self) -> DataFrame:
        """Return the records quarantined so far, with the columns that failed validation."""
        return self._stored("quarantine")


class OutlierAlerts(_AppendingJob):
    """Emits one alert per value outside the given IQR bounds, which stay fixed as new rows arrive."""

    def __init__(
        self, records: DataFrame, bounds: Sequence[IqrBounds], output_dir: str
    ):
        super().__init__(
            output_dir,
            alerts=find_outlier_values(
                parse_records(records, TRANSACTIONS), bounds, "record_id"
            ),
        )

    def alerts(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._stored("alerts")
