"""A persisted per-customer value table, updated incrementally without reprocessing history.

Each load appends purchase summaries for its own customers only. These parts are merged on read,
and a load compacts them once there are ``MAX_PARTS`` of them.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketlens.operators.features.value import (
    merge_summaries,
    compute_metrics_from_stored_summaries,
    summarize_purchases,
)
from basketlens.sources.snapshots import Snapshot, SnapshotStore

log = logging.getLogger(__name__)

MAX_PARTS = 16

_SUMMARIES = "purchase_summaries"

# The latest load date may still receive rows, so its summaries are stored separately and can be overwritten.
_OPEN_DAY = "open_day"


class CustomerValueTable:
    """Per-customer purchase summaries, from which all value metrics are derived on read.

    Recency is not stored, so it stays relative to the latest purchase overall, even for inactive customers.
    Load a table with either ``merge`` or ``catch_up``, not both.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = SnapshotStore(spark, path)

    def merge(self, load_id: str, transactions: DataFrame, version: int = 0) -> bool:
        """Idempotently apply a named load, or the next ``version`` of a recurring one; return whether it was new."""
        previous = self._store.latest()
        if previous is not None and previous.notes:
            raise ValueError(
                "This table follows a transaction table by load_date, and takes no other loads."
            )
        if previous is not None and previous.holds(load_id, version):
            return False
        self._append(
            previous, load_id, {_SUMMARIES: summarize_purchases(transactions)}, version
        )
        return True

    def catch_up(self, transactions: DataFrame, monthly_loads: int) -> None:
        """Ingest new load dates: one load for each of the last ``monthly_loads`` months, and one for all earlier dates.

        Row counts are stored per date, so only the ``load_date`` column is scanned for older rows.
        If a closed date (any before the last one loaded) has changed, the table is fully rebuilt.
        """
        source_counts = {
            day.isoformat(): count
            for day, count in transactions.groupBy("load_date").count().collect()
        }
        previous = self._store.latest()
        closed_days, open_day = (
            previous.notes.get(name, {}) if previous else {}
            for name in ("closed", "open")
        )
        if previous is not None and (
            not previous.notes
            or any(source_counts.get(day) != n for day, n in closed_days.items())
        ):
            log.warning(
                "Days that were merged earlier have changed, so all transactions are read again."
            )
            previous, closed_days = None, {}
        pending = {
            day: count
            for day, count in sorted(source_counts.items())
            if day not in closed_days
        }
        if previous is not None and pending == open_day:
            return

        latest_day = (
            dict([pending.popitem()])
            if pending and max(pending) == max(source_counts)
            else {}
        )
        months = sorted({day[:7] for day in [*pending, *latest_day]}, reverse=True)[
            :monthly_loads
        ]
        for cutoff in [*reversed(months), None]:
            days = {
                day: count
                for day, count in pending.items()
                if day not in closed_days and (not cutoff or day < cutoff)
            }
            if cutoff and not days:
                continue
            closed_days, open_day = {**closed_days, **days}, (
                {} if cutoff else latest_day
            )
            tables = {_SUMMARIES: _summarize_load_dates(transactions, days)}
            if open_day:
                tables[_OPEN_DAY] = _summarize_load_dates(transactions, open_day)
            self._append(
                previous,
                "arrivals",
                tables,
                notes={"closed": closed_days, "open": open_day},
            )
            previous = self._store.current()

    def measures(self) -> DataFrame:
        """Return the same metrics as ``compute_value_metrics``, over all applied loads."""
        snapshot = self._store.current()
        summaries = snapshot.accumulated(_SUMMARIES)
        if _OPEN_DAY in snapshot.schemas:
            summaries = summaries.unionByName(snapshot.table(_OPEN_DAY))
        return compute_metrics_from_stored_summaries(summaries)

    def _append(
        self,
        previous: Snapshot | None,
        load_id: str,
        tables: dict,
        version: int = 0,
        notes: Mapping | None = None,
    ) -> None:
        extend = previous is not None and len(previous.extends) + 1 < MAX_PARTS
        if previous is not None and not extend:
            tables[_SUMMARIES] = merge_summaries(
                previous.accumulated(_SUMMARIES).unionByName(tables[_SUMMARIES])
            )
        self._store.publish(load_id, tables, version, extend=extend, notes=notes)


def _summarize_load_dates(transactions: DataFrame, days: Collection[str]) -> DataFrame:
    date_literals = ", ".join(f"DATE '{day}'" for day in days) or "NULL"
    min_date, max_date = (
        date.fromisoformat(bound(days, default="1970-01-01")) for bound in (min, max)
    )
    in_range = transactions.filter(col("load_date").between(min_date, max_date))
    return summarize_purchases(in_range.filter(f"load_date IN ({date_literals})"))
