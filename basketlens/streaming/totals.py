"""Streaming aggregations: revenue by month, sales by region and category, and RFM per customer.

Without a trigger ``interval``, such as ``"1 minute"``, a job processes all available data and then stops.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.dates import month_label, month_start
from basketlens.functions.numeric import sum_or_zero
from basketlens.operators.features.value import select_rfm
from basketlens.operators.sales.regions import compute_region_category_sales
from basketlens.plans.customer_value_table import CustomerValueTable
from basketlens.sources.snapshots import Snapshot, SnapshotStore
from basketlens.streaming.runs import STREAM_LOAD, start_foreach_batch, state_stores


class MonthlyTrend:
    """Aggregates revenue, orders and late arrivals by month. State holds one row per month and never expires."""

    _NAME = "monthly_trend"
    _STATE_STORES = 4

    def __init__(self, transactions: DataFrame, output_dir: str):
        self._transactions = transactions
        self._output_dir = output_dir
        self._store = SnapshotStore(
            transactions.sparkSession, f"{output_dir}/{self._NAME}"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        monthly_totals = (
            self._transactions.filter(isnotnull("transaction_date"))
            .withColumn("month", month_start("transaction_date"))
            .groupBy("month")
            .agg(
                sum_or_zero("total_value").alias("revenue"),
                count("*").alias("order_count"),
                count_if(month_start("load_date") > col("month")).alias("late_count"),
            )
            .select(
                month_label("month").alias("sales_month"),
                "revenue",
                "order_count",
                "late_count",
            )
        )
        with state_stores(monthly_totals.sparkSession, self._STATE_STORES):
            return start_foreach_batch(
                monthly_totals,
                self._publish,
                self._output_dir,
                self._NAME,
                interval,
                "complete",
            )

    def result(self) -> DataFrame:
        """Return the monthly totals from the latest snapshot."""
        return self._store.current().table(self._NAME)

    def _publish(self, monthly_totals: DataFrame, batch_id: int) -> None:
        self._store.publish(STREAM_LOAD, {self._NAME: monthly_totals}, batch_id)


class CategorySales:
    """Aggregates orders and revenue by region and category.

    Each micro-batch uses a batch join, which allows skewed product keys to be salted, and its totals are
    added to the stored totals.
    """

    _NAME = "category_sales"

    def __init__(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        output_dir: str,
    ):
        self._transactions = transactions
        self._customers = customers
        self._products = products
        self._output_dir = output_dir
        self._store = SnapshotStore(
            transactions.sparkSession, f"{output_dir}/{self._NAME}"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(
            self._transactions, self._add, self._output_dir, self._NAME, interval
        )

    def result(self) -> DataFrame:
        """Return the region and category totals from the latest snapshot."""
        return self._store.current().table(self._NAME)

    def _add(self, transactions: DataFrame, batch_id: int) -> None:
        def merge_totals(previous: Snapshot | None) -> dict[str, DataFrame]:
            partial_totals = compute_region_category_sales(
                transactions, self._customers, self._products
            )
            if previous is not None:
                partial_totals = partial_totals.unionByName(
                    previous.table(self._NAME).select(*partial_totals.columns)
                )
            totals = partial_totals.groupBy("region", "category").agg(
                F.sum("order_count").alias("order_count"),
                F.sum("revenue").alias("revenue"),
            )
            return {
                self._NAME: totals.withColumn(
                    "avg_order_value", try_divide("revenue", "order_count")
                )
            }

        self._store.apply_once(STREAM_LOAD, merge_totals, batch_id)


class CustomerRfm:
    """Maintains RFM per customer. State is kept in the stored table, so it is not limited by executor memory."""

    _NAME = "customer_value"

    def __init__(self, transactions: DataFrame, output_dir: str):
        self._transactions = transactions
        self._output_dir = output_dir
        self._table = CustomerValueTable(
            transactions.sparkSession, f"{output_dir}/{self._NAME}"
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return start_foreach_batch(
            self._transactions, self._merge, self._output_dir, self._NAME, interval
        )

    def result(self) -> DataFrame:
        """Return RFM as of the latest purchase in the stream."""
        return select_rfm(self._table.measures())

    def _merge(self, transactions: DataFrame, batch_id: int) -> None:
        self._table.merge(STREAM_LOAD, transactions, batch_id)
