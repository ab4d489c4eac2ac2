"""Entry points that run each streaming job until all available files are processed.

Rerunning a job with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.quality.outliers import compute_iqr_bounds
from basketlens.runtime.workspace import new_scratch_path
from basketlens.sources import tables
from basketlens.streaming.ingest import OutlierAlerts, TransactionIngest
from basketlens.streaming.runs import await_queries
from basketlens.streaming.segments import SegmentRefresh
from basketlens.streaming.totals import CategorySales, CustomerRfm, MonthlyTrend


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming raw transactions, quarantine invalid records, and return the typed table."""
    records = tables.stream_table(spark, data_dir, "staged_transactions")
    job = TransactionIngest(records, output_dir or new_scratch_path(spark, "ingest"))
    await_queries(*job.start())
    return job.transactions()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag incoming values and quantities outside the IQR bounds of historical transactions."""
    records = tables.stream_table(spark, data_dir, "staged_transactions")
    iqr_bounds = compute_iqr_bounds(tables.transactions(spark, data_dir))
    job = OutlierAlerts(
        records, iqr_bounds, output_dir or new_scratch_path(spark, "alerts")
    )
    await_queries(*job.start())
    return job.alerts()


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly revenue, applying late-arriving rows to earlier months."""
    job = MonthlyTrend(
        _transactions(spark, data_dir), output_dir or new_scratch_path(spark, "trend")
    )
    await_queries(job.start())
    return job.result()


def stream_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update revenue and average order value per region and category."""
    customers = tables.customers(spark, data_dir)
    products = tables.products(spark, data_dir)
    job = CategorySales(
        _transactions(spark, data_dir),
        customers,
        products,
        output_dir or new_scratch_path(spark, "sales"),
    )
    await_queries(job.start())
    return job.result()


def stream_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's recency, frequency and monetary value."""
    job = CustomerRfm(
        _transactions(spark, data_dir), output_dir or new_scratch_path(spark, "rfm")
    )
    await_queries(job.start())
    return job.result()


def stream_segment_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the three preference clusters and return each customer's cluster before and after the last micro-batch."""
    products = tables.products(spark, data_dir)
    job = SegmentRefresh(
        _transactions(spark, data_dir),
        products,
        output_dir or new_scratch_path(spark, "refresh"),
    )
    await_queries(job.start())
    return job.segments()


def _transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "shop_transactions")
