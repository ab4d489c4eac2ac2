"""Incremental load: append accepted batches to a shop's history and republish its sales metrics."""

from pyspark.sql import DataFrame

from basketlens.operators.common.joins import salted_join
from basketlens.operators.quality.upsert import merge_customers
from basketlens.operators.quality.validation import parse_records
from basketlens.operators.sales.metrics import compute_sales_metrics
from basketlens.plans.deliveries import check_batches
from basketlens.runtime.workspace import checkpoint_with_aggregates
from basketlens.sources.layouts import TRANSACTIONS
from basketlens.sources.snapshots import SnapshotStore
from basketlens.sources.tables import ShopTables


def refresh_shop(
    history: ShopTables, customers: DataFrame, transactions: DataFrame, path: str
) -> DataFrame:
    """Apply every staged batch that is valid and not yet applied; return the metrics before and after all batches.

    All tables are published atomically as one snapshot in ``path``. It appends ``applied_batches``, their
    ``customer_records`` and their typed ``transactions``, which extend the history without copying it. It
    overwrites the merged ``customers``, ``sales_metrics``, and ``rejected_batches`` with their failing columns.
    Rejected batches are revalidated on the next run, so they can be corrected.
    """
    store = SnapshotStore(customers.sparkSession, path)
    previous = store.latest()

    def exclude_applied(records: DataFrame) -> DataFrame:
        if previous is None:
            return records
        return salted_join(
            records, previous.accumulated("applied_batches"), "batch_id", "left_anti"
        )

    checks, batch_count = checkpoint_with_aggregates(
        check_batches(exclude_applied(customers), exclude_applied(transactions)),
        "count(*)",
    )
    accepted = checks.filter("size(failing_columns) = 0").select("batch_id")
    append_tables = {
        "applied_batches": accepted,
        "customer_records": salted_join(
            customers, accepted, "batch_id", lookup_rows=batch_count
        ),
        "transactions": parse_records(
            salted_join(transactions, accepted, "batch_id", lookup_rows=batch_count),
            TRANSACTIONS,
        ),
    }

    def union_with_previous(name: str) -> DataFrame:
        return (
            append_tables[name]
            if previous is None
            else previous.accumulated(name).unionByName(append_tables[name])
        )

    # Upsert from all accepted records, including earlier runs, so the result is independent of batch arrival order.
    merged_customers = merge_customers(
        history.customers, union_with_previous("customer_records")
    )
    all_transactions = history.transactions.unionByName(
        union_with_previous("transactions").select(*history.transactions.columns)
    )
    metrics_before = compute_sales_metrics(
        history.transactions, history.customers, history.products
    )
    metrics_after = compute_sales_metrics(
        all_transactions, merged_customers, history.products
    )
    join_keys = ["metric", "group_label"]
    metrics = metrics_before.toDF(*join_keys, "amount_before").join(
        metrics_after.toDF(*join_keys, "amount_after"), join_keys, "full"
    )
    rejected = checks.filter("size(failing_columns) > 0")
    overwrite_tables = {
        "customers": merged_customers,
        "sales_metrics": metrics,
        "rejected_batches": rejected,
    }
    store.publish("deliveries", append_tables | overwrite_tables, extend=True)
    return store.current().table("sales_metrics")
