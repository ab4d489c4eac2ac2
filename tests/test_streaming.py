"""Test streaming jobs with incremental input, restarts and replayed micro-batches."""

import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from basketlens.queries import streams, streams_sql
from basketlens.sources import tables
from basketlens.sources.snapshots import SnapshotStore
from basketlens.streaming import segments as refresh
from basketlens.streaming.runs import await_queries
from basketlens.streaming.totals import MonthlyTrend
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import append_file_atomically, generate_dirty_shop, make_transaction

JOBS = {
    streams.stream_ingest_transactions: (
        "staged_transactions",
        streams_sql.INGESTED_TRANSACTIONS,
    ),
    streams.stream_outlier_alerts: ("staged_transactions", streams_sql.OUTLIER_ALERTS),
    streams.stream_monthly_trend: ("shop_transactions", streams_sql.MONTHLY_ORDERS),
    streams.stream_category_sales: (
        "shop_transactions",
        streams_sql.REGION_CATEGORY_SALES,
    ),
    streams.stream_rfm: ("shop_transactions", streams_sql.CURRENT_RFM),
}


def delete_last_checkpoint_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("_progress/*/commits"):
        latest_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def test_restart_does_not_drop_or_duplicate_rows(spark, side_by_side, tmp_path):
    def check(job) -> None:
        (source_table, sql), dataset = JOBS[job], generate_dirty_shop()
        input_dir = tmp_path / job.__name__ / "data"
        output_dir = tmp_path / job.__name__ / "output"
        stream_rows = dataset.pop(source_table)
        random.Random(0).shuffle(stream_rows)
        for name, rows in dataset.items():
            append_file_atomically(input_dir, name, rows)

        for batch_index in range(3):
            append_file_atomically(input_dir, source_table, stream_rows[batch_index::3])
            assert_matches_sql(
                job(spark, str(input_dir), str(output_dir)), sql, str(input_dir)
            )
            if batch_index == 1:
                delete_last_checkpoint_commits(output_dir)

    side_by_side(check, JOBS)
    ingest_output_dir = tmp_path / "stream_ingest_transactions" / "output"
    output_tables = ("transactions", "quarantine")
    valid_df, quarantined_df = (
        spark.read.parquet(f"{ingest_output_dir}/{name}").select("record_id")
        for name in output_tables
    )
    assert_same_rows(
        valid_df.union(quarantined_df),
        [row[:1] for row in generate_dirty_shop()["staged_transactions"]],
    )


def test_running_query_updates_past_month_with_late_data(spark, tmp_path):
    on_time_rows = [
        make_transaction("T1", "C", "P", "2020-01-31", 1, 5.0),
        make_transaction("T2", "C", "P", "2026-01-01", 1, 1.0),
    ]
    append_file_atomically(tmp_path, "shop_transactions", on_time_rows)
    job = MonthlyTrend(
        tables.stream_table(spark, str(tmp_path), "shop_transactions"),
        str(tmp_path / "output"),
    )
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_file_atomically(
            tmp_path,
            "shop_transactions",
            [
                make_transaction(
                    "T3", "C", "P", "2020-01-05", 1, 2.0, loaded=date(2026, 1, 2)
                )
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("2020-01", 7.0, 2, 1), ("2026-01", 1.0, 1, 0)])
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_clusters_update_without_refitting_and_keep_stable_ids(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    append_file_atomically(
        Path(input_dir),
        "shop_products",
        [
            (category, None, category, None)
            for category in ("books", "garden", "toys", "audio")
        ],
    )

    def process_batch(*purchases: tuple[str, str, int]) -> dict[str, tuple]:
        transactions = [
            make_transaction(None, customer_id, product_id, "2025-01-01", quantity, 0.0)
            for customer_id, product_id, quantity in purchases
        ]
        append_file_atomically(Path(input_dir), "shop_transactions", transactions)
        rows = streams.stream_segment_refresh(spark, input_dir, output_dir).collect()
        return {
            row.customer_id: (row.previous_cluster_no, row.cluster_no) for row in rows
        }

    assert process_batch(
        ("b0", "books", 1), (None, "toys", 1), ("lost", "unlisted", 1)
    ) == {"b0": (None, None)}
    seed_purchases = [
        (f"{category[0]}{i}", category, 20 + i)
        for category in ("books", "garden", "toys")
        for i in range(8)
    ]
    assert process_batch(*seed_purchases) == {
        customer_id: (None, "bgt".index(customer_id[0]))
        for customer_id, _, _ in seed_purchases
    }

    monkeypatch.setattr(
        refresh, "fit_each", lambda *_: pytest.fail("refitted from scratch")
    )
    delete_last_checkpoint_commits(Path(output_dir))
    audio_purchases = [
        (customer_id, "audio", 1) for customer_id, _, _ in seed_purchases
    ]
    transitions = process_batch(
        ("b1", "books", -21),
        ("b1", "garden", 25),
        ("a0", "toys", 30),
        ("a0", "audio", 1),
        *audio_purchases,
    )
    assert {
        customer_id: transition
        for customer_id, transition in transitions.items()
        if transition[0] != transition[1]
    } == {"b1": (0, 1), "a0": (None, 2)}

    stream_df = tables.stream_table(spark, input_dir, "shop_transactions")
    job = refresh.SegmentRefresh(
        stream_df, tables.products(spark, input_dir), output_dir
    )
    await_queries(job.start())
    ids, feature_names, unscaled = brute_force.preference_features(input_dir)
    centroids = brute_force.cluster_means(
        unscaled, [transitions[customer_id][1] for customer_id in ids]
    )
    expected = [
        (k, feature_names[f], centroids[k, f], unscaled[:, f].mean())
        for k, f in np.ndindex(centroids.shape)
    ]
    assert_same_rows(job.centres().drop("deviation"), expected)

    def get_latest_snapshot_customers() -> set[str]:
        totals_df = (
            SnapshotStore(spark, f"{output_dir}/segment_refresh")
            .current()
            .table("totals")
        )
        return {row.customer_id for row in totals_df.collect()}

    stable_assignments = {
        customer_id: (cluster, cluster)
        for customer_id, (_, cluster) in transitions.items()
    }
    assert process_batch(("t3", "toys", 1)) == stable_assignments
    assert get_latest_snapshot_customers() == {"t3"}
    monkeypatch.setattr(refresh, "MAX_PARTS", 2)
    assert process_batch(("g9", "garden", 22), ("g9", "audio", 1)) == {
        **stable_assignments,
        "g9": (None, 1),
    }
    assert get_latest_snapshot_customers() > set(stable_assignments)
