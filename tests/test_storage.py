"""Test CSV directories, output tables, snapshots and the shared directory. The edge-case strings are synthetic."""

import csv
import io
import random
import threading
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error

from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.value import compute_value_metrics
from basketlens.plans import customer_value_table
from basketlens.plans.customer_value_table import CustomerValueTable
from basketlens.runtime import observing
from basketlens.runtime.workspace import (
    checkpoint_with_aggregates,
    new_scratch_path,
    get_shared_dir,
)
from basketlens.sources import tables
from basketlens.sources.csv_folder import InvalidInputError, read_text_records
from basketlens.sources.layouts import PRODUCTS
from basketlens.sources.sinks import write_csv, write_table
from basketlens.sources.snapshots import SnapshotStore
from tests.compare import assert_same_rows
from tests.shops import EDGE_CASE_TEXTS, create_arrow_table, make_transaction


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamps = [datetime(2023, 10, 1, 0, 30, 0, 1), datetime.min, datetime.max, None]
    rows = [
        (text, timestamps[i % 4], [0.1 + 0.2, -1e-300, None][i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows.append((None, None, None, None))
    df = create_local_dataframe(
        spark, rows, "first STRING, moment TIMESTAMP_NTZ, amount DOUBLE, last STRING"
    )
    assert_same_rows(
        write_csv(df, str(tmp_path), "out", {"first": "First"}), rows, tolerance=0
    )
    assert (
        next((tmp_path / "out").glob("*.csv"))
        .read_text()
        .startswith("First,moment,amount,last\n")
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_overwrite_replaces_only_target_table(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    write(spark.range(5), str(tmp_path), "numbers")
    assert_same_rows(write(spark.range(2), str(tmp_path), "numbers"), [(0,), (1,)])
    for name in ("", "..", "a/.."):
        with pytest.raises(ValueError, match="plain name"):
            write(spark.range(2), str(tmp_path), name)
    (tmp_path / "numbers" / "mine.csv").write_text("keep me too")
    for name in ("notes.txt", "numbers"):
        with pytest.raises(FileExistsError):
            write(spark.range(2), str(tmp_path), name)
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert (tmp_path / "numbers" / "mine.csv").read_text() == "keep me too"


def test_overwrite_retains_previous_table_on_failure_and_success(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            original_df.filter("raise_error('made to fail') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert_same_rows(
        write_table(original_df.selectExpr("id + 10 AS id"), str(tmp_path), "numbers"),
        [(10,), (11,), (12,)],
    )
    [backup_path] = tmp_path.glob("_replaced/*/*")
    assert_same_rows(spark.read.parquet(str(backup_path)), [(0,), (1,), (2,)])


@pytest.fixture
def small_splits(spark):
    """Return a session that splits files of a few kilobytes into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("names", "line_end"),
    [
        (['say "hi", twice'], "\r\n"),
        (["two\nlines"], "\n"),
        (["lone\rreturn"], "\n"),
        ([*EDGE_CASE_TEXTS[1:], 'a "note"\n\n' * 200, '"\n"'], "\r\n"),
    ],
)
def test_large_csv_with_multiline_fields_is_split(
    small_splits, tmp_path, names, line_end
):
    rows = [
        (f"P{number}", names[number % len(names)], names[number // 7 % len(names)])
        for number in range(150)
    ]
    with open(tmp_path / "Products.csv", "w", newline="", encoding="utf-8-sig") as file:
        records = [
            ("ProductID", "ProductName", "Category", "Channel"),
            (),
            *((*row, "web") for row in rows),
        ]
        csv.writer(file, lineterminator=line_end).writerows(records)
    records = read_text_records(small_splits, str(tmp_path), PRODUCTS)
    assert records.rdd.getNumPartitions() > 2
    assert_same_rows(records, [(*row, None) for row in rows])
    with pytest.raises(InvalidInputError, match="lacks the columns Price"):
        read_text_records(small_splits, str(tmp_path), PRODUCTS, required=["price"])


def test_from_csv_preserves_field_values(spark, tmp_path, capsys):
    # These edge-case and malformed fields are synthetic.
    unquoted = [
        "a",
        " ",
        " b\t",
        "#c",
        "\\",
        "\x00",
        "\ufeffd",
        "e\uffff",
        "f\rg",
        "null",
        '5"',
        ' "h"',
    ]
    quoted = [
        "",
        " ",
        '"',
        '""',
        '","',
        'i\\"',
        "\\",
        "\r\n",
        "\n",
        "\r",
        '" ',
        "\x00",
        "\uffff",
    ]
    expected_values = {"": None, '"j" k': "j k"} | dict(zip(unquoted, unquoted))
    expected_values |= {'"' + text.replace('"', '""') + '"': text for text in quoted}
    rng = random.Random(1)
    records = [
        rng.choices(list(expected_values), k=rng.randint(1, 6)) for _ in range(3000)
    ] + [["a"] * 30_000]
    lines = ["ProductID,ProductName,Category,Price", *map(",".join, records)]
    (tmp_path / "Products.csv").write_bytes("\r\n".join(lines).encode())
    actual_df = read_text_records(spark, str(tmp_path), PRODUCTS)
    assert_same_rows(
        actual_df,
        [
            (*map(expected_values.get, record), None, None, None)[:4]
            for record in records
            if record != [""]
        ],
    )
    actual_df.explain(extended=True)
    assert "from_csv" in capsys.readouterr().out


def test_stray_quotes_do_not_merge_records(small_splits, tmp_path):
    lines = ["ProductName,ProductID", *(f'5" nail,P{number}' for number in range(300))]
    (tmp_path / "Products.csv").write_text("\n".join(lines))
    actual_df = read_text_records(small_splits, str(tmp_path), PRODUCTS)
    assert_same_rows(
        actual_df, [(f"P{number}", '5" nail', None, None) for number in range(300)]
    )


def test_unterminated_quote_raises_instead_of_dropping_records(
    spark, small_splits, side_by_side, tmp_path
):
    lines = [
        "ProductID,ProductName",
        'P0,"two\nlines"',
        'P1,"open',
        *(f"P{number},nail" for number in range(2, 300)),
    ]
    (tmp_path / "Products.csv").write_text("\n".join(lines))

    def check(session) -> None:
        with pytest.raises(
            InvalidInputError, match="Products.csv ends inside a quoted field"
        ):
            read_text_records(session, str(tmp_path), PRODUCTS)

    side_by_side(check, [spark, small_splits])


def test_reader_matches_python_csv_across_split_sizes(
    spark, small_splits, side_by_side, tmp_path
):
    rng = random.Random(0)
    fields = [
        "plain",
        '5" nail',
        '"two\nlines"',
        '"a ""b"",\r\n\nc"',
        '"x" and "y',
        '"\n"""',
        '""',
        "",
        "é",
    ]
    (tmp_path / "Products.csv").mkdir()
    expected = []
    for part in range(2):
        lines = ["ProductID,ProductName,Category\n"] * 2
        lines += [
            ",".join(rng.choices(fields, k=3)) + rng.choice(["\n", "\r\n", "\r\n\r\n"])
            for _ in range(150)
        ]
        (tmp_path / "Products.csv" / f"part-{part}").write_bytes(
            "".join(lines).encode("utf-8-sig")
        )
        expected += [
            (*row, "")
            for row in csv.reader(io.StringIO("".join(lines[1:]), newline=""))
            if row
        ]

    def check(session) -> None:
        assert_same_rows(
            read_text_records(session, str(tmp_path), PRODUCTS).fillna(""), expected
        )

    side_by_side(check, [spark, small_splits])


@pytest.mark.parametrize("ends", [("\r\n", "\n"), ("\n", "\r\n"), ("\r", "\r")])
def test_reads_mixed_line_endings(spark, tmp_path, ends):
    lines = [f"P{number},A{ends[number // 300]}" for number in range(600)]
    (tmp_path / "Products.csv").write_bytes(
        "".join([f"ProductID,Category{ends[0]}", *lines]).encode()
    )
    actual_df = read_text_records(spark, str(tmp_path), PRODUCTS)
    assert_same_rows(
        actual_df, [(f"P{number}", None, "A", None) for number in range(600)]
    )


def test_incremental_load_resumes_without_losing_rows(spark, tmp_path):
    load_dates = [
        date(2024, 1, 5),
        *[date(2024, 6, 15)] * 2,
        date(2024, 6, 30),
        date(2024, 12, 31),
    ]
    load_dates += [date(2024, 3, 1), date(2024, 1, 5)]
    rows = [
        make_transaction(
            "T", f"C{i % 2}", "P", f"2024-01-0{i + 1}", 1, 1.5**i, loaded=load_date
        )
        for i, load_date in enumerate(load_dates)
    ]
    for num_rows in (2, 3, 5, 6, 7):
        transactions_df = spark.createDataFrame(
            create_arrow_table("shop_transactions", rows[:num_rows])
        )
        value_table = CustomerValueTable(spark, str(tmp_path))
        value_table.catch_up(transactions_df, monthly_loads=1)
        assert_same_rows(value_table.measures(), compute_value_metrics(transactions_df))
    snapshots = set(tmp_path.iterdir())
    value_table.catch_up(transactions_df, monthly_loads=1)
    assert set(tmp_path.iterdir()) == snapshots


def test_load_writes_only_changed_customers_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(customer_value_table, "MAX_PARTS", 2)
    value_table = CustomerValueTable(spark, str(tmp_path))
    written_counts = []
    for customer_id in "abcdef":
        rows = [make_transaction("T", customer_id, "P", "2024-01-01", 1, 1.0)]
        value_table.merge(
            customer_id,
            spark.createDataFrame(create_arrow_table("shop_transactions", rows)),
        )
        written_counts.append(
            SnapshotStore(spark, str(tmp_path))
            .current()
            .table("purchase_summaries")
            .count()
        )
    assert written_counts == [1, 1, 3, 1, 5, 1]
    assert value_table.measures().count() == 6 and len(list(tmp_path.iterdir())) == 4


def test_failed_update_preserves_latest_snapshot_and_can_be_retried(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    assert store.apply_once("first", lambda _: {"a": spark.range(1)})
    failing_df = spark.range(1).filter(raise_error("stop").isNull())
    with pytest.raises(PySparkException):
        store.apply_once("second", lambda _: {"a": spark.range(2), "b": failing_df})
    assert store.current().table("a").count() == 1
    assert store.apply_once("second", lambda _: {"a": spark.range(2)})
    assert not store.apply_once("first", lambda _: {"a": spark.range(3)})
    assert store.current().table("a").count() == 2


def test_recurring_load_tracks_only_latest_version(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    applied = [
        store.apply_once("stream", lambda _: {}, version) for version in (0, 1, 1, 0, 2)
    ]
    assert applied == [True, True, False, False, True]
    assert store.current().loads == {"stream": 2}


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).publish("earlier writer", {})
    store = SnapshotStore(spark, str(tmp_path))
    for load_id in "abcde":
        store.publish(load_id, {})
    assert sorted(
        int(snapshot_dir.name.split("-")[1]) for snapshot_dir in tmp_path.iterdir()
    ) == [1, 4, 5, 6]


def test_merge_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    transactions_df = tables.transactions(spark, messy_dir)
    value_table = CustomerValueTable(spark, str(tmp_path))
    bucket_col = pmod(F.hash(*transactions_df.columns), lit(3))
    applied = [
        value_table.merge(
            f"part {bucket}", transactions_df.filter(bucket_col == bucket)
        )
        for bucket in (2, 0, 2, 1, 0)
    ]
    assert applied == [True, True, False, True, False]
    assert_same_rows(value_table.measures(), compute_value_metrics(transactions_df))


def test_constant_values_have_exactly_zero_stddev_across_loads(spark, tmp_path):
    value_table = CustomerValueTable(spark, str(tmp_path))
    for num_rows in (3, 7):
        rows = [make_transaction("T", "C", "P", "2024-01-01", 1, 0.1)] * num_rows
        value_table.merge(
            str(num_rows),
            spark.createDataFrame(create_arrow_table("shop_transactions", rows)),
        )
    assert value_table.measures().first().std_value == 0


def test_aggregates_are_recomputed_when_observation_times_out(spark, monkeypatch):
    def compute_aggregates() -> tuple:
        return checkpoint_with_aggregates(
            spark.range(5), "count(*)", "max(id)", "min(id)"
        )[1:]

    assert compute_aggregates() == (5, 4, 0)
    observation_ready = threading.Event()
    monkeypatch.setattr(observing, "PATIENCE_SECONDS", 0.01)
    monkeypatch.setattr(
        observing.Observation, "get", property(lambda _: observation_ready.wait())
    )
    assert compute_aggregates() == (5, 4, 0)
    observation_ready.set()


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    assert get_shared_dir(spark) == get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
