"""End-to-end tests for the preference and value analyses on CSV input. The malformed files are synthetic."""

import csv
from pathlib import Path

import numpy as np
import pytest

from basketlens.cli import main
from basketlens.operators.clustering import silhouette
from basketlens.operators.quality.validation import ParsingRules
from basketlens.plans.preference_analysis import (
    COLUMN_REQUIREMENTS,
    run_preference_analysis,
)
from basketlens.plans.shop_folder import loaded_shop
from basketlens.plans.value_analysis import run_value_analysis
from basketlens.queries import (
    features_sql,
    sales_sql,
    segments,
    shared_sql,
    similarity_sql,
)
from basketlens.sources.csv_folder import InvalidInputError
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.distance_count import assert_bounded_task_work, count_distances
from tests.shops import (
    SMALL_SHOP,
    generate_dirty_shop,
    make_transaction,
    write_csv_shop,
    write_shop,
)

MATCH_COLUMNS = ("customer_id", "match_rank", "similar_customer_id", "similarity_score")


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> tuple[str, str]:
    """Write the dirty shop dataset as CSV files and equivalent Parquet tables, and return both directories."""

    def normalize_missing(value):
        is_missing = value in ("", "NA", "null") or (
            isinstance(value, float) and not np.isfinite(value)
        )
        return None if is_missing else value

    shop = {
        name: [tuple(map(normalize_missing, row)) for row in rows]
        for name, rows in generate_dirty_shop().items()
    }
    csv_dir = tmp_path_factory.mktemp("files")
    parquet_dir = tmp_path_factory.mktemp("tables")
    return write_csv_shop(csv_dir, **shop), write_shop(parquet_dir, **shop)


def write_small_shop_files(
    folder: Path, name: str = "Transactions.csv", old: str = "", new: str = ""
) -> str:
    write_csv_shop(folder, **SMALL_SHOP)
    (folder / name).write_text(
        (folder / name).read_text("utf-8").replace(old, new), "utf-8"
    )
    return str(folder)


def read_csv_rows(table_dir: Path) -> list[dict]:
    rows = [
        row
        for part in table_dir.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    return sorted(rows, key=lambda row: list(row.values()))


def test_preference_analysis_overwrites_previous_output(spark, delivered, tmp_path):
    (csv_dir, parquet_dir), output_dir = delivered, tmp_path / "new" / "output"
    previous_input_dir = write_small_shop_files(tmp_path / "corner")
    assert (
        main(
            [
                "preferences",
                previous_input_dir,
                str(output_dir),
                "--clusters",
                "2",
                "--matches",
                "1",
            ]
        )
        == 0
    )
    assert {
        row["Cluster"] for row in read_csv_rows(output_dir / "customer_segments")
    } == {"0", "1"}
    assert [
        row["SimilarCustomerID"] for row in read_csv_rows(output_dir / "lookalikes")
    ] == ["C4", "C3", "C2", "C1", "C4", "C2"]

    results = run_preference_analysis(spark, csv_dir, str(output_dir))
    assert_matches_sql(
        results.lookalikes.select(*MATCH_COLUMNS),
        similarity_sql.LOOKALIKES,
        parquet_dir,
    )
    assert_matches_sql(results.analysis_metrics, sales_sql.SALES_METRICS, parquet_dir)
    assert_matches_sql(results.charts, sales_sql.CHART_POINTS, parquet_dir)
    ids, _, unscaled = brute_force.preference_features(parquet_dir)
    points = brute_force.standardize(unscaled)
    labels = brute_force.collect_by_customer(results.customer_segments.toArrow(), ids)[
        "cluster_no"
    ]
    brute_force.assert_clusters_converged(points, labels, 3)
    assert_same_rows(
        results.cluster_quality,
        [("davies_bouldin", brute_force.davies_bouldin(points, labels))],
    )


def test_value_analysis_matches_reference_and_saved_model_reproduces_segments(
    spark, delivered, tmp_path
):
    csv_dir, parquet_dir = delivered
    results = run_value_analysis(spark, csv_dir, str(tmp_path / "value"))
    measures_sql = features_sql.measures(shared_sql.INLIER_TRANSACTIONS)
    for df in (results.rfm, results.clv):
        assert_matches_sql(
            df, f"SELECT {', '.join(df.columns)} FROM {measures_sql}", parquet_dir
        )
    assert_matches_sql(
        results.lookalikes.select(*MATCH_COLUMNS),
        similarity_sql.GOOD_VALUE_LOOKALIKES,
        parquet_dir,
    )

    ids, points = brute_force.reduced_points(parquet_dir)
    labels = brute_force.collect_by_customer(results.segments.toArrow(), ids)["segment"]
    expected_score = brute_force.silhouette_scores(points, labels).mean()
    assert results.segmentation_score.first().silhouette == pytest.approx(
        expected_score
    )
    all_customer_ids = run_sql(f"SELECT customer_id FROM {measures_sql}", parquet_dir)[
        0
    ].to_pylist()
    assert {row.customer_id for row in results.left_out.collect()} == set(
        all_customer_ids
    ) - set(ids)

    model_path = tmp_path / "value" / "segmentation_model"
    assert (
        main(["relabel", csv_dir, str(tmp_path / "again"), "--model", str(model_path)])
        == 0
    )
    assert read_csv_rows(tmp_path / "again" / "segments") == read_csv_rows(
        tmp_path / "value" / "segments"
    )


@pytest.mark.parametrize(
    ("analysis", "name", "old", "new", "complaint"),
    [
        (
            run_preference_analysis,
            "Customers.csv",
            "2023-02-01",
            "2023-02-30",
            "1 in SignupDate",
        ),
        (
            run_preference_analysis,
            "Products.csv",
            "Category",
            "Kind",
            "lacks the columns Category",
        ),
        (
            run_value_analysis,
            "Transactions.csv",
            "2024-01-10",
            "10/01/2024",
            "2 in TransactionDate",
        ),
        (run_value_analysis, "Transactions.csv", "1000.0", "1000d", "1 in TotalValue"),
    ],
)
def test_invalid_input_fails_before_writing_output(
    spark, tmp_path, analysis, name, old, new, complaint
):
    with pytest.raises(InvalidInputError, match=complaint):
        analysis(
            spark,
            write_small_shop_files(tmp_path / "data", name, old, new),
            str(tmp_path / "output"),
        )
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("analysis", "line_ends"),
    [(run_preference_analysis, ("\r\n", "\n")), (run_value_analysis, ("\n", "\r\n"))],
)
def test_mixed_line_endings_preserve_rows_across_input_splits(
    spark, corner_dir, tmp_path, analysis, line_ends
):
    folder = write_small_shop_files(tmp_path / "data")
    for file in Path(folder).glob("*.csv"):
        lines = file.read_text("utf-8-sig").splitlines()
        lines.insert(3, "")
        terminated_lines = [
            line + line_ends[2 * i // len(lines)] for i, line in enumerate(lines)
        ]
        file.write_bytes("".join(terminated_lines).encode("utf-8-sig"))

    spark.conf.set("spark.sql.files.openCostInBytes", 200)
    try:
        results = analysis(spark, folder, str(tmp_path / "output"), clusters=2)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    if analysis is run_preference_analysis:
        assert_matches_sql(
            results.analysis_metrics, sales_sql.SALES_METRICS, corner_dir
        )
    else:
        measures_sql = features_sql.measures(shared_sql.INLIER_TRANSACTIONS)
        assert_matches_sql(
            results.rfm,
            f"SELECT {', '.join(results.rfm.columns)} FROM {measures_sql}",
            corner_dir,
        )


def test_cli_reports_missing_input_directory(spark, tmp_path, caplog):
    assert main(["value", str(tmp_path / "nowhere"), str(tmp_path / "output")]) == 1
    assert "Customers.csv" in caplog.text
    assert not (tmp_path / "output").exists()


def test_cli_lists_and_runs_builtin_queries(spark, corner_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["monthly_trend"]
        == "Revenue per calendar month over all dated transactions."
    )

    assert (
        main(["query", "monthly_trend", corner_dir, str(tmp_path / "trend"), "--csv"])
        == 0
    )
    assert [row["revenue"] for row in read_csv_rows(tmp_path / "trend" / "result")] == [
        "170.0",
        "1210.0",
    ]
    assert main(["query", "sales_report", corner_dir, str(tmp_path / "report")]) == 0
    for table in ("result", "analysis_metrics"):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "report" / table)),
            sales_sql.SALES_METRICS,
            corner_dir,
        )


def test_cli_passes_parameters_to_queries(spark, side_by_side, corner_dir, tmp_path):
    cases = {
        "lookalikes": (["matches=1"], "max(match_rank) = 1"),
        "lookalikes_thresholded": (
            ["matches=4", "min_score=-1"],
            "max(match_rank) = 4 AND min(similarity_score) < 0",
        ),
        "profile_lookalikes": (["matches=1", "min_score=-0.5"], "max(match_rank) = 1"),
        "kmeans_segments": (["clusters=2"], "max(cluster_no) = 1"),
        "cluster_sweep": (["max_clusters=3"], "max(k) = 3"),
        "rfm_extended": (["reference_date=2030-01-01"], "min(recency) > 2000"),
        "clv_backtest": (["reference_date=2024-02-01"], "max(actual_value) > 0"),
    }

    def check(name: str) -> None:
        settings, predicate = cases[name]
        assert (
            main(
                [
                    "query",
                    name,
                    corner_dir,
                    str(tmp_path / name),
                    *(f"--set={setting}" for setting in settings),
                ]
            )
            == 0
        )
        assert (
            spark.read.parquet(str(tmp_path / name / "result"))
            .selectExpr(predicate)
            .first()[0]
        )

    side_by_side(check, cases)
    assert (
        main(["query", "rfm", corner_dir, str(tmp_path / "rfm"), "--set", "colour=red"])
        == 1
    )


@pytest.mark.parametrize(("customers", "label"), [(4, (-1, "noise")), (5, (0, "core"))])
def test_dbscan_treats_identical_customers_as_neighbors(
    spark, tmp_path, customers, label
):
    sales = [
        make_transaction("T", f"C{number}", "P", "2024-01-01", 1, 2.0)
        for number in range(customers)
    ]
    result_df = segments.dbscan(spark, write_shop(tmp_path, shop_transactions=sales))
    assert_same_rows(result_df, [(f"C{number}", *label) for number in range(customers)])


def test_model_selection_prefers_dbscan_on_tie_and_saved_model_reproduces_labels(
    spark, side_by_side, tmp_path
):
    sales = [
        make_transaction(
            "T", f"C{n:02}", "P", "2024-01-01", 1, 10 * (1 + n // 10) + n / 100
        )
        for n in range(20)
    ]
    folder = write_shop(
        tmp_path,
        shop_transactions=[
            *sales,
            make_transaction("T", None, "P", "2024-04-05", 1, 15.0),
        ],
    )

    def check(query) -> None:
        result_df = query(spark, folder).withColumnRenamed("earlier_segment", "segment")
        expected = [(f"C{n:02}", n // 10, "dbscan") for n in range(20)]
        assert_same_rows(
            result_df.select("customer_id", "segment", "chosen_model"), expected
        )
        assert (
            "current_segment" not in result_df.columns
            or result_df.filter("current_segment = segment").count() == 20
        )

    side_by_side(check, [segments.auto_segments, segments.apply_saved_segments])


def test_value_command_estimates_silhouette_from_sample(
    spark, delivered, tmp_path, monkeypatch
):
    csv_dir, parquet_dir = delivered
    ids, points = brute_force.reduced_points(parquet_dir)
    for constant_name in ("SAMPLE_POINTS", "SAMPLE_PER_CLUSTER"):
        monkeypatch.setattr(silhouette, constant_name, len(ids) // 2)
    assert main(["value", csv_dir, str(tmp_path), "--estimate", "--clusters", "2"]) == 0
    labels = {
        row["CustomerID"]: int(row["Segment"])
        for row in read_csv_rows(tmp_path / "segments")
    }
    [score_row] = read_csv_rows(tmp_path / "segmentation_score")
    exact_score = brute_force.silhouette_scores(
        points, [labels[customer_id] for customer_id in ids]
    ).mean()
    assert 1e-6 < abs(float([*score_row.values()][-1]) - exact_score) < 0.1


def test_parsing_rules_control_whether_na_is_null(spark, tmp_path):
    folder = write_small_shop_files(tmp_path, "Customers.csv", "Americas", "NA")
    for rules, expected_region in (
        (ParsingRules(), None),
        (ParsingRules(missing_text=("",)), "NA"),
    ):
        with loaded_shop(spark, folder, COLUMN_REQUIREMENTS, rules) as shop:
            assert (
                shop.customers.filter("customer_id = 'C5'").first().region
                == expected_region
            )


def test_loaded_shop_removes_temporary_files_on_exit(spark, tmp_path):
    with loaded_shop(
        spark, write_small_shop_files(tmp_path), COLUMN_REQUIREMENTS
    ) as shop:
        [temp_file] = [
            Path(file.removeprefix("file://"))
            for file in shop.transactions.inputFiles()
        ]
        assert temp_file.exists()
    assert not temp_file.exists()
    assert (tmp_path / "Transactions.csv").exists()


def test_value_analysis_bounds_distance_computations_per_task(
    spark, monkeypatch, delivered, tmp_path
):
    csv_dir, _ = delivered
    distances_per_task = count_distances(spark, monkeypatch, points_per_task=4)
    results = run_value_analysis(spark, csv_dir, str(tmp_path / "value"))
    assert_bounded_task_work(distances_per_task, results.segments.count())
