"""Test queries and operators against manually calculated results."""

from datetime import datetime

import pytest

from basketlens.operators.common.small import create_local_dataframe
from basketlens.operators.features.scaling import fit_robust_scaler, standardize
from basketlens.operators.quality.outliers import remove_outliers
from basketlens.operators.quality.profiling import correlate_columns
from basketlens.operators.sales.charts import compute_histogram
from basketlens.queries import features, quality, sales, similarity
from tests.compare import assert_same_rows
from tests.shops import create_points_df, make_transaction, write_shop


def create_numbers_df(spark, *values):
    return create_local_dataframe(spark, zip(values), "x DOUBLE")


def test_rfm_and_lifetime_value(spark, corner_dir):
    rfm_df = features.rfm_extended(spark, corner_dir).select(
        "customer_id", "recency", "frequency", "avg_value", "std_value"
    )
    expected = [
        ("C1", 89, 2, 25.0, 21.213203, 0, 50.0, 18250.0),
        ("C2", 20, 2, 35.0, 21.213203, 60, 70.0, 425.833333),
        ("C3", 20, 2, 35.0, 21.213203, 60, 70.0, 425.833333),
        ("C4", 0, 1, 60.0, None, 0, 60.0, 21900.0),
        ("C5", 0, 2, 525.0, 671.751442, 75, 1050.0, 5110.0),
        ("C6", 30, 1, 30.0, None, 0, 30.0, 10950.0),
        ("C9", 10, 2, 25.0, 7.071068, 60, 50.0, 304.166667),
    ]
    assert_same_rows(
        rfm_df.join(features.clv(spark, corner_dir), "customer_id"),
        expected,
        tolerance=1e-6,
    )


def test_reference_date_before_last_purchase_gives_negative_recency(spark, corner_dir):
    rfm_df = features.rfm(spark, corner_dir, reference_date=datetime(2024, 3, 30, 16))
    assert rfm_df.filter("customer_id = 'C4'").first().recency_at_reference == -1


def test_lookalikes_include_identical_vectors_and_negative_scores(spark, corner_dir):
    expected = [
        ("C1", 1, "C4", -0.038559),
        ("C1", 2, "C9", -0.161637),
        ("C1", 3, "C2", -0.180298),
        ("C3", 1, "C2", 1.0),
        ("C3", 2, "C9", 0.678730),
        ("C3", 3, "C1", -0.180298),
    ]
    actual_df = similarity.lookalikes(spark, corner_dir).filter(
        "customer_id IN ('C1', 'C3', 'C6')"
    )
    assert_same_rows(actual_df, expected, tolerance=1e-6)


def test_sales_report_excludes_unknown_customers_and_products(spark, corner_dir):
    expected = [
        ("total_sales", "", 1300.0),
        ("total_customers", "", 5.0),
        ("avg_order_value", "", 1300 / 9),
        ("total_products", "", 3.0),
        ("top_categories", "Electronics", 1150.0),
        ("top_categories", "Home Decor", 100.0),
        ("top_categories", "Books", 50.0),
        ("sales_by_month", "2024-01", 140.0),
        ("sales_by_month", "2024-03", 1160.0),
    ]
    assert_same_rows(sales.sales_report(spark, corner_dir), expected)


@pytest.mark.parametrize("query", [quality.outliers_iqr, quality.outliers_zscore])
def test_only_bulk_order_is_removed_as_outlier(spark, corner_dir, query):
    inlier_ids = {row.transaction_id for row in query(spark, corner_dir).collect()}
    assert inlier_ids == {f"T{number:02d}" for number in range(1, 13)} - {"T09"}


def test_outlier_edge_cases(spark):
    assert_same_rows(
        remove_outliers(create_numbers_df(spark, -1.01, 2, 3, 4, 7, None), ["x"]),
        [(2.0,), (3.0,), (4.0,), (7.0,)],
    )
    assert remove_outliers(create_numbers_df(spark, 0.1, 0.1, 0.1), ["x"]).count() == 3
    assert (
        remove_outliers(
            create_numbers_df(spark, 0.1, 0.1, 0.1), ["x"], "zscore"
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="Unknown outlier method"):
        remove_outliers(create_numbers_df(spark, 1), ["x"], "mad")


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    edges = [0.1 + i * ((7.3 - 0.1) / 50) for i in range(50)]
    counts = [
        row.order_count
        for row in sorted(
            compute_histogram(create_numbers_df(spark, *edges, 7.3), "x").collect()
        )
    ]
    assert counts == [1] * 49 + [2]


def test_histogram_expands_range_for_constant_column(spark):
    assert_same_rows(
        compute_histogram(create_numbers_df(spark, 3, 3), "x", bins=2),
        [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)],
    )


def test_correlation_is_null_for_constant_column(spark):
    df = create_local_dataframe(
        spark, [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (5.0, None)], "a DOUBLE, b DOUBLE"
    )
    assert_same_rows(correlate_columns(df, ["a", "b"]), [("a", "b", 3, 0.0, None)])


def test_scalers_handle_zero_iqr_and_zero_variance(spark):
    points_df = create_points_df(spark, [[0, 0.1]] * 4 + [[7, 0.1]])
    assert [
        row.vector
        for row in sorted(fit_robust_scaler(points_df, 2).apply(points_df).collect())
    ] == [[0, 0]] * 4 + [[7, 0]]
    assert {row.vector[1] for row in standardize(points_df).collect()} == {0}


def test_category_shares_are_null_when_refunds_cancel_all_revenue(spark, tmp_path):
    input_dir = write_shop(
        tmp_path,
        shop_products=[("P1", None, "A", None), ("P2", None, "B", None)],
        shop_transactions=[
            make_transaction("T", "C", product_id, None, 1, value)
            for product_id, value in [("P1", 0.1), ("P1", 0.2), ("P2", -0.3)]
        ],
    )
    assert_same_rows(
        sales.category_share(spark, input_dir), [("A", 0.3, None), ("B", -0.3, None)]
    )


def test_wide_preference_matrix_matches_long_format(spark, messy_dir, tmp_path):
    long_rows = features.category_preferences(spark, messy_dir, str(tmp_path)).collect()
    wide_df = spark.read.parquet(str(tmp_path / "category_preferences"))
    categories = sorted({row.category for row in long_rows})
    assert wide_df.columns == [
        "customer_id",
        *(f"{i}_{name}" for i, name in enumerate(categories, 1)),
    ]
    assert_same_rows(
        long_rows,
        [
            (row[0], *cell)
            for row in wide_df.collect()
            for cell in zip(categories, row[1:])
        ],
    )


def test_customers_with_missing_value_features_are_reported(spark, messy_dir, tmp_path):
    included_ids = {
        row.customer_id
        for row in features.value_features(spark, messy_dir, str(tmp_path)).collect()
    }
    excluded_rows = set(spark.read.parquet(str(tmp_path / "left_out")).collect())
    assert excluded_rows >= {
        ("undated", "recency"),
        ("undated", "clv"),
        ("refunds", "total_value_log"),
    }
    assert not included_ids & {customer_id for customer_id, _ in excluded_rows}
