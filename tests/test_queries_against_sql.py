"""Compare every query that has a SQL equivalent with DuckDB on generated, messy and empty tables."""

import pytest

from basketlens.queries import (
    features,
    features_sql,
    jobs,
    jobs_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    sales,
    sales_sql,
    segments,
    segments_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    jobs.exploratory_analysis_job: jobs_sql.EXPLORATION_FIGURES,
    jobs.delivery_refresh_job: jobs_sql.REFRESHED_METRICS,
    loading.load_clean_tables: loading_sql.CLEAN_TRANSACTIONS,
    loading.quarantine_transactions: loading_sql.INVALID_VALUES,
    loading.parse_dates: loading_sql.PARSED_DATES,
    loading.validate_dates: loading_sql.DATE_VALIDATION,
    loading.validate_numeric: loading_sql.NUMBER_VALIDATION,
    loading.upsert_customers: loading_sql.MERGED_CUSTOMERS,
    loading.export_sales_csv: loading_sql.EXPORTED_SALES,
    quality.outliers_iqr: quality_sql.WITHIN_IQR_BOUNDS,
    quality.outliers_zscore: quality_sql.WITHIN_ZSCORE,
    quality.column_quartiles: quality_sql.COLUMN_QUARTILES,
    quality.outlier_impact: quality_sql.OUTLIER_IMPACT,
    quality.impute_missing: quality_sql.IMPUTED_TRANSACTIONS,
    quality.univariate_profile: quality_sql.UNIVARIATE_PROFILE,
    quality.bivariate_profile: quality_sql.BIVARIATE_PROFILE,
    quality.key_integrity_report: quality_sql.KEY_INTEGRITY,
    quality.revenue_reconciliation: quality_sql.REVENUE_RECONCILIATION,
    sales.sales_report: sales_sql.SALES_METRICS,
    sales.chart_tables: sales_sql.CHART_POINTS,
    sales.join_products: sales_sql.TRANSACTIONS_WITH_PRODUCTS,
    sales.top_categories: sales_sql.TOP_CATEGORIES,
    sales.monthly_trend: sales_sql.MONTHLY_TREND,
    sales.category_share: sales_sql.CATEGORY_SHARE,
    sales.customers_by_region: sales_sql.CUSTOMERS_BY_REGION,
    sales.order_value_histogram: sales_sql.ORDER_VALUE_HISTOGRAM,
    sales.product_performance: sales_sql.PRODUCT_PERFORMANCE,
    sales.seasonal_sales: sales_sql.SEASONAL_SALES,
    sales.category_seasonal_demand: sales_sql.CATEGORY_SEASONAL_DEMAND,
    sales.region_order_value: sales_sql.REGION_ORDER_VALUE,
    sales.customer_demographics: sales_sql.CUSTOMER_DEMOGRAPHICS,
    features.rfm: features_sql.RFM,
    features.rfm_extended: features_sql.RFM_EXTENDED,
    features.clv: features_sql.LIFETIME_VALUE,
    features.clv_backtest: features_sql.CLV_BACKTEST,
    features.high_value_customers: features_sql.HIGH_VALUE_CUSTOMERS,
    features.rfm_monthly_history: features_sql.RFM_MONTHLY_HISTORY,
    features.incremental_customer_value: features_sql.CUSTOMER_VALUE,
    features.time_features: features_sql.TIME_FEATURES,
    features.category_preferences: features_sql.CATEGORY_PREFERENCES,
    features.customer_features: features_sql.PREFERENCE_FEATURES,
    features.value_features: features_sql.COMPLETE_VALUE_FEATURES,
    features.value_features_left_out: features_sql.MISSING_VALUE_FEATURES,
    features.robust_scale: features_sql.ROBUSTLY_SCALED_FEATURES,
    features.standard_scale: features_sql.STANDARDIZED_FEATURES,
    similarity.lookalikes: similarity_sql.LOOKALIKES,
    similarity.lookalikes_thresholded: similarity_sql.GOOD_VALUE_LOOKALIKES,
    similarity.lookalikes_first_n: similarity_sql.FIRST_LOOKALIKES,
    similarity.profile_lookalikes: similarity_sql.PROFILE_LOOKALIKES,
    similarity.lookalikes_within_region: similarity_sql.REGIONAL_LOOKALIKES,
    similarity.similarity_reach: similarity_sql.SIMILARITY_REACH,
    similarity.purchase_similarity: similarity_sql.PURCHASE_MATCHES,
    similarity.audience_expansion: similarity_sql.EXPANDED_AUDIENCE,
    similarity.lookalike_offers: similarity_sql.LOOKALIKE_OFFERS,
    similarity.lookalike_groups: similarity_sql.LOOKALIKE_GROUPS,
    similarity.lookalike_holdout_accuracy: similarity_sql.HOLDOUT_ACCURACY,
    segments.silhouette: segments_sql.BAND_SILHOUETTES,
    segments.calinski_harabasz: segments_sql.BAND_CALINSKI_HARABASZ,
    segments.davies_bouldin: segments_sql.BAND_DAVIES_BOULDIN,
    streams.stream_ingest_transactions: streams_sql.INGESTED_TRANSACTIONS,
    streams.stream_outlier_alerts: streams_sql.OUTLIER_ALERTS,
    streams.stream_monthly_trend: streams_sql.MONTHLY_ORDERS,
    streams.stream_category_sales: streams_sql.REGION_CATEGORY_SALES,
    streams.stream_rfm: streams_sql.CURRENT_RFM,
}

# Physical plan operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed, written or collected during a test."""
    df_class = type(spark.range(0))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df, *args, **kwargs):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return captured_plans


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(
    spark, side_by_side, plans, query, data_dir, messy_dir, empty_dir
):
    def check(input_dir: str) -> None:
        assert_matches_sql(query(spark, input_dir), REFERENCE_SQL[query], input_dir)

    side_by_side(check, [data_dir, messy_dir, empty_dir])
    assert plans and not [
        node for node in UNSCALABLE_OPERATORS for plan in plans if node in plan
    ]


def test_outlier_filters_are_pushed_down_to_scan(spark, data_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    quality.outliers_iqr(session, data_dir).explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert (
        "LessThanOrEqual(total_value" in pushed_filters
        and "LessThanOrEqual(quantity" in pushed_filters
    )


def test_sales_report_scans_transactions_twice_without_broadcast_joins(
    spark, data_dir, plans, no_broadcasts
):
    sales.sales_report(spark, data_dir)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("customer_id" in scan and "product_id" in scan for scan in scans) == 2
