"""DuckDB reference SQL for the streaming jobs' output after all available input is processed."""

from basketlens.queries.features_sql import measures
from basketlens.queries.loading_sql import INVALID_VALUES, TYPED_TRANSACTIONS
from basketlens.queries.shared_sql import TRANSACTIONS, WIDE_SALES, build_iqr_bounds_sql

INGESTED_TRANSACTIONS = f"SELECT * FROM ({TYPED_TRANSACTIONS}) ANTI JOIN ({INVALID_VALUES}) USING (record_id)"

OUTLIER_ALERTS = " UNION ALL ".join(
    f"""
    SELECT record_id, '{column}' AS column_name, {column} AS observed,
           CASE WHEN observed < lower_fence THEN lower_fence ELSE upper_fence END AS fence,
           CASE WHEN observed < lower_fence THEN 'low' ELSE 'high' END AS side
    FROM ({TYPED_TRANSACTIONS})
    JOIN {build_iqr_bounds_sql(TRANSACTIONS, column)} ON {column} NOT BETWEEN lower_fence AND upper_fence"""
    for column in ("total_value", "quantity")
)

MONTHLY_ORDERS = """
    SELECT strftime(transaction_date, '%Y-%m') AS sales_month,
           coalesce(sum(total_value) FILTER (isfinite(total_value)), 0) AS revenue, count(*) AS order_count,
           count(*) FILTER (load_date > last_day(transaction_date)) AS late_count
    FROM shop_transactions WHERE transaction_date IS NOT NULL GROUP BY sales_month"""

REGION_CATEGORY_SALES = f"""
    SELECT region, category, count(total_value) AS order_count, coalesce(sum(total_value), 0) AS revenue,
           avg(total_value) AS avg_order_value
    FROM {WIDE_SALES} WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category"""

CURRENT_RFM = f"""
    SELECT customer_id, last_purchase, recency, frequency, total_value AS monetary FROM {measures(TRANSACTIONS)}"""
