"""DuckDB reference SQL for the data quality queries."""

from itertools import combinations

from basketlens.queries.shared_sql import (
    INLIER_TRANSACTIONS,
    TRANSACTIONS,
    build_iqr_bounds_sql,
    is_inlier_sql,
)

WITHIN_IQR_BOUNDS = f"SELECT * FROM {INLIER_TRANSACTIONS}"

WITHIN_ZSCORE = f"""
    SELECT *, abs(total_value - avg(total_value) OVER ()) / nullif(stddev_samp(total_value) OVER (), 0) AS value_z,
              abs(quantity - avg(quantity) OVER ()) / nullif(stddev_samp(quantity) OVER (), 0) AS quantity_z
    FROM {TRANSACTIONS}
    QUALIFY value_z < 3 AND quantity_z < 3"""

COLUMN_QUARTILES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, (SELECT count({column}) FROM {TRANSACTIONS}) AS value_count,
           q1, q3, lower_fence, upper_fence,
           (SELECT count(*) FROM {TRANSACTIONS} WHERE {column} < lower_fence) AS below_count,
           (SELECT count(*) FROM {TRANSACTIONS} WHERE {column} > upper_fence) AS above_count
    FROM {build_iqr_bounds_sql(TRANSACTIONS, column)}"""
    for column in ("total_value", "quantity")
)

OUTLIER_IMPACT = f"""
    SELECT customer_id, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
           coalesce(sum(total_value) FILTER (kept), 0) AS kept_value,
           coalesce(sum(total_value) FILTER (NOT kept), 0) AS dropped_value, kept_rows = 0 AS vanishes
    FROM (SELECT *, coalesce({is_inlier_sql(TRANSACTIONS)}, false) AS kept FROM {TRANSACTIONS})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING dropped_rows > 0"""

IMPUTED_TRANSACTIONS = f"""
    WITH fillers AS (
        SELECT avg(total_value) AS mean_value, median(price) AS median_price,
               (SELECT quantity FROM shop_transactions WHERE quantity IS NOT NULL
                GROUP BY quantity ORDER BY count(*) DESC, quantity LIMIT 1) AS usual_quantity
        FROM {TRANSACTIONS}
    )
    SELECT transaction_id, customer_id, coalesce(t.product_id, 'unknown') AS product_id, transaction_date,
           coalesce(t.quantity, usual_quantity) AS quantity, coalesce(t.total_value, mean_value) AS total_value,
           coalesce(t.price, median_price) AS price,
           (t.product_id IS NULL)::INT + (t.quantity IS NULL AND usual_quantity IS NOT NULL)::INT
               + (t.total_value IS NULL AND mean_value IS NOT NULL)::INT
               + (t.price IS NULL AND median_price IS NOT NULL)::INT AS filled_fields
    FROM {TRANSACTIONS} t, fillers"""

UNIVARIATE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count,
           avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
           median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM {TRANSACTIONS})"""
    for column in ("quantity", "total_value", "price")
)

BIVARIATE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count, covar_samp({a}, {b}) AS covariance,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM {TRANSACTIONS} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(("price", "quantity", "total_value"), 2)
)


def _build_key_integrity_sql(table: str, column: str, related_table: str | None) -> str:
    unmatched_count_sql = (
        f"SELECT count({column}) FROM {table} ANTI JOIN {related_table} USING ({column})"
        if related_table
        else "NULL::BIGINT"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_total,
               count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_ids,
               (SELECT count({column}) FROM (SELECT {column} FROM {table} GROUP BY {column} HAVING count(*) > 1))
                   AS repeated_ids,
               ({unmatched_count_sql}) AS unmatched_rows
        FROM {table}"""


KEY_INTEGRITY = " UNION ALL ".join(
    [
        _build_key_integrity_sql("shop_customers", "customer_id", "shop_transactions"),
        _build_key_integrity_sql("shop_products", "product_id", "shop_transactions"),
        _build_key_integrity_sql("shop_transactions", "transaction_id", None),
        _build_key_integrity_sql("shop_transactions", "customer_id", "shop_customers"),
        _build_key_integrity_sql("shop_transactions", "product_id", "shop_products"),
    ]
)

REVENUE_RECONCILIATION = f"""
    SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS sales_month,
           coalesce(sum(total_value), 0) AS raw_revenue, coalesce(sum(total_value * p), 0) AS product_joined_revenue,
           coalesce(sum(total_value * c * p), 0) AS fully_joined_revenue, count(*) FILTER (c * p = 0) AS lost_rows,
           coalesce(sum(total_value) FILTER (c * p = 0), 0) AS lost_revenue,
           count(*) FILTER (c * p > 1) AS multiplied_rows
    FROM (SELECT *, (SELECT count(*) FROM shop_customers WHERE customer_id = t.customer_id) AS c,
                    (SELECT count(*) FROM shop_products WHERE product_id = t.product_id) AS p
          FROM {TRANSACTIONS} t)
    GROUP BY sales_month"""
