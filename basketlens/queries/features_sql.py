"""DuckDB reference SQL for the customer feature queries."""

from basketlens.operators.features.value import EXTENDED_RFM, VALUE_FEATURES
from basketlens.queries.shared_sql import (
    INLIER_TRANSACTIONS,
    TRANSACTIONS,
    rounded_sum_sql,
    elapsed_days_sql,
)


def measures(source: str) -> str:
    """Build SQL that computes all value metrics per customer from the ``source`` transactions."""
    return f"""(
        SELECT customer_id, last_purchase, frequency, total AS total_value, avg_value, std_value,
               {elapsed_days_sql("last_purchase", f"(SELECT max(transaction_date) FROM {source})")} AS recency,
               {elapsed_days_sql("first_purchase", "last_purchase")} AS lifespan_days,
               CASE WHEN lifespan_days IS NOT NULL THEN total / greatest(lifespan_days, 1) * 365 END AS clv,
               ln(1 + frequency) AS frequency_log, ln(CASE WHEN total > -1 THEN 1 + total END) AS total_value_log,
               ln(CASE WHEN avg_value > -1 THEN 1 + avg_value END) AS avg_value_log
        FROM (SELECT customer_id, min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
                     count(transaction_id) AS frequency, coalesce(sum(total_value), 0) AS total,
                     avg(total_value) AS avg_value, stddev_samp(total_value) AS std_value
              FROM {source} WHERE customer_id IS NOT NULL GROUP BY customer_id)
    )"""


def build_preferences_sql(source: str) -> str:
    """Build SQL for the dense matrix of units per customer and category from the ``source`` transactions."""
    return f"""(
        WITH bought AS (
            SELECT customer_id, category, sum(quantity) AS units FROM {source} JOIN shop_products USING (product_id)
            WHERE customer_id IS NOT NULL AND category IS NOT NULL GROUP BY customer_id, category
        )
        SELECT customer_id, category, coalesce(units, 0)::BIGINT AS units
        FROM (SELECT * FROM (SELECT DISTINCT customer_id FROM bought), (SELECT DISTINCT category FROM bought))
        LEFT JOIN bought USING (customer_id, category)
    )"""


def build_preference_features_sql(source: str) -> str:
    """Build SQL for raw and standardized RFM and category units from the ``source`` transactions."""
    return f"""(
        WITH cells AS {build_preferences_sql(source)},
        members AS (SELECT * FROM {measures(source)} SEMI JOIN cells USING (customer_id) WHERE recency IS NOT NULL),
        raw AS (
            SELECT customer_id, 'recency' AS feature, recency::DOUBLE AS raw_value FROM members
            UNION ALL SELECT customer_id, 'frequency', frequency FROM members
            UNION ALL SELECT customer_id, 'monetary', total_value FROM members
            UNION ALL SELECT customer_id, 'category:' || category, units
                      FROM cells SEMI JOIN members USING (customer_id)
        )
        SELECT *, {_standardize_sql("raw_value", "(PARTITION BY feature)")} AS scaled_value FROM raw
    )"""


def _is_close_sql(low: str, high: str) -> str:
    return f"{high} - {low} <= 1e-12 * abs({high})"


def _standardize_sql(column: str, window: str = "()") -> str:
    return f"""CASE WHEN {_is_close_sql(f"min({column}) OVER {window}", f"max({column}) OVER {window}")} THEN 0
                    ELSE ({column} - avg({column}) OVER {window}) / stddev_pop({column}) OVER {window} END"""


def _robust_scale_sql(column: str) -> str:
    q1, median, q3 = (
        f"quantile_cont({column}::DOUBLE, {p}) OVER ()" for p in (0.25, 0.5, 0.75)
    )
    return f"({column} - {median}) / if({_is_close_sql(q1, q3)}, 1, {q3} - {q1})"


RFM = f"""
    SELECT customer_id, recency, {elapsed_days_sql("last_purchase", "TIMESTAMP '2025-07-01'")} AS recency_at_reference,
           frequency, total_value AS monetary
    FROM {measures(TRANSACTIONS)}"""

RFM_EXTENDED = (
    f"SELECT customer_id, {', '.join(EXTENDED_RFM)} FROM {measures(TRANSACTIONS)}"
)

LIFETIME_VALUE = (
    f"SELECT customer_id, lifespan_days, total_value, clv FROM {measures(TRANSACTIONS)}"
)

CUSTOMER_VALUE = f"""
    SELECT customer_id, recency, frequency, total_value, avg_value, std_value, lifespan_days, clv
    FROM {measures(TRANSACTIONS)}"""

CLV_BACKTEST = f"""
    SELECT customer_id, {elapsed_days_sql("last_purchase", "TIMESTAMP '2025-01-01'")} AS recency, {", ".join(VALUE_FEATURES[1:])},
           coalesce(spent, 0) AS actual_value, avg(abs(clv - coalesce(spent, 0))) OVER () AS mean_absolute_error
    FROM {measures(f"(SELECT * FROM {TRANSACTIONS} WHERE year(transaction_date) < 2025)")}
    LEFT JOIN (SELECT customer_id, sum(total_value) AS spent FROM {TRANSACTIONS}
               WHERE year(transaction_date) = 2025 GROUP BY customer_id) USING (customer_id)"""

HIGH_VALUE_CUSTOMERS = f"""
    SELECT *, quantile_cont(frequency::DOUBLE, 0.75) OVER () AS frequency_cutoff,
              quantile_cont(monetary, 0.75) OVER () AS monetary_cutoff
    FROM (SELECT customer_id, count(transaction_id) AS frequency, {rounded_sum_sql("total_value")}::DOUBLE AS monetary
          FROM {TRANSACTIONS} WHERE customer_id IS NOT NULL GROUP BY customer_id)
    QUALIFY frequency >= frequency_cutoff AND monetary >= monetary_cutoff"""

RFM_MONTHLY_HISTORY = f"""
    SELECT strftime(month, '%Y-%m') AS snapshot_month, customer_id,
           {elapsed_days_sql("max(transaction_date)", "month + INTERVAL 1 MONTH")} AS recency,
           count(transaction_id) AS frequency, coalesce(sum(total_value), 0) AS monetary
    FROM (SELECT DISTINCT date_trunc('month', transaction_date) AS month FROM shop_transactions)
    JOIN {TRANSACTIONS} ON transaction_date < month + INTERVAL 1 MONTH
    WHERE customer_id IS NOT NULL GROUP BY month, customer_id"""

TIME_FEATURES = f"""
    SELECT *, year(transaction_date)::INT AS sale_year, month(transaction_date)::INT AS sale_month,
              isodow(transaction_date)::INT - 1 AS day_of_week, quarter(transaction_date)::INT AS sale_quarter
    FROM {TRANSACTIONS}"""

CATEGORY_PREFERENCES = f"SELECT * FROM {build_preferences_sql(TRANSACTIONS)}"

PREFERENCE_FEATURES = f"SELECT * FROM {build_preference_features_sql(TRANSACTIONS)}"

COMPLETE_VALUE_FEATURES = f"""
    SELECT customer_id, {", ".join(VALUE_FEATURES)}
    FROM (SELECT * REPLACE (coalesce(std_value, 0) AS std_value) FROM {measures(INLIER_TRANSACTIONS)})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in VALUE_FEATURES)}"""

MISSING_VALUE_FEATURES = f"WITH measures AS {measures(INLIER_TRANSACTIONS)} " + " UNION ALL ".join(
    f"SELECT customer_id, '{name}' AS missing_feature FROM measures WHERE {name} IS NULL"
    for name in VALUE_FEATURES
    if name != "std_value"
)

ROBUSTLY_SCALED_FEATURES = f"""
    SELECT customer_id, {", ".join(f"{_robust_scale_sql(f'v.{name}')} AS {name}" for name in VALUE_FEATURES)}
    FROM ({COMPLETE_VALUE_FEATURES}) v"""

STANDARDIZED_FEATURES = f"""
    SELECT customer_id, {", ".join(f"{_standardize_sql(f'v.{name}')} AS {name}" for name in VALUE_FEATURES)}
    FROM ({COMPLETE_VALUE_FEATURES}) v"""

VALUE_POINTS = f"(SELECT customer_id, [{', '.join(VALUE_FEATURES)}] AS vector FROM ({STANDARDIZED_FEATURES}))"
