"""DuckDB reference SQL for the loading queries."""

from basketlens.queries.shared_sql import (
    WIDE_SALES,
    is_inlier_sql,
    number,
    text,
    parse_timestamp_sql,
)


def _build_parse_outcomes_sql(table: str, column: str, parse_expr: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, record_id, batch_id, {column} AS raw_text, {parse_expr} AS parsed,
               CASE WHEN {text(column)} IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'invalid' ELSE 'valid' END
                   AS outcome
        FROM {table}"""


def _build_validation_report_sql(outcomes_sql: str) -> str:
    return f"""
        SELECT batch_id, column_name, count(*) AS record_count,
               count(*) FILTER (outcome = 'missing') AS missing_count,
               count(*) FILTER (outcome = 'invalid') AS invalid_count, invalid_count = 0 AS is_valid
        FROM ({outcomes_sql}) GROUP BY batch_id, column_name"""


_SIGNUP_DATE_OUTCOMES = _build_parse_outcomes_sql(
    "staged_customers", "signup_date", parse_timestamp_sql("signup_date")
)
_SALE_DATE_OUTCOMES = _build_parse_outcomes_sql(
    "staged_transactions", "transaction_date", parse_timestamp_sql("transaction_date")
)
_NUMERIC_OUTCOMES = " UNION ALL ".join(
    _build_parse_outcomes_sql("staged_transactions", column, number(column))
    for column in ("quantity", "total_value", "price")
)

PARSED_DATES = f"""
    SELECT column_name, record_id, parsed AS parsed_at, outcome FROM ({_SIGNUP_DATE_OUTCOMES} UNION ALL {_SALE_DATE_OUTCOMES})"""

DATE_VALIDATION = _build_validation_report_sql(
    f"{_SIGNUP_DATE_OUTCOMES} UNION ALL {_SALE_DATE_OUTCOMES}"
)

NUMBER_VALIDATION = _build_validation_report_sql(_NUMERIC_OUTCOMES)

INVALID_VALUES = f"""
    SELECT record_id, column_name, batch_id, raw_text FROM ({_SALE_DATE_OUTCOMES}) WHERE outcome = 'invalid'
    UNION ALL
    SELECT record_id, column_name, batch_id, raw_text FROM ({_NUMERIC_OUTCOMES}) WHERE outcome = 'invalid'"""

TYPED_TRANSACTIONS = f"""
    SELECT record_id, batch_id, {text("transaction_id")} AS transaction_id, {text("customer_id")} AS customer_id,
           {text("product_id")} AS product_id, {parse_timestamp_sql("transaction_date")} AS transaction_date,
           {number("quantity")} AS quantity, {number("total_value")} AS total_value, {number("price")} AS price
    FROM staged_transactions"""

CLEAN_TRANSACTIONS = f"""
    WITH rejected AS (
        SELECT batch_id FROM ({DATE_VALIDATION} UNION ALL {NUMBER_VALIDATION}) WHERE NOT is_valid
    ), pool AS (
        SELECT * FROM ({TYPED_TRANSACTIONS}) WHERE batch_id NOT IN (SELECT batch_id FROM rejected)
    )
    SELECT * FROM pool WHERE {is_inlier_sql("pool")}"""

MERGED_CUSTOMERS = f"""
    WITH winners AS (
        SELECT customer_id, {text("customer_name")} AS customer_name, {text("region")} AS region,
               {parse_timestamp_sql("signup_date")} AS signup_date
        FROM staged_customers
        WHERE {text("customer_id")} IS NOT NULL
          AND record_id NOT IN (SELECT record_id FROM ({_SIGNUP_DATE_OUTCOMES}) WHERE outcome = 'invalid')
        QUALIFY record_id = max(record_id) OVER (PARTITION BY customer_id)
    )
    SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM shop_customers) THEN 'updated' ELSE 'inserted' END
                  AS change_kind
    FROM winners
    UNION ALL
    SELECT *, 'kept' FROM shop_customers ANTI JOIN winners USING (customer_id)"""

EXPORTED_SALES = f"""
    SELECT * REPLACE (
        nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
        nullif(product_id, '') AS product_id, nullif(customer_name, '') AS customer_name, nullif(region, '') AS region,
        nullif(product_name, '') AS product_name, nullif(category, '') AS category
    )
    FROM {WIDE_SALES}"""
