"""DuckDB reference SQL for the end-to-end jobs, composed from each step's SQL with substituted input tables."""

from basketlens.queries import features_sql, loading_sql, quality_sql, sales_sql
from basketlens.queries.shared_sql import is_inlier_sql


def _unpivot_report_sql(report_name: str, sql: str, *keys: str) -> str:
    detail_expr = keys[1] if len(keys) > 1 else "''"
    return f"""
        SELECT * FROM (
            SELECT '{report_name}' AS report, {keys[0]}::VARCHAR AS subject, {detail_expr}::VARCHAR AS detail,
                   COLUMNS(* EXCLUDE ({", ".join(keys)}))::DOUBLE
            FROM ({sql.replace("shop_transactions", "prepared")})
        ) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (report, subject, detail))))"""


_PREPARATION_COUNTS = """
    SELECT 'transactions' AS table_name, count(*) AS input_rows, count(*) FILTER (filled_fields > 0) AS filled_rows,
           (SELECT count(*) FROM prepared) AS kept_rows
    FROM gapless"""

EXPLORATION_FIGURES = f"""
    WITH gapless AS MATERIALIZED ({quality_sql.IMPUTED_TRANSACTIONS}),
    prepared AS MATERIALIZED (SELECT * FROM gapless WHERE {is_inlier_sql("gapless")})
    """ + " UNION ALL ".join(
    [
        _unpivot_report_sql(
            "univariate_profile", quality_sql.UNIVARIATE_PROFILE, "column_name"
        ),
        _unpivot_report_sql(
            "bivariate_profile", quality_sql.BIVARIATE_PROFILE, "column_a", "column_b"
        ),
        _unpivot_report_sql(
            "customer_demographics",
            sales_sql.CUSTOMER_DEMOGRAPHICS,
            "region",
            "signup_year",
        ),
        _unpivot_report_sql(
            "high_value_customers", features_sql.HIGH_VALUE_CUSTOMERS, "customer_id"
        ),
        _unpivot_report_sql(
            "product_performance",
            sales_sql.PRODUCT_PERFORMANCE,
            "category",
            "product_id",
        ),
        _unpivot_report_sql(
            "seasonal_sales", sales_sql.SEASONAL_SALES, "grain", "period_no"
        ),
        _unpivot_report_sql(
            "region_order_value", sales_sql.REGION_ORDER_VALUE, "region"
        ),
        _unpivot_report_sql("preparation", _PREPARATION_COUNTS, "table_name"),
    ]
)

_METRICS_AFTER = sales_sql.SALES_METRICS.replace(
    "shop_transactions", "all_sales"
).replace("shop_customers", "merged")

REFRESHED_METRICS = f"""
    WITH rejected AS (
        SELECT batch_id FROM ({loading_sql.DATE_VALIDATION} UNION ALL {loading_sql.NUMBER_VALIDATION})
        WHERE NOT is_valid
    ),
    accepted AS (SELECT * FROM staged_customers ANTI JOIN rejected USING (batch_id)),
    merged AS ({loading_sql.MERGED_CUSTOMERS.replace("staged_customers", "accepted")}),
    all_sales AS (
        SELECT * FROM shop_transactions
        UNION ALL BY NAME
        SELECT * FROM ({loading_sql.TYPED_TRANSACTIONS}) ANTI JOIN rejected USING (batch_id)
    )
    SELECT metric, group_label, earlier.amount AS amount_before, later.amount AS amount_after
    FROM ({sales_sql.SALES_METRICS}) earlier FULL JOIN ({_METRICS_AFTER}) later USING (metric, group_label)"""
