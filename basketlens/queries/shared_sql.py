"""DuckDB subqueries shared by the reference SQL modules.

All ``*_sql`` modules favour readability over performance. They expect
the shop tables to be registered as views with the same names.
"""

TRANSACTIONS = """(
    SELECT transaction_id, customer_id, product_id, transaction_date, quantity,
           CASE WHEN isfinite(total_value) THEN total_value END AS total_value,
           CASE WHEN isfinite(price) THEN price END AS price
    FROM shop_transactions
)"""

PRODUCTS = """(
    SELECT product_id, product_name, category, CASE WHEN isfinite(price) THEN price END AS product_price
    FROM shop_products
)"""

WITH_PRODUCTS = f"(SELECT * FROM {TRANSACTIONS} JOIN {PRODUCTS} USING (product_id))"

WIDE_SALES = f"""(
    SELECT * FROM {TRANSACTIONS} JOIN shop_customers USING (customer_id) JOIN {PRODUCTS} USING (product_id)
)"""


def elapsed_days_sql(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded down."""
    elapsed_micros = f"(epoch_us({end}) - epoch_us({start}))"
    micros_per_day = 86_400_000_000
    return f"({elapsed_micros} // {micros_per_day} - ({elapsed_micros} % {micros_per_day} < 0)::INT)"


def rounded_sum_sql(amount: str) -> str:
    """Return SQL for the exact decimal sum of an amount, rounded to cents."""
    return f"round(coalesce(sum(({amount})::DECIMAL(38, 8)), 0), 2)"


def build_iqr_bounds_sql(source: str, column: str) -> str:
    """Return a single-row subquery with a column's quartiles and IQR outlier bounds."""
    return f"""(
        SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT quantile_cont({column}::DOUBLE, 0.25) AS q1, quantile_cont({column}::DOUBLE, 0.75) AS q3
              FROM {source})
    )"""


def is_inlier_sql(source: str) -> str:
    """Return a SQL predicate checking that ``total_value`` and ``quantity`` are within the source's IQR bounds."""
    return " AND ".join(
        f"""{column} BETWEEN (SELECT lower_fence FROM {build_iqr_bounds_sql(source, column)})
                         AND (SELECT upper_fence FROM {build_iqr_bounds_sql(source, column)})"""
        for column in ("total_value", "quantity")
    )


INLIER_TRANSACTIONS = (
    f"(SELECT * FROM {TRANSACTIONS} WHERE {is_inlier_sql(TRANSACTIONS)})"
)


def text(column: str) -> str:
    """Return SQL that replaces missing-value markers in a string column with null."""
    return f"CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN') THEN {column} END"


def number(column: str) -> str:
    """Return SQL that parses a column as a double, or null if missing or invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                      AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a column as a timestamp, or null if missing or invalid."""
    pattern = (
        r" *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)? *"
    )
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND trim({column}) NOT LIKE '0000%'
                    THEN try_cast(trim({column}) AS TIMESTAMP) END"""
