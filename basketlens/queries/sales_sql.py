"""DuckDB reference SQL for the sales queries."""

from basketlens.queries.shared_sql import (
    TRANSACTIONS,
    WIDE_SALES,
    WITH_PRODUCTS,
    rounded_sum_sql,
)

SALES_METRICS = f"""
    WITH sales AS {WIDE_SALES}
    SELECT 'total_sales' AS metric, '' AS group_label, coalesce(sum(total_value), 0) AS amount FROM sales
    UNION ALL SELECT 'total_customers', '', count(DISTINCT customer_id) FROM sales
    UNION ALL SELECT 'avg_order_value', '', avg(total_value) FROM sales
    UNION ALL SELECT 'total_products', '', count(DISTINCT product_id) FROM sales
    UNION ALL SELECT 'top_categories', category, coalesce(sum(total_value), 0)
              FROM sales WHERE category IS NOT NULL GROUP BY category
    UNION ALL SELECT 'sales_by_month', strftime(transaction_date, '%Y-%m') AS month, coalesce(sum(total_value), 0)
              FROM sales WHERE transaction_date IS NOT NULL GROUP BY month"""

EXACT_MONTHLY_TOTALS = f"""
    SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE month END AS sales_month,
           coalesce(sum(total_value), 0) AS revenue,
           count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS products_sold
    FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM {WIDE_SALES})
    GROUP BY ROLLUP (month)
    HAVING sales_month IS NOT NULL"""

TRANSACTIONS_WITH_PRODUCTS = f"SELECT * FROM {WITH_PRODUCTS}"

TOP_CATEGORIES = f"""
    SELECT category, coalesce(sum(total_value), 0) AS revenue,
           row_number() OVER (ORDER BY {rounded_sum_sql("total_value")} DESC, category)::INT AS category_rank
    FROM {WIDE_SALES} WHERE category IS NOT NULL GROUP BY category"""

MONTHLY_TREND = f"""
    SELECT strftime(transaction_date, '%Y-%m') AS sales_month, coalesce(sum(total_value), 0) AS revenue
    FROM {TRANSACTIONS} WHERE transaction_date IS NOT NULL GROUP BY sales_month"""

CATEGORY_SHARE = f"""
    SELECT category, coalesce(sum(total_value), 0) AS revenue,
           revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
    FROM {WITH_PRODUCTS} WHERE category IS NOT NULL GROUP BY category"""

CUSTOMERS_BY_REGION = """
    SELECT region, count(*) AS customer_rows, row_number() OVER (ORDER BY count(*) DESC, region)::INT AS region_rank
    FROM shop_customers WHERE region IS NOT NULL GROUP BY region"""

ORDER_VALUE_HISTOGRAM = f"""
    WITH extent AS (
        SELECT CASE WHEN min(total_value) = max(total_value) THEN 0.5 ELSE 0 END AS margin,
               min(total_value) - margin AS low, max(total_value) + margin AS high
        FROM {TRANSACTIONS}
    ), bins AS (
        SELECT range::INT AS bin_no, low + bin_no * ((high - low) / 50) AS lower_edge,
               CASE WHEN bin_no = 49 THEN high ELSE low + (bin_no + 1) * ((high - low) / 50) END AS upper_edge
        FROM extent, range(50) WHERE low IS NOT NULL
    )
    SELECT *, (SELECT count(*) FROM {TRANSACTIONS}
               WHERE total_value >= lower_edge AND (total_value < upper_edge OR bin_no = 49)) AS order_count
    FROM bins"""

CHART_POINTS = f"""
    SELECT 'monthly_trend' AS chart, sales_month AS point_label, revenue AS amount FROM ({MONTHLY_TREND})
    UNION ALL SELECT 'category_share', category, revenue FROM ({CATEGORY_SHARE})
    UNION ALL SELECT 'customers_by_region', region, customer_rows FROM ({CUSTOMERS_BY_REGION})
    UNION ALL SELECT 'order_value_histogram', bin_no::VARCHAR, order_count FROM ({ORDER_VALUE_HISTOGRAM})"""

PRODUCT_PERFORMANCE = f"""
    SELECT category, product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_value), 0) AS revenue,
           count(DISTINCT customer_id) AS buyers,
           rank() OVER (PARTITION BY category ORDER BY {rounded_sum_sql("total_value")} DESC)::INT AS rank_in_category
    FROM {WITH_PRODUCTS} WHERE category IS NOT NULL GROUP BY category, product_id"""

SEASONAL_SALES = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {grain}(transaction_date)::INT AS period_no, coalesce(sum(total_value), 0) AS revenue,
           rank() OVER (ORDER BY {rounded_sum_sql("total_value")} DESC)::INT AS period_rank
    FROM {TRANSACTIONS} WHERE transaction_date IS NOT NULL GROUP BY period_no"""
    for grain in ("month", "quarter")
)

CATEGORY_SEASONAL_DEMAND = f"""
    WITH sales AS (SELECT * FROM {WITH_PRODUCTS} WHERE category IS NOT NULL AND transaction_date IS NOT NULL)
    SELECT *, CASE WHEN avg(units) OVER year > 0 THEN units / avg(units) OVER year END AS seasonal_index
    FROM (SELECT category, range::INT AS month_no,
                 coalesce(sum(quantity) FILTER (month(transaction_date) = range), 0)::BIGINT AS units
          FROM sales, range(1, 13) GROUP BY category, range)
    WINDOW year AS (PARTITION BY category)"""

REGION_ORDER_VALUE = f"""
    SELECT region, count(*) AS order_count, avg(total_value) AS avg_order_value,
           row_number() OVER (ORDER BY round(avg(total_value), 6) DESC, region)::INT AS region_rank
    FROM {TRANSACTIONS} JOIN shop_customers USING (customer_id)
    WHERE region IS NOT NULL AND total_value IS NOT NULL GROUP BY region"""

CUSTOMER_DEMOGRAPHICS = f"""
    SELECT region, year(signup_date)::INT AS signup_year, count(*) AS customer_rows, count(lines) AS buyer_rows,
           coalesce(sum(paid), 0) AS spend
    FROM shop_customers
    LEFT JOIN (SELECT customer_id, count(*) AS lines, sum(total_value) AS paid FROM {TRANSACTIONS} GROUP BY customer_id)
        USING (customer_id)
    WHERE region IS NOT NULL AND signup_date IS NOT NULL GROUP BY region, signup_year"""
