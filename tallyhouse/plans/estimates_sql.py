"""DuckDB reference queries for the exact values that the jobs in `estimates` approximate."""

from tallyhouse.plans.shared_sql import PRICED_LINES_CTE

FORECAST_LINEAR_TREND = """
    WITH dated AS (
        SELECT product_id, quantity_ordered,
               date_diff('month', min(order_date) OVER (PARTITION BY product_id), order_date) AS x,
               date_diff('month', min(order_date) OVER (PARTITION BY product_id), max(order_date) OVER ()) AS last_x
        FROM order_detail
    ),
    series AS (
        SELECT product_id, x, coalesce(sum(quantity_ordered), 0) AS y
        FROM (SELECT product_id, unnest(range(max(last_x) + 1)) AS x FROM dated GROUP BY product_id)
        LEFT JOIN dated USING (product_id, x) GROUP BY 1, 2
    )
    SELECT product_id, count(*)::INT AS month_count,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
           intercept + slope * count(*) AS next_month_units
    FROM series GROUP BY 1"""

EXACT_DISTINCT_BUYERS = f"""
    WITH {PRICED_LINES_CTE}
    SELECT category_name, period, count(*) AS line_count, count(DISTINCT customer_id) AS buyers
    FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
          FROM by_category)
    GROUP BY 1, 2"""

SORTED_AMOUNTS = f"""
    WITH {PRICED_LINES_CTE}
    SELECT country_name, year(order_date) AS order_year, list(amount::DOUBLE ORDER BY amount) AS amounts
    FROM by_country GROUP BY 1, 2"""

EXACT_PRODUCT_LINES = """
    SELECT order_year, product_id, count(*) AS line_count,
           (sum(count(*)) OVER (PARTITION BY order_year))::BIGINT AS year_lines
    FROM (SELECT *, year(order_date) AS order_year FROM order_detail) GROUP BY 1, 2"""

EXACT_SIMILAR_CUSTOMERS = """
    WITH ranges AS (
        SELECT *, count(*) OVER (PARTITION BY customer_id) AS n
        FROM (SELECT DISTINCT customer_id, product_id FROM order_detail WHERE quantity_ordered > 0)
        QUALIFY n >= 10
    )
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM ranges a JOIN ranges b USING (product_id) WHERE a.customer_id < b.customer_id
    GROUP BY a.customer_id, b.customer_id, a.n, b.n HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))"""
