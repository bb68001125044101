"""DuckDB reference queries for the jobs in `tables`."""

from tallyhouse.plans.shared_sql import (
    PRICED_LINES_CTE,
    MESSAGES_CTE,
    VALID_CHANGES_CTE,
    quarterly_totals_sql,
)
from tallyhouse.schema import MODEL_TABLES

_MERGED_ORDERS_CTE = f"""{MESSAGES_CTE},
    merged AS (
        SELECT * FROM order_detail WHERE order_id NOT IN (SELECT order_id FROM winners)
        UNION ALL SELECT * FROM standing
    )"""

CREATE_TABLE = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column_no} AS column_no,
           replace(replace(lower(typeof(min({column}))), 'varchar', 'string'), 'integer', 'int') AS data_type,
           count(*) AS row_count
    FROM {table.name}"""
    for table in MODEL_TABLES
    for column_no, column in enumerate(table.columns, start=1)
)

REPLACE_TABLE = """
    WITH judged AS (
        SELECT *, customer_id IN (SELECT customer_id FROM dim_customer)
                  AND product_id IN (SELECT product_id FROM dim_product) AS kept
        FROM order_detail
    )
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS rows_before,
           count(*) FILTER (kept) AS rows_after,
           coalesce(sum(quantity_ordered) FILTER (kept), 0)::BIGINT AS quantity_after
    FROM judged GROUP BY 1"""

APPEND_TABLE = f"""
    WITH {MESSAGES_CTE}
    SELECT (SELECT coalesce(max(order_id), 0) FROM order_detail)
               + row_number() OVER (ORDER BY customer_id, feed_id) AS order_id,
           customer_id, product_id, sold_at::DATE AS order_date, quantity_ordered
    FROM sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
      AND sold_at IS NOT NULL AND quantity_ordered IS NOT NULL"""

SCAN_TABLE = """
    SELECT order_id, customer_id, year(order_date)::INT AS order_year, 'Q' || quarter(order_date) AS order_quarter,
           (quantity_ordered * unit_price::DECIMAL(28, 2))::DOUBLE AS amount
    FROM order_detail LEFT JOIN dim_product USING (product_id)"""

YEARLY_CATEGORY_SALES = f"""
    WITH {PRICED_LINES_CTE}
    SELECT category_name, year(order_date)::INT AS order_year, count(*) AS line_count,
           count(DISTINCT customer_id) AS buyers, sum(amount)::DOUBLE AS revenue
    FROM by_category WHERE quantity_ordered >= 1 GROUP BY 1, 2"""

LOOKUP_CUSTOMER = """
    SELECT first_name || ' ' || last_name AS full_name, max(customer_id) AS customer_id, count(*) AS id_count
    FROM dim_customer GROUP BY 1"""

LOOKUP_PRODUCT = """
    SELECT product_name, product_id, unit_price, count(*) OVER (PARTITION BY product_name) AS id_count
    FROM dim_product QUALIFY product_id = max(product_id) OVER (PARTITION BY product_name)"""

LOOKUP_REGION_COUNTRY_CATEGORY = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS kind, {dimension}_name AS name, max({dimension}_id) AS resolved_id, count(*) AS id_count
    FROM dim_{dimension} GROUP BY 2"""
    for dimension in ("region", "country", "category")
)

UPSERT_ORDER_FEED = f"WITH {_MERGED_ORDERS_CTE} SELECT * FROM merged"

REFRESH_QUARTERLY_SALES = f"WITH {_MERGED_ORDERS_CTE} {quarterly_totals_sql('merged')}"

CUSTOMER_ADDRESS_HISTORY = f"""
    WITH {VALID_CHANGES_CTE},
    states AS (
        SELECT customer_id, address, city, country_id, changed_at AS valid_from FROM valid_changes
        QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, changed_at)
        UNION ALL SELECT customer_id, address, city, country_id, NULL FROM dim_customer
    ),
    moves AS (
        SELECT * FROM states
        QUALIFY (address, city, country_id) IS DISTINCT FROM
            lag((address, city, country_id)) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    )
    SELECT customer_id, (row_number() OVER timeline)::INT AS version_no, address, city, country_id, valid_from,
           lead(valid_from) OVER timeline AS valid_to
    FROM moves WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

SALES_BY_COUNTRY_AS_OF = f"""
    WITH {MESSAGES_CTE}, {VALID_CHANGES_CTE},
    located AS (
        SELECT sold_at, quantity_ordered * unit_price::DECIMAL(28, 2) AS amount,
               coalesce(
                   (SELECT last(c.country_id ORDER BY c.changed_at, c.change_id) FROM valid_changes c
                    WHERE c.customer_id = s.customer_id AND c.changed_at <= s.sold_at),
                   (SELECT c.country_id FROM dim_customer c WHERE c.customer_id = s.customer_id)
               ) AS country_id
        FROM sales s JOIN dim_product USING (product_id)
        WHERE sold_at IS NOT NULL AND quantity_ordered IS NOT NULL
    )
    SELECT date_trunc('month', sold_at)::DATE AS sale_month, country_name, count(*) AS line_count,
           sum(amount)::DOUBLE AS revenue
    FROM located LEFT JOIN dim_country USING (country_id) GROUP BY 1, 2"""
