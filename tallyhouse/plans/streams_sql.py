"""DuckDB reference queries for the results of the jobs in `streams` once all input has arrived."""

from tallyhouse.plans.shared_sql import (
    ORDER_GAPS_CTE,
    ITEMS_CTE,
    MESSAGES_CTE,
    VALID_CHANGES_CTE,
    quarterly_top_customers_sql,
)

STREAM_EXPORT_INGEST = f"""
    WITH {ITEMS_CTE}
    SELECT file_id, count(amount) AS good_items, count(i.reason) AS bad_items,
           coalesce(sum(amount), 0)::DOUBLE AS stated_revenue,
           min(g.order_date) AS first_order_date, max(g.order_date) AS last_order_date
    FROM items i LEFT JOIN good g USING (file_id, line_no, item_no) GROUP BY 1"""

STREAM_ORDER_INGEST = f"""
    WITH {MESSAGES_CTE}
    SELECT feed_id, order_id,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN change_kind = 'new' AND is_late THEN 'late'
                ELSE 'on_time' END AS status
    FROM messages"""

STREAM_CUSTOMER_UPSERT = f"""
    WITH {VALID_CHANGES_CTE}
    SELECT * FROM dim_customer ANTI JOIN valid_changes USING (customer_id)
    UNION ALL
    SELECT customer_id, first_name, last_name, address, city, country_id FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1"""

STREAM_DAILY_REGION_SALES = f"""
    WITH {MESSAGES_CTE}
    SELECT sold_at::DATE AS sale_date, region_name, count(*) AS line_count,
           sum(quantity_ordered * unit_price::DECIMAL(28, 2))::DOUBLE AS revenue
    FROM sales JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
    JOIN dim_country USING (country_id) JOIN dim_region USING (region_id)
    WHERE NOT is_late AND quantity_ordered IS NOT NULL GROUP BY 1, 2"""

STREAM_TOP_CUSTOMERS = f"WITH {MESSAGES_CTE} {quarterly_top_customers_sql('standing')}"

STREAM_LONGEST_ORDER_GAP = f"WITH {ORDER_GAPS_CTE} SELECT * FROM gaps"

STREAM_STORE_VISITS = f"""
    WITH {MESSAGES_CTE},
    marked AS (
        SELECT *, sold_at > lag(sold_at) OVER (PARTITION BY store_id, customer_id ORDER BY sold_at)
                            + INTERVAL 30 MINUTE AS opens
        FROM sales WHERE NOT is_late AND store_id IS NOT NULL AND customer_id IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id, customer_id ORDER BY sold_at) AS visit_no
        FROM marked
    )
    SELECT store_id, customer_id, min(sold_at) AS visit_start, max(sold_at) AS visit_end, count(*) AS line_count,
           coalesce(sum(quantity_ordered), 0)::BIGINT AS units
    FROM numbered GROUP BY store_id, customer_id, visit_no"""

STREAM_STORE_CONVERSION = f"""
    WITH {MESSAGES_CTE},
    tills AS (
        SELECT store_id, date_trunc('hour', sold_at) AS hour_start, count(DISTINCT customer_id) AS people
        FROM sales WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1, 2
    ),
    doors AS (
        SELECT store_id, date_trunc('hour', counted_at) AS hour_start, sum(visitors)::BIGINT AS entered
        FROM (SELECT DISTINCT * FROM door_counts)
        WHERE store_id IS NOT NULL AND counted_at IS NOT NULL AND visitors >= 0 GROUP BY 1, 2
    )
    SELECT store_id, hour_start, coalesce(people, 0) AS buyers, coalesce(entered, 0) AS footfall,
           CASE WHEN footfall > 0 THEN buyers / footfall END AS "conversion"
    FROM tills FULL JOIN doors USING (store_id, hour_start)"""
