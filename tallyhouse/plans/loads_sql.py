"""DuckDB reference queries for the expected results of the jobs in `loads`."""

from tallyhouse.plans.shared_sql import (
    ITEMS_CTE,
    LOADED_MODEL_CTE,
    MESSAGES_CTE,
    RECORDS_CTE,
    VALID_CHANGES_CTE,
)

_TABLE_SIZES_CTE = f"""{LOADED_MODEL_CTE},
    sizes (table_name, row_count, max_id) AS (
        SELECT 'region', count(*), max(region_id) FROM new_region
        UNION ALL SELECT 'country', count(*), max(country_id) FROM new_country
        UNION ALL SELECT 'customer', count(*), max(customer_id) FROM new_customer
        UNION ALL SELECT 'productcategory', count(*), max(category_id) FROM new_category
        UNION ALL SELECT 'product', count(*), max(product_id) FROM new_product
        UNION ALL SELECT 'orderdetail', count(*), max(order_id) FROM new_lines
    )"""

SCAN_EXPORT = f"WITH {RECORDS_CTE} SELECT * FROM records"

PARSE_EXPORT_ITEMS = f"""
    WITH {ITEMS_CTE}
    SELECT file_id, line_no, item_no, customer_name, product_name, category_name, category_description,
           unit_price, quantity_ordered, order_date
    FROM good"""

BUILD_REGION = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_region"
BUILD_COUNTRY = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_country"
BUILD_CUSTOMER = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_customer"
BUILD_CATEGORY = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_category"
BUILD_PRODUCT = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_product"
BUILD_ORDERDETAIL = f"WITH {LOADED_MODEL_CTE} SELECT * FROM new_lines"

NORMALIZE_EXPORT = f"WITH {_TABLE_SIZES_CTE} SELECT * FROM sizes UNION ALL SELECT 'rejects', count(reason), NULL FROM items"

RESUME_STOPPED_LOAD = f"""
    WITH {_TABLE_SIZES_CTE}
    SELECT *, CASE WHEN table_name IN ('region', 'country', 'customer') THEN 1 ELSE 2 END AS committed_in_run
    FROM sizes"""

EXPORT_TO_REPORTS = f"""
    WITH {LOADED_MODEL_CTE},
    totals AS (
        SELECT region_name AS Region, country_name AS Country,
               round(sum(quantity_ordered * unit_price::DECIMAL(28, 2)))::DOUBLE AS CountryTotal
        FROM new_lines JOIN new_product USING (product_id) JOIN new_customer USING (customer_id)
        JOIN new_country USING (country_id) JOIN new_region USING (region_id)
        GROUP BY 1, 2
    )
    SELECT *, dense_rank() OVER (PARTITION BY Region ORDER BY CountryTotal DESC) AS CountryRegionalRank
    FROM totals ORDER BY Region, CountryRegionalRank, Country"""

APPEND_EXPORT_LOAD = f"""
    WITH {_TABLE_SIZES_CTE},
    held (table_name, stored_name, rows_before, highest) AS (
        SELECT 'region', 'dim_region', count(*), max(region_id) FROM dim_region
        UNION ALL SELECT 'country', 'dim_country', count(*), max(country_id) FROM dim_country
        UNION ALL SELECT 'customer', 'dim_customer', count(*), max(customer_id) FROM dim_customer
        UNION ALL SELECT 'productcategory', 'dim_category', count(*), max(category_id) FROM dim_category
        UNION ALL SELECT 'product', 'dim_product', count(*), max(product_id) FROM dim_product
        UNION ALL SELECT 'orderdetail', 'order_detail', count(*), max(order_id) FROM order_detail
    )
    SELECT stored_name AS table_name, rows_before, rows_before + row_count AS rows_after,
           CASE WHEN row_count > 0 THEN coalesce(highest, 0) + 1 END AS first_new_id,
           coalesce(highest, 0) + max_id AS last_new_id
    FROM held JOIN sizes USING (table_name)"""

MERGE_EXPORT_INTO_MODEL = f"""
    WITH {ITEMS_CTE},
    known_customers AS (
        SELECT first_name || ' ' || last_name AS full_name, max(customer_id) AS customer_id
        FROM dim_customer GROUP BY 1
    ),
    all_customers AS (
        SELECT * FROM known_customers
        UNION ALL
        SELECT full_name,
               (SELECT coalesce(max(customer_id), 0) FROM dim_customer) + row_number() OVER (ORDER BY full_name)
        FROM (SELECT full_name FROM people EXCEPT SELECT full_name FROM known_customers)
    ),
    all_products AS (
        SELECT product_name, max(product_id) AS product_id FROM dim_product GROUP BY 1
        UNION ALL
        SELECT product_name,
               (SELECT coalesce(max(product_id), 0) FROM dim_product) + row_number() OVER (ORDER BY product_name)
        FROM (SELECT product_name FROM good EXCEPT SELECT product_name FROM dim_product)
    )
    SELECT (SELECT coalesce(max(order_id), 0) FROM order_detail)
               + row_number() OVER (ORDER BY customer_id, file_id, line_no, item_no) AS order_id,
           customer_id, product_id, order_date, quantity_ordered
    FROM good JOIN people USING (file_id, line_no)
    JOIN all_customers USING (full_name) JOIN all_products USING (product_name)"""

REFRESH_MODEL_AND_REPORTS = f"""
    WITH {ITEMS_CTE}, {MESSAGES_CTE}, {VALID_CHANGES_CTE},
    changed_customers AS (
        SELECT customer_id, first_name || ' ' || last_name AS full_name, country_id
        FROM dim_customer ANTI JOIN valid_changes USING (customer_id)
        UNION ALL
        SELECT customer_id, first_name || ' ' || last_name, country_id FROM valid_changes
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    all_countries AS (
        SELECT country_id, country_name FROM dim_country
        UNION ALL
        SELECT (SELECT coalesce(max(country_id), 0) FROM dim_country) + row_number() OVER (ORDER BY country), country
        FROM (SELECT country FROM records EXCEPT SELECT country_name FROM dim_country)
    ),
    all_customers AS (
        SELECT * FROM changed_customers
        UNION ALL
        SELECT (SELECT coalesce(max(customer_id), 0) FROM changed_customers) + row_number() OVER (ORDER BY full_name),
               full_name, (SELECT max(country_id) FROM all_countries WHERE country_name = country)
        FROM (SELECT full_name, last(country ORDER BY file_id, line_no) AS country
              FROM people ANTI JOIN changed_customers USING (full_name) GROUP BY 1)
    ),
    all_products AS (
        SELECT product_id, product_name, unit_price FROM dim_product
        UNION ALL
        SELECT (SELECT coalesce(max(product_id), 0) FROM dim_product) + row_number() OVER (ORDER BY product_name),
               product_name, last(unit_price ORDER BY file_id, line_no, item_no)
        FROM good ANTI JOIN dim_product USING (product_name) GROUP BY product_name
    ),
    all_lines AS (
        SELECT * EXCLUDE (order_id) FROM order_detail ANTI JOIN winners USING (order_id)
        UNION ALL SELECT * EXCLUDE (order_id) FROM standing
        UNION ALL
        SELECT customer_id, product_id, order_date, quantity_ordered
        FROM good JOIN people USING (file_id, line_no)
        JOIN (SELECT full_name, max(customer_id) AS customer_id FROM all_customers GROUP BY 1) USING (full_name)
        JOIN (SELECT product_name, max(product_id) AS product_id FROM all_products GROUP BY 1) USING (product_name)
    ),
    sides (is_after, country_name, order_year, amount) AS (
        SELECT false, country_name, year(order_date)::INT, quantity_ordered * unit_price::DECIMAL(28, 2)
        FROM order_detail LEFT JOIN dim_product USING (product_id)
        LEFT JOIN dim_customer USING (customer_id) LEFT JOIN dim_country USING (country_id)
        UNION ALL
        SELECT true, country_name, year(order_date)::INT, quantity_ordered * unit_price::DECIMAL(28, 2)
        FROM all_lines LEFT JOIN all_products USING (product_id)
        LEFT JOIN all_customers USING (customer_id) LEFT JOIN all_countries USING (country_id)
    )
    SELECT country_name, order_year,
           count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
           coalesce(sum(amount) FILTER (NOT is_after), 0)::DOUBLE AS revenue_before,
           coalesce(sum(amount) FILTER (is_after), 0)::DOUBLE AS revenue_after
    FROM sides GROUP BY 1, 2"""
