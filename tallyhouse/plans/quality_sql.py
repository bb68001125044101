"""DuckDB reference queries for the jobs in `quality`."""

from tallyhouse.plans.shared_sql import ITEMS_CTE, normalize_text_sql
from tallyhouse.schema import FEED_TABLES, MODEL_TABLES

_NORMALIZED_CUSTOMERS_CTE = f"""
    comparable AS MATERIALIZED (
        SELECT customer_id, country_id, {normalize_text_sql("city")} AS city, {normalize_text_sql("address")} AS address,
               {normalize_text_sql("first_name || ' ' || last_name")} AS name
        FROM dim_customer
    )"""

VALIDATE_EXPORT_FILES = f"""
    WITH {ITEMS_CTE},
    first_faults AS (
        SELECT * FROM items WHERE reason IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no, item_no) = 1
    )
    SELECT f.file_id,
           (SELECT count(*) FROM records r WHERE r.file_id = f.file_id) AS record_count,
           (SELECT count(*) FROM items i WHERE i.file_id = f.file_id) AS item_count,
           (SELECT count(i.reason) FROM items i WHERE i.file_id = f.file_id) AS bad_item_count,
           reason IS NULL AS accepted, line_no AS bad_line_no, item_no AS bad_item_no, reason, bad_value
    FROM (SELECT DISTINCT file_id FROM export_lines) f LEFT JOIN first_faults USING (file_id)"""

QUARANTINE_EXPORT_ITEMS = f"""
    WITH {ITEMS_CTE}
    SELECT file_id, line_no, item_no, product_name, reason, bad_value FROM items WHERE reason IS NOT NULL"""

UNKNOWN_EXPORT_NAMES = f"""
    WITH {ITEMS_CTE},
    mentions (kind, name, file_id, line_no) AS (
        SELECT 'region', region, file_id, line_no FROM people ANTI JOIN dim_region ON region = region_name
        UNION ALL SELECT 'country', country, file_id, line_no FROM people
            ANTI JOIN dim_country ON country = country_name
        UNION ALL SELECT 'customer', full_name, file_id, line_no FROM people
            ANTI JOIN dim_customer c ON full_name = c.first_name || ' ' || c.last_name
        UNION ALL SELECT 'category', category_name, file_id, line_no FROM good
            ANTI JOIN dim_category USING (category_name)
        UNION ALL SELECT 'product', product_name, file_id, line_no FROM good
            ANTI JOIN dim_product USING (product_name)
    )
    SELECT kind, name, count(*) AS occurrences, min(file_id) AS first_file_id,
           first(line_no ORDER BY file_id, line_no) AS first_line_no
    FROM mentions GROUP BY 1, 2"""

EXPORT_ATTRIBUTE_CONFLICTS = f"""
    WITH {ITEMS_CTE},
    claims (kind, name, said, file_id, line_no, item_no) AS (
        SELECT 'country_region', country, region, file_id, line_no, 0 FROM people
        UNION ALL SELECT 'customer_address', full_name, address, file_id, line_no, 0 FROM people
        UNION ALL SELECT 'category_description', category_name, category_description, file_id, line_no, item_no
            FROM good
        UNION ALL SELECT 'product_price', product_name, unit_price::VARCHAR, file_id, line_no, item_no FROM good
        UNION ALL SELECT 'product_category', product_name, category_name, file_id, line_no, item_no FROM good
    )
    SELECT kind, name, count(DISTINCT said) AS value_count, count(*) AS occurrences,
           first(said ORDER BY file_id, line_no, item_no) AS earliest_value,
           last(said ORDER BY file_id, line_no, item_no) AS latest_value
    FROM claims GROUP BY 1, 2 HAVING value_count > 1"""

RECONCILE_EXPORT_REVENUE = f"""
    WITH {ITEMS_CTE},
    totals AS (
        SELECT product_name, count(*) AS n, sum(amount) AS stated,
               sum(quantity_ordered)::BIGINT * max(unit_price)::DECIMAL(19, 2) AS loaded
        FROM good GROUP BY 1
    )
    SELECT product_name, n AS export_items, n AS loaded_lines, stated::DOUBLE AS export_revenue,
           loaded::DOUBLE AS loaded_revenue, (loaded - stated)::DOUBLE AS difference
    FROM totals"""

_FILLED_PRICES_CTE = f"""{ITEMS_CTE},
    usual AS (
        SELECT product_name, unit_price AS usual_price FROM good GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, unit_price) = 1
    ),
    held AS (SELECT product_name, arg_max(unit_price, product_id) AS stored_price FROM dim_product GROUP BY 1),
    filled AS (
        SELECT file_id, line_no, item_no, product_name, coalesce(usual_price, stored_price) AS unit_price,
               CASE WHEN usual_price IS NOT NULL THEN 'export' WHEN stored_price IS NOT NULL THEN 'stored'
                    ELSE 'none' END AS price_source
        FROM items LEFT JOIN usual USING (product_name) LEFT JOIN held USING (product_name)
        WHERE items.unit_price IS NULL AND category_name IS NOT NULL AND category_description IS NOT NULL
          AND quantity_ordered IS NOT NULL AND order_date IS NOT NULL
    )"""

FILL_MISSING_PRICES = f"WITH {_FILLED_PRICES_CTE} SELECT * FROM filled"

_LIST_AGG_EXPRS = ", ".join(
    f"string_agg({column}, ';' ORDER BY item_no)"
    for column in (
        "product_name",
        "category_name",
        "category_description",
        "price",
        "quantity_text",
        "date_text",
    )
)

CLEAN_EXPORT = f"""
    WITH {_FILLED_PRICES_CTE},
    firsts AS (
        SELECT file_id, line_no FROM export_lines SEMI JOIN records USING (file_id, line_no)
        QUALIFY row_number() OVER (PARTITION BY line_text ORDER BY file_id, line_no) = 1
    ),
    given AS (SELECT file_id, line_no, item_no, unit_price::TEXT AS new_price FROM filled WHERE abs(unit_price) < 1e12),
    mended AS (
        SELECT *, coalesce(new_price, price_text) AS price FROM items LEFT JOIN given USING (file_id, line_no, item_no)
        WHERE reason IS NULL OR new_price IS NOT NULL
    ),
    listed AS (
        SELECT file_id, line_no, concat_ws(chr(9), {_LIST_AGG_EXPRS}) AS lists,
               count(*) AS item_count, count(new_price) AS prices_filled
        FROM mended JOIN firsts USING (file_id, line_no) GROUP BY 1, 2
    ),
    remaining AS (SELECT *, {normalize_text_sql("country")} AS land FROM records JOIN listed USING (file_id, line_no)),
    spellings AS (
        SELECT land, country AS usual_country FROM remaining GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY land ORDER BY count(*) DESC, country) = 1
    ),
    regions AS (
        SELECT land, region AS usual_region FROM remaining GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY land ORDER BY count(*) DESC, region) = 1
    )
    SELECT file_id, line_no, concat_ws(chr(9), name, address, city, usual_country, usual_region, lists) AS line_text,
           item_count, prices_filled
    FROM remaining JOIN spellings USING (land) JOIN regions USING (land)"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{parent}_id' AS column_name, {parent}_id AS missing_id, count(*) AS row_count
    FROM {child} ANTI JOIN dim_{parent} USING ({parent}_id) WHERE {parent}_id IS NOT NULL GROUP BY 3"""
    for child, parent in (
        ("dim_country", "region"),
        ("dim_customer", "country"),
        ("dim_product", "category"),
        ("order_detail", "customer"),
        ("order_detail", "product"),
        ("order_feed", "customer"),
        ("order_feed", "product"),
        ("customer_feed", "country"),
    )
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, {table.key} AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows
    FROM {table.name} whole_row WHERE {table.key} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""
    for table in MODEL_TABLES + FEED_TABLES
)

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER ({column}::VARCHAR = '') AS empty_count
    FROM {table.name}"""
    for table in MODEL_TABLES + FEED_TABLES
    for column in table.columns
)

DUPLICATE_ORDER_LINES = """
    SELECT customer_id, product_id, order_date, quantity_ordered, count(*) AS line_count,
           min(order_id) AS first_order_id,
           ((count(*) - 1) * quantity_ordered * min(unit_price)::DECIMAL(19, 2))::DOUBLE AS surplus_revenue
    FROM order_detail LEFT JOIN dim_product USING (product_id) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

QUANTITY_OUTLIERS = """
    WITH fences AS (
        SELECT product_id, quantile_cont(quantity_ordered, 0.25) AS q1, quantile_cont(quantity_ordered, 0.75) AS q3,
               q3 + 3 * greatest(1, q3 - q1) AS upper_fence
        FROM order_detail WHERE quantity_ordered > 0 GROUP BY 1
    )
    SELECT order_id, product_id, quantity_ordered, upper_fence
    FROM order_detail JOIN fences USING (product_id) WHERE quantity_ordered > upper_fence"""

DEDUPE_CUSTOMERS = f"""
    WITH {_NORMALIZED_CUSTOMERS_CTE},
    grouped AS (
        SELECT customer_id, max(customer_id) OVER same AS survivor_id, count(*) OVER same AS group_size
        FROM comparable
        WINDOW same AS (
            PARTITION BY country_id, name, address, city, CASE WHEN name = '' OR address = '' THEN customer_id END
        )
    )
    SELECT customer_id, survivor_id, group_size, count(order_id) FILTER (customer_id <> survivor_id) AS lines_moved
    FROM grouped LEFT JOIN order_detail USING (customer_id) GROUP BY 1, 2, 3"""

# DuckDB's levenshtein counts bytes, so it is only a prefilter. The exact check uses substr, which counts code points.
NEAR_DUPLICATE_CUSTOMERS = f"""
    WITH {_NORMALIZED_CUSTOMERS_CTE},
    neighbours AS MATERIALIZED (
        SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS x, b.name AS y,
               a.address = b.address AND a.address <> '' AS same_address
        FROM comparable a JOIN comparable b USING (country_id, city)
        WHERE a.customer_id < b.customer_id AND city <> '' AND a.name <> '' AND b.name <> ''
          AND levenshtein(a.name, b.name) <= 4
    )
    SELECT DISTINCT customer_a, customer_b, (x <> y)::INT AS name_distance, same_address
    FROM (SELECT *, unnest(range(1, length(x) + 2)) AS i FROM neighbours)
    WHERE substr(x, 1, i - 1) = substr(y, 1, i - 1)
      AND (substr(x, i + 1) = substr(y, i + 1) OR substr(x, i + 1) = substr(y, i) OR substr(x, i) = substr(y, i + 1))"""

CUSTOMER_HOUSEHOLDS = f"""
    WITH RECURSIVE {_NORMALIZED_CUSTOMERS_CTE},
    links AS MATERIALIZED (
        SELECT a.customer_id AS one, b.customer_id AS other
        FROM comparable a JOIN comparable b USING (country_id, city)
        WHERE city <> '' AND (a.address = b.address AND a.address <> '' OR a.name = b.name AND a.name <> '')
    ),
    reach (customer_id, reached) AS (
        SELECT customer_id, customer_id FROM dim_customer
        UNION SELECT customer_id, other FROM reach JOIN links ON reached = one
    )
    SELECT customer_id, min(reached) AS household_id, count(*) AS household_records FROM reach GROUP BY 1"""
