"""Shared DuckDB SQL fragments for the reference queries in the `_sql` modules.

The queries follow the definitions as literally as possible and are deliberately unoptimized, so they share
no optimizations with the jobs they validate.
"""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that lowercases and trims `expr`, collapsing inner whitespace to single spaces."""
    return (
        f"trim(regexp_replace(lower({expr}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )


RECORDS_CTE = f"""
    split_lines AS (
        SELECT file_id, line_no, string_split(line_text, chr(9)) AS f
        FROM export_lines
        WHERE line_no > 1 AND NOT regexp_full_match(line_text, '{WHITESPACE_PATTERN}*')
    ),
    records AS (
        SELECT file_id, line_no, len(f)::INT AS field_count, regexp_replace(f[1], '^{WHITESPACE_PATTERN}+', '') AS name,
               coalesce(f[2], '') AS address, coalesce(f[3], '') AS city, coalesce(f[4], '') AS country,
               coalesce(f[5], '') AS region, coalesce(f[6], '') AS products, coalesce(f[7], '') AS categories,
               coalesce(f[8], '') AS descriptions, coalesce(f[9], '') AS prices,
               coalesce(f[10], '') AS quantities, coalesce(f[11], '') AS dates
        FROM split_lines
    ),
    people AS (
        SELECT file_id, line_no, address, city, country, region, split_part(name, ' ', 1) AS first_name,
               substr(name, length(first_name) + 2) AS last_name, first_name || ' ' || last_name AS full_name
        FROM records
    )"""

ITEMS_CTE = f"""{RECORDS_CTE},
    unnested AS (
        SELECT file_id, line_no, name, generate_subscripts(string_split(products, ';'), 1) AS item_no,
               unnest(string_split(products, ';')) AS p, unnest(string_split(categories, ';')) AS c,
               unnest(string_split(descriptions, ';')) AS d, unnest(string_split(prices, ';')) AS u,
               unnest(string_split(quantities, ';')) AS q, unnest(string_split(dates, ';')) AS t
        FROM records
    ),
    elements AS (
        SELECT file_id, line_no, item_no::INT AS item_no, name AS customer_name,
               {trim_sql("p")} AS product_name, {trim_sql("c")} AS category_name,
               {trim_sql("d")} AS category_description, {trim_sql("u")} AS price_text,
               {trim_sql("q")} AS quantity_text, {trim_sql("t")} AS date_text
        FROM unnested WHERE p IS NOT NULL
    ),
    typed AS (
        SELECT *,
               CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]{{1,12}}([.][0-9]+)?')
                    THEN round(TRY_CAST(price_text AS DECIMAL(38, 20)), 2)::DECIMAL(18, 2) END AS unit_price,
               CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]{{1,9}}')
                    THEN TRY_CAST(quantity_text AS INT) END AS quantity_ordered,
               CASE WHEN regexp_full_match(date_text, '[0-9]{{8}}') AND date_text >= '0001'
                    THEN TRY_CAST(date_text[1:4] || '-' || date_text[5:6] || '-' || date_text[7:8] AS DATE)
               END AS order_date
        FROM elements
    ),
    items AS MATERIALIZED (
        SELECT *,
               CASE WHEN category_name || category_description || price_text || quantity_text || date_text IS NULL
                         THEN 'missing_element'
                    WHEN unit_price IS NULL THEN 'bad_price'
                    WHEN quantity_ordered IS NULL THEN 'bad_quantity'
                    WHEN order_date IS NULL THEN 'bad_date' END AS reason,
               CASE reason WHEN 'bad_price' THEN price_text WHEN 'bad_quantity' THEN quantity_text
                           WHEN 'bad_date' THEN date_text END AS bad_value
        FROM typed
    ),
    good AS (SELECT *, quantity_ordered * unit_price::DECIMAL(28, 2) AS amount FROM items WHERE reason IS NULL)"""

LOADED_MODEL_CTE = f"""{ITEMS_CTE},
    new_region AS (
        SELECT row_number() OVER (ORDER BY region) AS region_id, region AS region_name FROM records GROUP BY region
    ),
    new_country AS (
        SELECT row_number() OVER (ORDER BY country) AS country_id, country AS country_name, region_id
        FROM (SELECT country, first(region ORDER BY file_id, line_no) AS region_name FROM records GROUP BY country)
        JOIN new_region USING (region_name)
    ),
    new_customer AS (
        SELECT row_number() OVER (ORDER BY first_name, file_id, line_no) AS customer_id,
               first_name, last_name, address, city, country_id
        FROM people JOIN new_country ON country = country_name
    ),
    new_category AS (
        SELECT row_number() OVER (ORDER BY category_name) AS category_id, category_name,
               last(category_description ORDER BY file_id, line_no, item_no) AS category_description
        FROM good GROUP BY category_name
    ),
    new_product AS (
        SELECT row_number() OVER (ORDER BY product_name, unit_price, category_id) AS product_id, *
        FROM (SELECT DISTINCT product_name, unit_price, category_id FROM good JOIN new_category USING (category_name))
    ),
    new_lines AS (
        SELECT row_number() OVER (ORDER BY customer_id, file_id, line_no, item_no) AS order_id,
               customer_id, product_id, order_date, quantity_ordered
        FROM good
        JOIN people USING (file_id, line_no)
        JOIN (SELECT first_name || ' ' || last_name AS full_name, max(customer_id) AS customer_id
              FROM new_customer GROUP BY 1) USING (full_name)
        JOIN (SELECT product_name, max(product_id) AS product_id FROM new_product GROUP BY 1) USING (product_name)
    )"""

PRICED_LINES_CTE = """
    priced AS (
        SELECT *, quantity_ordered * unit_price::DECIMAL(28, 2) AS amount
        FROM order_detail JOIN dim_product USING (product_id)
    ),
    by_category AS (SELECT * FROM priced JOIN dim_category USING (category_id)),
    by_country AS (SELECT * FROM priced JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)),
    by_region AS (SELECT * FROM by_country JOIN dim_region USING (region_id))"""

ORDER_GAPS_CTE = """
    steps AS (
        SELECT customer_id, order_date AS gap_end, count(*) OVER (PARTITION BY customer_id) AS line_count,
               lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap_start
        FROM order_detail
    ),
    gaps AS (
        SELECT customer_id, line_count, (gap_end - gap_start)::INT AS longest_gap_days, gap_start, gap_end
        FROM steps
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY gap_end - gap_start DESC NULLS LAST, gap_end) = 1
    )"""

MESSAGES_CTE = """
    messages AS (
        SELECT DISTINCT *, sent_at > sold_at + INTERVAL 24 HOUR AS is_late,
               coalesce(order_id IS NOT NULL AND (change_kind = 'void' OR change_kind IN ('new', 'fix')
                   AND customer_id IS NOT NULL AND product_id IS NOT NULL
                   AND sold_at IS NOT NULL AND quantity_ordered IS NOT NULL), false) AS is_valid
        FROM order_feed
    ),
    sales AS (SELECT * FROM messages WHERE change_kind = 'new'),
    winners AS (
        SELECT * FROM messages WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1
    ),
    standing AS (
        SELECT order_id, customer_id, product_id, sold_at::DATE AS order_date, quantity_ordered
        FROM winners WHERE change_kind <> 'void'
    )"""

VALID_CHANGES_CTE = """
    valid_changes AS (
        SELECT DISTINCT * FROM customer_feed
        WHERE customer_id IS NOT NULL AND first_name || last_name || address || city IS NOT NULL
          AND changed_at IS NOT NULL AND country_id IN (SELECT country_id FROM dim_country)
    )"""


def quarterly_totals_sql(order_lines_table: str) -> str:
    """Return SQL for rounded revenue per customer and quarter in `order_lines_table`."""
    return f"""
        SELECT 'Q' || quarter(order_date) AS "Quarter", year(order_date) AS "Year", customer_id AS CustomerID,
               round(sum(quantity_ordered * unit_price::DECIMAL(28, 2)))::DOUBLE AS Total
        FROM {order_lines_table} JOIN dim_product USING (product_id) GROUP BY 1, 2, 3"""


def quarterly_top_customers_sql(order_lines_table: str) -> str:
    """Return SQL for the top five customers by revenue per quarter in `order_lines_table`, including ties."""
    return f"""
        SELECT *, rank() OVER (PARTITION BY "Year", "Quarter" ORDER BY Total DESC) AS CustomerRank
        FROM ({quarterly_totals_sql(order_lines_table)}) QUALIFY CustomerRank <= 5"""
