"""DuckDB reference queries for the expected results of the jobs in `analysis`."""

from tallyhouse.plans.shared_sql import (
    ORDER_GAPS_CTE,
    PRICED_LINES_CTE,
    MESSAGES_CTE,
    trim_sql,
)
from tallyhouse.schema import MODEL_TABLES

_MONTHLY_SALES_CTE = f"""{PRICED_LINES_CTE},
    all_months AS (
        SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
            AS order_month
        FROM order_detail
    ),
    monthly AS (
        SELECT category_name, order_month, coalesce(sum(amount), 0) AS total
        FROM (SELECT * FROM (SELECT DISTINCT category_name FROM by_category), all_months)
        LEFT JOIN (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM by_category)
            USING (category_name, order_month)
        GROUP BY 1, 2
    )"""

_BASKETS_CTE = """
    members AS MATERIALIZED (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
        FROM order_detail WHERE quantity_ordered > 0
    ),
    all_baskets AS (SELECT max(basket) AS n FROM members),
    two AS MATERIALIZED (
        SELECT basket, [a.product_id, b.product_id] AS ids,
               count(*) OVER (PARTITION BY a.product_id, b.product_id) AS basket_count
        FROM members a JOIN members b USING (basket) WHERE a.product_id < b.product_id
    )"""


def _daily_sales_cte(geo_level: str) -> str:
    return f"""{PRICED_LINES_CTE},
    all_days AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
        FROM order_detail
    ),
    daily AS (
        SELECT {geo_level}_name, order_date, coalesce(sum(amount), 0) AS total
        FROM (SELECT * FROM (SELECT DISTINCT {geo_level}_name FROM by_{geo_level}), all_days)
        LEFT JOIN by_{geo_level} USING ({geo_level}_name, order_date)
        GROUP BY 1, 2
    )"""


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
        SELECT basket, list_append(s.ids, product_id) AS ids,
               count(*) OVER (PARTITION BY s.ids, product_id) AS basket_count
        FROM {itemsets_cte} s JOIN members USING (basket)
        WHERE product_id > s.ids[-1] AND s.basket_count >= (SELECT greatest(3, n / 1000) FROM all_baskets)"""


PROFILE_MODEL_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           count(*) AS distinct_count, min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
           first(v ORDER BY n DESC, v)::VARCHAR AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM {table.name} GROUP BY 1)"""
    for table in MODEL_TABLES
    for column in table.columns
)

LINE_AMOUNT_STATISTICS = f"""
    WITH {PRICED_LINES_CTE}
    SELECT category_name, count(*) AS line_count, avg(amount)::DOUBLE AS mean_amount,
           stddev_samp(amount) AS stddev_amount, min(amount)::DOUBLE AS min_amount,
           quantile_cont(amount::DOUBLE, 0.25) AS q1_amount, quantile_cont(amount::DOUBLE, 0.5) AS median_amount,
           quantile_cont(amount::DOUBLE, 0.75) AS q3_amount, max(amount)::DOUBLE AS max_amount,
           CASE WHEN count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity_ordered) > 1
                THEN corr(unit_price, quantity_ordered) END AS price_quantity_corr
    FROM by_category GROUP BY 1"""

SALES_ROLLUP = f"""
    WITH {PRICED_LINES_CTE}
    SELECT CASE grouping(region_name, country_name, city)
               WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'all' END AS geo_level,
           region_name, country_name, city, order_year, count(*) AS line_count,
           count(DISTINCT customer_id) AS buyers, sum(amount)::DOUBLE AS revenue
    FROM (SELECT *, year(order_date)::INT AS order_year FROM by_region)
    GROUP BY ROLLUP (region_name, country_name, city), ROLLUP (order_year) HAVING count(*) > 0"""

MONTHLY_SALES_TREND = f"""
    WITH {_MONTHLY_SALES_CTE},
    compared AS (
        SELECT *, lag(total) OVER timeline AS month_ago, lag(total, 12) OVER timeline AS year_ago
        FROM monthly WINDOW timeline AS (PARTITION BY category_name ORDER BY order_month)
    )
    SELECT category_name, order_month, total::DOUBLE AS revenue,
           CASE WHEN month_ago > 0 THEN (total - month_ago)::DOUBLE / month_ago END AS month_growth,
           CASE WHEN year_ago > 0 THEN (total - year_ago)::DOUBLE / year_ago END AS year_growth
    FROM compared"""

DAILY_SALES_RUNNING_TOTALS = f"""
    WITH {_daily_sales_cte("country")}
    SELECT country_name, order_date, total::DOUBLE AS revenue,
           CASE WHEN count(*) OVER one_week = 7 THEN (avg(total) OVER one_week)::DOUBLE END AS mean_7_days,
           CASE WHEN count(*) OVER four_weeks = 28 THEN (avg(total) OVER four_weeks)::DOUBLE END AS mean_28_days,
           (sum(total) OVER (PARTITION BY country_name, year(order_date) ORDER BY order_date))::DOUBLE AS year_to_date
    FROM daily
    WINDOW one_week AS (PARTITION BY country_name ORDER BY order_date ROWS 6 PRECEDING),
           four_weeks AS (PARTITION BY country_name ORDER BY order_date ROWS 27 PRECEDING)"""

SEASONAL_INDEX = f"""
    WITH {_MONTHLY_SALES_CTE},
    trends AS (
        SELECT m.category_name, m.order_month, m.total,
               sum(o.total * CASE abs(date_diff('month', m.order_month, o.order_month)) WHEN 6 THEN 1 ELSE 2 END)
                   ::DOUBLE / 24 AS trend
        FROM monthly m JOIN monthly o
          ON m.category_name = o.category_name AND abs(date_diff('month', m.order_month, o.order_month)) <= 6
        GROUP BY 1, 2, 3 HAVING count(*) = 13
    )
    SELECT category_name, month(order_month)::INT AS month_no, count(*) AS year_count,
           avg(total / trend) AS season_index
    FROM trends WHERE trend > 0 GROUP BY 1, 2"""

PEAK_SALES_WEEKS = f"""
    WITH {PRICED_LINES_CTE},
    weekly AS (
        SELECT region_name, isoyear(order_date)::INT AS week_year,
               date_trunc('week', order_date)::DATE AS week_start, sum(amount) AS total
        FROM by_region GROUP BY 1, 2, 3
    )
    SELECT region_name, week_year, week_start, total::DOUBLE AS revenue,
           rank() OVER (PARTITION BY region_name, week_year ORDER BY total DESC) AS week_rank,
           CASE WHEN sum(total) OVER all_year > 0 THEN total::DOUBLE / sum(total) OVER all_year END AS year_share
    FROM weekly WINDOW all_year AS (PARTITION BY region_name, week_year) QUALIFY week_rank <= 3"""

UNUSUAL_SALES_DAYS = f"""
    WITH {_daily_sales_cte("region")}
    SELECT d.region_name, d.order_date, d.total::DOUBLE AS revenue, avg(b.total)::DOUBLE AS expected_revenue,
           (d.total - avg(b.total)) / stddev_samp(b.total) AS z_score
    FROM (SELECT *, order_date - 7 * unnest(range(1, 9))::INT AS baseline_day FROM daily) d
    JOIN daily b ON b.region_name = d.region_name AND b.order_date = d.baseline_day
    GROUP BY d.region_name, d.order_date, d.total
    HAVING count(*) = 8 AND min(b.total) < max(b.total) AND abs(z_score) > 3"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    WITH {PRICED_LINES_CTE}
    SELECT order_year, category_name, product_id, product_name, sum(quantity_ordered)::BIGINT AS units,
           sum(amount)::DOUBLE AS revenue,
           rank() OVER (PARTITION BY order_year, category_name ORDER BY sum(amount) DESC) AS product_rank
    FROM (SELECT *, year(order_date)::INT AS order_year FROM by_category)
    GROUP BY 1, 2, 3, 4 QUALIFY product_rank <= 5"""

CATEGORY_SHARE_BY_REGION = f"""
    WITH {PRICED_LINES_CTE},
    cells AS (
        SELECT region_name, category_name, sum(quantity_ordered)::BIGINT AS units, sum(amount) AS total,
               sum(sum(amount)) OVER (PARTITION BY region_name) AS in_region,
               sum(sum(amount)) OVER (PARTITION BY category_name) AS in_category, sum(sum(amount)) OVER () AS overall
        FROM by_region JOIN dim_category USING (category_id) GROUP BY 1, 2
    )
    SELECT region_name, category_name, units, total::DOUBLE AS revenue,
           CASE WHEN in_region > 0 THEN total::DOUBLE / in_region END AS region_share,
           CASE WHEN overall > 0 THEN in_category::DOUBLE / overall END AS overall_share
    FROM cells"""

PRODUCT_ABC_CLASSES = f"""
    WITH {PRICED_LINES_CTE},
    totals AS (SELECT product_id, sum(amount) AS total FROM dim_product LEFT JOIN priced USING (product_id) GROUP BY 1),
    earners AS (
        SELECT product_id, sum(total) OVER (ORDER BY total DESC) - sum(total) OVER (PARTITION BY total) AS ahead,
               sum(total) OVER () AS overall
        FROM totals WHERE total > 0
    )
    SELECT product_id, coalesce(total, 0)::DOUBLE AS revenue, ahead::DOUBLE / overall AS share_ahead,
           CASE WHEN total IS NULL THEN 'unsold' WHEN ahead * 100 < overall * 80 THEN 'A'
                WHEN ahead * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM totals LEFT JOIN earners USING (product_id)"""

PRODUCT_REPEAT_RATE = """
    WITH purchases AS (
        SELECT *, order_date - lag(order_date) OVER (PARTITION BY product_id, customer_id ORDER BY order_date) AS gap
        FROM (SELECT DISTINCT product_id, customer_id, order_date FROM order_detail WHERE quantity_ordered > 0)
    )
    SELECT product_id, count(DISTINCT customer_id) AS buyers,
           count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
           repeat_buyers / buyers AS repeat_rate, median(gap)::DOUBLE AS median_days_between
    FROM purchases GROUP BY 1"""

PRODUCT_RETURN_RATES = """
    WITH matched AS (
        SELECT r.product_id, r.quantity_ordered AS units, r.order_date - max(p.order_date) AS days_kept
        FROM order_detail r LEFT JOIN (SELECT * FROM order_detail WHERE quantity_ordered > 0) p
          ON p.customer_id = CASE WHEN r.quantity_ordered < 0 THEN r.customer_id END
         AND p.product_id = r.product_id AND p.order_date <= r.order_date
        GROUP BY r.order_id, r.product_id, r.quantity_ordered, r.order_date
    )
    SELECT product_id, coalesce(sum(units) FILTER (units > 0), 0)::BIGINT AS units_sold,
           coalesce(-sum(units) FILTER (units < 0), 0)::BIGINT AS units_returned,
           CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate,
           avg(days_kept) AS mean_days_to_return,
           count(*) FILTER (units < 0 AND days_kept IS NULL) AS unmatched_returns
    FROM matched GROUP BY 1"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH {_BASKETS_CTE},
    singles AS (SELECT product_id, count(*) AS alone FROM members GROUP BY 1)
    SELECT a.product_id AS product_a, b.product_id AS product_b, basket_count,
           basket_count / a.alone AS confidence_a_to_b, basket_count / b.alone AS confidence_b_to_a,
           basket_count * n / (a.alone * b.alone) AS lift
    FROM (SELECT DISTINCT ids, basket_count, n FROM two, all_baskets)
    JOIN singles a ON a.product_id = ids[1] JOIN singles b ON b.product_id = ids[2]
    WHERE basket_count >= 3 AND basket_count * 5000 >= n"""

FREQUENT_PRODUCT_SETS = f"""
    WITH {_BASKETS_CTE},
    three AS MATERIALIZED ({_extend_itemsets_sql("two")}),
    four AS ({_extend_itemsets_sql("three")})
    SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, basket_count,
           basket_count / n AS support
    FROM (SELECT * FROM two UNION ALL SELECT * FROM three UNION ALL SELECT * FROM four), all_baskets
    WHERE basket_count >= 3 AND basket_count * 1000 >= n"""

STORE_PERFORMANCE = f"""
    WITH {MESSAGES_CTE},
    takings AS (
        SELECT store_id, sum(quantity_ordered * unit_price::DECIMAL(28, 2)) AS total,
               count(DISTINCT customer_id) AS people
        FROM sales JOIN dim_product USING (product_id) WHERE quantity_ordered IS NOT NULL GROUP BY 1
    ),
    entries AS (
        SELECT store_id, sum(visitors)::BIGINT AS entered
        FROM (SELECT DISTINCT * FROM door_counts) WHERE visitors >= 0 GROUP BY 1
    )
    SELECT store_id, store_name, coalesce(total, 0)::DOUBLE AS revenue, coalesce(people, 0) AS buyers,
           coalesce(entered, 0) AS footfall, CASE WHEN footfall > 0 THEN revenue / footfall END AS revenue_per_visitor,
           CASE WHEN floor_area > 0 THEN revenue / floor_area END AS revenue_per_area,
           rank() OVER (ORDER BY coalesce(total, 0) DESC) AS store_rank
    FROM dim_store LEFT JOIN takings USING (store_id) LEFT JOIN entries USING (store_id)"""

STORE_BUSY_HOURS = f"""
    WITH {MESSAGES_CTE},
    tills AS (
        SELECT store_id, isodow(sold_at)::INT AS day_of_week, hour(sold_at)::INT AS hour_of_day, count(*) AS sold,
               sum(quantity_ordered * unit_price::DECIMAL(28, 2)) AS total
        FROM sales JOIN dim_product USING (product_id)
        WHERE sold_at IS NOT NULL AND quantity_ordered IS NOT NULL GROUP BY 1, 2, 3
    ),
    doors AS (
        SELECT store_id, isodow(counted_at)::INT AS day_of_week, hour(counted_at)::INT AS hour_of_day,
               sum(visitors)::BIGINT AS entered
        FROM (SELECT DISTINCT * FROM door_counts) WHERE counted_at IS NOT NULL AND visitors >= 0 GROUP BY 1, 2, 3
    )
    SELECT store_id, day_of_week, hour_of_day, coalesce(entered, 0) AS footfall, coalesce(sold, 0) AS line_count,
           coalesce(total, 0)::DOUBLE AS revenue,
           coalesce(entered, 0) / nullif(sum(entered) OVER (PARTITION BY store_id), 0) AS footfall_share
    FROM tills FULL JOIN doors USING (store_id, day_of_week, hour_of_day)
    WHERE store_id IN (SELECT store_id FROM dim_store)"""

CUSTOMER_FAVOURITE_CATEGORY = f"""
    WITH {PRICED_LINES_CTE},
    totals AS (SELECT customer_id, category_name, sum(amount) AS total FROM by_category GROUP BY 1, 2)
    SELECT customer_id, category_name, total::DOUBLE AS category_revenue,
           CASE WHEN sum(total) OVER own > 0 THEN total::DOUBLE / sum(total) OVER own END AS revenue_share,
           count(*) OVER own AS category_count
    FROM totals WINDOW own AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, category_name) = 1"""

RFM_SEGMENTS = f"""
    WITH {PRICED_LINES_CTE},
    measured AS (
        SELECT customer_id, ((SELECT max(order_date) FROM priced) - max(order_date))::INT AS recency_days,
               count(DISTINCT order_date) AS frequency, sum(amount) AS total, count(*) OVER () AS n
        FROM priced GROUP BY 1
    ),
    scored AS (
        SELECT customer_id, recency_days, frequency, total::DOUBLE AS spend,
               (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
               (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
               (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INT AS m_score
        FROM measured
    )
    SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored"""

COHORT_RETENTION = f"""
    WITH {PRICED_LINES_CTE},
    dated AS (
        SELECT *, date_diff('month', cohort_month, order_date)::INT AS months_since
        FROM (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
              FROM priced)
    ),
    grid AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
               unnest(range(date_diff('month', cohort_month, (SELECT max(order_date) FROM priced)) + 1))::INT
                   AS months_since
        FROM dated GROUP BY cohort_month
    )
    SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
           active_customers / cohort_size AS retention, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM grid LEFT JOIN dated USING (cohort_month, months_since) GROUP BY 1, 2, 3"""

CUSTOMER_REVENUE_BRIDGE = f"""
    WITH {PRICED_LINES_CTE},
    yearly AS (
        SELECT customer_id, order_year, sum(amount) AS total,
               order_year = min(order_year) OVER (PARTITION BY customer_id) AS is_first
        FROM (SELECT *, year(order_date)::INT AS order_year FROM priced) GROUP BY 1, 2
    )
    SELECT order_year,
           CASE WHEN is_first THEN 'new' WHEN total IS NULL THEN 'lost' WHEN earlier IS NULL THEN 'returning'
                WHEN total > earlier THEN 'grown' WHEN total < earlier THEN 'shrunk' ELSE 'steady' END AS movement,
           count(*) AS customers, sum(coalesce(total, 0))::DOUBLE AS revenue,
           sum(coalesce(total, 0) - coalesce(earlier, 0))::DOUBLE AS revenue_change
    FROM yearly FULL JOIN (SELECT customer_id, order_year + 1 AS order_year, total AS earlier FROM yearly)
        USING (customer_id, order_year)
    WHERE order_year <= (SELECT year(max(order_date)) FROM order_detail) GROUP BY 1, 2"""

LAPSED_CUSTOMERS = f"""
    WITH {ORDER_GAPS_CTE},
    habits AS (
        SELECT customer_id, count(DISTINCT order_date) AS order_days, max(order_date) AS last_order_date,
               ((SELECT max(order_date) FROM order_detail) - max(order_date))::INT AS days_away
        FROM order_detail GROUP BY 1
    )
    SELECT customer_id, first_name || ' ' || last_name AS full_name, order_days, last_order_date, days_away,
           longest_gap_days
    FROM habits JOIN gaps USING (customer_id) JOIN dim_customer USING (customer_id)
    WHERE order_days >= 3 AND days_away > 90 AND days_away > longest_gap_days"""

DEMOGRAPHIC_TARGET_GROUPS = f"""
    WITH {PRICED_LINES_CTE},
    cells AS (
        SELECT CASE WHEN birth_year BETWEEN 1920 AND 2020 THEN birth_year // 10 * 10 END AS birth_decade,
               CASE WHEN band IN ('low', 'middle', 'high', 'top') THEN band ELSE 'unknown' END AS income_band,
               category_name, count(DISTINCT customer_id) AS buyers, count(*) AS line_count,
               sum(amount)::DOUBLE AS revenue
        FROM by_category
        LEFT JOIN (SELECT customer_id, birth_year, lower({trim_sql("income_band")}) AS band FROM customer_profile)
            USING (customer_id)
        GROUP BY 1, 2, 3
    )
    SELECT *, (line_count / sum(line_count) OVER (PARTITION BY birth_decade, income_band))
              / (sum(line_count) OVER (PARTITION BY category_name) / sum(line_count) OVER ()) AS affinity
    FROM cells"""
