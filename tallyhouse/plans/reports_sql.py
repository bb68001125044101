"""DuckDB reference queries for the jobs in `reports`, including the expected row order."""

from tallyhouse.plans.shared_sql import (
    ORDER_GAPS_CTE,
    PRICED_LINES_CTE,
    quarterly_top_customers_sql,
    quarterly_totals_sql,
)

_CUSTOMER_LINES_CTE = f"""{PRICED_LINES_CTE},
    named AS (SELECT customer_id, first_name || ' ' || last_name AS full_name FROM dim_customer),
    own_lines AS (
        SELECT * FROM priced JOIN named USING (customer_id)
        WHERE customer_id = (
            SELECT max(customer_id) FROM named WHERE full_name = (SELECT arg_min(full_name, customer_id) FROM named)
        )
    )"""

_COUNTRY_RANKS_CTE = f"""{PRICED_LINES_CTE},
    country_ranks AS (
        SELECT region_name AS Region, country_name AS Country, round(sum(amount))::DOUBLE AS CountryTotal,
               dense_rank() OVER (PARTITION BY region_name ORDER BY round(sum(amount)) DESC) AS CountryRegionalRank
        FROM by_region GROUP BY region_name, country_name
    )"""

CUSTOMER_ORDER_LINES = f"""
    WITH {_CUSTOMER_LINES_CTE}
    SELECT full_name AS "Name", product_name AS ProductName, order_date AS OrderDate,
           unit_price::DOUBLE AS ProductUnitPrice, quantity_ordered::BIGINT AS QuantityOrdered,
           amount::DOUBLE AS Total
    FROM own_lines ORDER BY order_id"""

CUSTOMER_TOTAL = f"""
    WITH {_CUSTOMER_LINES_CTE} SELECT max(full_name) AS "Name", sum(amount)::DOUBLE AS Total FROM own_lines"""

SALES_BY_CUSTOMER = f"""
    WITH {PRICED_LINES_CTE}
    SELECT first_name || ' ' || last_name AS "Name", sum(amount)::DOUBLE AS Total
    FROM priced JOIN dim_customer USING (customer_id)
    GROUP BY customer_id, first_name, last_name ORDER BY Total DESC, customer_id"""

SALES_BY_REGION = f"""
    WITH {PRICED_LINES_CTE}
    SELECT region_name AS Region, sum(amount)::DOUBLE AS Total FROM by_region GROUP BY 1 ORDER BY 2 DESC, 1"""

SALES_BY_COUNTRY = f"""
    WITH {PRICED_LINES_CTE}
    SELECT country_name AS Country, round(sum(amount))::DOUBLE AS CountryTotal
    FROM by_country GROUP BY 1 ORDER BY 2 DESC, 1"""

COUNTRY_RANK_IN_REGION = f"""
    WITH {_COUNTRY_RANKS_CTE} SELECT * FROM country_ranks ORDER BY Region, CountryRegionalRank, Country"""

TOP_COUNTRY_PER_REGION = f"""
    WITH {_COUNTRY_RANKS_CTE} SELECT * FROM country_ranks WHERE CountryRegionalRank = 1 ORDER BY Region, Country"""

QUARTERLY_CUSTOMER_SALES = (
    f"""{quarterly_totals_sql("order_detail")} ORDER BY "Year", "Quarter", CustomerID"""
)

TOP_CUSTOMERS_PER_QUARTER = f"""
    {quarterly_top_customers_sql("order_detail")} ORDER BY "Year", "Quarter", CustomerRank, CustomerID"""

MONTHLY_SALES_RANK = f"""
    WITH {PRICED_LINES_CTE}
    SELECT monthname(order_date) AS "Month", sum(round(amount))::DOUBLE AS Total,
           rank() OVER (ORDER BY sum(round(amount)) DESC) AS TotalRank
    FROM priced GROUP BY 1 ORDER BY 3, 1"""

LONGEST_ORDER_GAP = f"""
    WITH {ORDER_GAPS_CTE}
    SELECT customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName, country_name AS Country,
           gap_end AS OrderDate, gap_start AS PreviousOrderDate, longest_gap_days::DOUBLE AS MaxDaysWithoutOrder
    FROM gaps JOIN dim_customer USING (customer_id) JOIN dim_country USING (country_id)
    ORDER BY MaxDaysWithoutOrder DESC NULLS LAST, CustomerID"""
