"""Jobs that create, update, publish and query warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import as_double
from tallyhouse.loading import history, order_lines
from tallyhouse.loading.lookups import build_name_lookup, build_name_lookups
from tallyhouse.loading.stored_model import create_model_tables, describe_model
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.plans.workspace import open_output, read_table, create_working_copy
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FEED,
    ORDER_DETAIL,
    ORDER_FEED,
    PRODUCT,
    REGION,
)
from tallyhouse.sql import run_statement

YEARLY_CATEGORY_SALES = """
    SELECT category_name,
           year(order_date) AS order_year,
           count(*) AS line_count,
           count(DISTINCT customer_id) AS buyers,
           CAST(sum(quantity_ordered * unit_price) AS DOUBLE) AS revenue
    FROM order_detail
    JOIN dim_product USING (product_id)
    JOIN dim_category USING (category_id)
    WHERE quantity_ordered >= :min_quantity
    GROUP BY category_name, order_year
"""


def create_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create and populate the six model tables, then rerun the idempotent create; return their column metadata."""
    model = SalesModel.open(spark, folder)
    warehouse = open_output(spark, output)
    with warehouse.commit() as txn:
        created_tables = create_model_tables(txn)
    with warehouse.commit() as txn:
        run_concurrently(
            spark,
            *(
                partial(txn.append, table.name, model.table(table))
                for table in created_tables
            ),
        )
    with warehouse.commit() as txn:
        create_model_tables(txn)
    return describe_model(warehouse.snapshot())


def replace_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fact table, then overwrite it without orphan rows; return monthly row counts before and after."""
    warehouse = create_working_copy(spark, folder, output, CUSTOMER, PRODUCT)
    with warehouse.commit() as txn:
        before_df = txn.replace(
            ORDER_DETAIL.name, read_table(spark, folder, ORDER_DETAIL)
        )
    order_lines.remove_orphan_lines(warehouse)
    return order_lines.compare_by_month(before_df, warehouse.read(ORDER_DETAIL.name))


def append_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the order feed's sales to the fact table with the next sequential keys; return the new rows."""
    warehouse = create_working_copy(spark, folder, output, ORDER_DETAIL)
    return order_lines.append_sales(warehouse, read_table(spark, folder, ORDER_FEED))


def scan_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish priced order lines partitioned by year and quarter, then read back five columns."""
    warehouse = open_output(spark, output)
    order_lines.publish_priced_lines(SalesModel.open(spark, folder), warehouse)
    columns = ["order_id", "customer_id", "order_year", "order_quarter", "amount"]
    return order_lines.read_priced_lines(warehouse, columns).withColumn(
        "amount", as_double("amount")
    )


def run_sql(
    spark: SparkSession,
    folder: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against the six model tables. Defaults to yearly sales per category, excluding returns."""
    if statement is None:
        statement = YEARLY_CATEGORY_SALES
        parameters = parameters or {"min_quantity": 1}
    return run_statement(SalesModel.open(spark, folder), statement, parameters or {})


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved ID and the number of matching customers for each full name."""
    return build_name_lookup(CUSTOMER, read_table(spark, folder, CUSTOMER))


def lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved ID and its unit price for each product name."""
    return build_name_lookup(PRODUCT, read_table(spark, folder, PRODUCT), "unit_price")


def lookup_region_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resolved ID for each region, country and category name."""
    return build_name_lookups(SalesModel.open(spark, folder), REGION, COUNTRY, CATEGORY)


def upsert_order_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's new, corrected and voided lines into the fact table; return the full table."""
    warehouse = create_working_copy(spark, folder, output, ORDER_DETAIL)
    order_lines.apply_order_feed(warehouse, read_table(spark, folder, ORDER_FEED))
    return warehouse.read(ORDER_DETAIL.name)


def refresh_quarterly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize the quarterly customer report, then refresh the quarters affected by the order feed."""
    warehouse = create_working_copy(spark, folder, output, ORDER_DETAIL, PRODUCT)
    order_lines.store_quarterly_sales(warehouse)
    order_lines.apply_order_feed(warehouse, read_table(spark, folder, ORDER_FEED))
    return order_lines.read_quarterly_sales(warehouse)


def customer_address_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and store SCD Type 2 address history from the customer dimension and the customer feed."""
    model = SalesModel.open(spark, folder)
    warehouse = open_output(spark, output)
    history.store_address_history(model, model.table(CUSTOMER_FEED), warehouse)
    return warehouse.read(history.HISTORY_TABLE)


def sales_by_country_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order feed's monthly revenue by each customer's country of residence as of the time of sale."""
    model = SalesModel.open(spark, folder)
    return history.compute_monthly_sales_by_home_country(
        model, model.table(ORDER_FEED), model.table(CUSTOMER_FEED)
    )
