"""Build the six model tables from an export and their parent tables.

Surrogate keys are consecutive from `after` + 1, in an order that depends only on the export's content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct

from tallyhouse.functions.text import (
    extract_first_name,
    to_stored_full_name,
    extract_last_name,
)
from tallyhouse.loading.export import ITEM_POSITION, RECORD_POSITION, Export
from tallyhouse.loading.lookups import resolve_or_drop, resolve_or_fail
from tallyhouse.model import SalesModel
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)

# These dimensions do not grow with sales volume, so their keys are assigned in a single partition.
_SMALL_TABLES = (REGION, COUNTRY, CATEGORY)


def assign_surrogate_keys(
    table: Table, df: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive surrogate keys in the given order and select the table's columns."""
    if table in _SMALL_TABLES:
        surrogate_key = (
            row_number().over(Window.orderBy(*order_by)).cast("long") + after
        )
        return (
            df.coalesce(1).withColumn(table.key, surrogate_key).select(*table.columns)
        )
    input_columns = dict.fromkeys([*table.columns, *order_by])
    del input_columns[table.key]
    return number_rows(df.select(*input_columns), table.key, order_by, after).select(
        *table.columns
    )


def stated_regions(export: Export) -> DataFrame:
    """Return the distinct `region_name` values in the export."""
    return export.records.select(col("region").alias("region_name")).distinct()


def stated_countries(export: Export) -> DataFrame:
    """Return one row per `country_name`, with the `region_name` from its first record."""
    return export.records.groupBy(col("country").alias("country_name")).agg(
        min_by("region", struct(*RECORD_POSITION)).alias("region_name")
    )


def extract_customers(export: Export) -> DataFrame:
    """Extract each record's position and customer fields, splitting the name and leaving the country unresolved."""
    return export.records.select(
        *RECORD_POSITION,
        extract_first_name("name").alias("first_name"),
        extract_last_name("name").alias("last_name"),
        "address",
        "city",
        col("country").alias("country_name"),
    )


def stated_categories(export: Export) -> DataFrame:
    """Return one row per `category_name`, with the description from its last purchase in file order."""
    categories = export.purchases.select(
        *ITEM_POSITION, "category_name", "category_description"
    )
    return latest_per_key(categories, ["category_name"], ITEM_POSITION).drop(
        *ITEM_POSITION
    )


def build_regions(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build the region dimension, with keys in name order."""
    return assign_surrogate_keys(REGION, stated_regions(export), ["region_name"], after)


def build_countries(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build the country dimension, with keys in name order. Drop countries whose first region is not loaded."""
    countries = resolve_or_drop(stated_countries(export), REGION, loaded.regions)
    return assign_surrogate_keys(COUNTRY, countries, ["country_name"], after)


def build_customers(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build one customer per record whose country is loaded, with keys ordered by first name, then file position."""
    customers = resolve_or_drop(extract_customers(export), COUNTRY, loaded.countries)
    return assign_surrogate_keys(
        CUSTOMER, customers, ["first_name", *RECORD_POSITION], after
    )


def build_categories(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build the category dimension, with keys in name order."""
    return assign_surrogate_keys(
        CATEGORY, stated_categories(export), ["category_name"], after
    )


def build_products(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build one product per distinct (name, price, category), with keys in that order."""
    distinct_products = export.purchases.select(
        "product_name", "unit_price", "category_name"
    ).distinct()
    products = resolve_or_fail(distinct_products, CATEGORY, loaded.categories)
    return assign_surrogate_keys(
        PRODUCT, products, ["product_name", "unit_price", "category_id"], after
    )


def build_order_lines(export: Export, loaded: SalesModel, after: int = 0) -> DataFrame:
    """Build one order line per purchase, with keys ordered by customer, then file position.

    This also clusters the table by customer, so a single-customer report skips most row groups. Products are
    resolved first, without shuffling rows with hot keys, so that later shuffles carry ids instead of names.
    """
    purchases = export.purchases.withColumn(
        "full_name", to_stored_full_name("customer_name")
    )
    order_lines = resolve_or_fail(purchases, PRODUCT, loaded.products, split=True)
    order_lines = resolve_or_fail(
        order_lines, CUSTOMER, loaded.customers, hot_in=purchases
    )
    return assign_surrogate_keys(
        ORDER_DETAIL, order_lines, ["customer_id", *ITEM_POSITION], after
    )


BUILDERS = {
    REGION: build_regions,
    COUNTRY: build_countries,
    CUSTOMER: build_customers,
    CATEGORY: build_categories,
    PRODUCT: build_products,
    ORDER_DETAIL: build_order_lines,
}
