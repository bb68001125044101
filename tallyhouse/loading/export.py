"""Parse export records into typed purchases.

A record holds a customer's purchases as six parallel lists. An *item* combines one element of the product list
with the elements at the same index in the other five. It is *valid* if all five elements exist and its price,
quantity and date can be parsed; otherwise it is *invalid* and has a rejection `reason`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    posexplode,
    split,
    struct,
    when,
)

from tallyhouse.functions.parsing import parse_date, parse_price, parse_quantity
from tallyhouse.functions.text import strip
from tallyhouse.operators.partitions import repartition_small_scan
from tallyhouse.sources.export_files import LIST_FIELDS
from tallyhouse.sources.scratch import materialize

RECORD_POSITION = ("file_id", "line_no")
ITEM_POSITION = (*RECORD_POSITION, "item_no")
VALID_ITEM_COLUMNS = (
    *ITEM_POSITION,
    "customer_name",
    "product_name",
    "category_name",
    "category_description",
    "unit_price",
    "quantity_ordered",
    "order_date",
)
INVALID_ITEM_COLUMNS = (*ITEM_POSITION, "product_name", "reason", "bad_value")

# Warehouse tables that store items as they appear in the export, without resolving names to ids.
ITEMS_TABLE = "export_items"
REJECTS_TABLE = "export_rejects"


class BadExport(ValueError):
    """Raised when a strict load finds an invalid item, or an export changes partway through its load."""


def parse_items(records: DataFrame) -> DataFrame:
    """Parse records into one row per item, valid or invalid. Missing or unparseable values are null.

    The lists are exploded first, so later steps never carry a customer's entire history as a single value.
    """
    zipped = arrays_zip(*(split(name, ";").alias(name) for name in LIST_FIELDS))
    exploded = (
        repartition_small_scan(records, *RECORD_POSITION)
        .select(*RECORD_POSITION, "name", posexplode(zipped).alias("position", "item"))
        .filter(isnotnull("item.products"))
        .withColumns({name: strip(f"item.{name}") for name in LIST_FIELDS})
    )
    parsed_fields = struct(
        col("products").alias("product_name"),
        col("categories").alias("category_name"),
        col("descriptions").alias("category_description"),
        parse_price("prices").alias("unit_price"),
        parse_quantity("quantities").alias("quantity_ordered"),
        parse_date("dates").alias("order_date"),
        greatest(*(isnull(name) for name in LIST_FIELDS)).alias("incomplete"),
    )
    # A single-row generator stops predicate pushdown from copying the parsing expressions into every filter.
    parsed = exploded.select("*", inline(array(parsed_fields)))
    reason = (
        when(col("incomplete"), "missing_element")
        .when(isnull("unit_price"), "bad_price")
        .when(isnull("quantity_ordered"), "bad_quantity")
        .when(isnull("order_date"), "bad_date")
    )
    bad_value = expr(
        "CASE reason WHEN 'bad_price' THEN prices WHEN 'bad_quantity' THEN quantities"
        " WHEN 'bad_date' THEN dates END"
    )
    return parsed.withColumns(
        {"item_no": col("position") + 1, "customer_name": col("name"), "reason": reason}
    ).select(*VALID_ITEM_COLUMNS, "reason", bad_value.alias("bad_value"))


def is_valid_item() -> Column:
    """Return whether a row from `parse_items` passed validation."""
    return isnull("reason")


def good_items(items: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_items` as typed purchases."""
    return items.filter(is_valid_item()).select(*VALID_ITEM_COLUMNS)


def bad_items(items: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_items`, with their position, first validation error and offending value."""
    return items.filter(~is_valid_item()).select(*INVALID_ITEM_COLUMNS)


class Export:
    """An export's records and items. Items are parsed and materialized once, on first access.

    With `strict`, raises `BadExport` for the first invalid item in file order.
    """

    def __init__(self, records: DataFrame, strict: bool = False):
        self.records = records
        if strict:
            self._require_readable()

    @cached_property
    def items(self) -> DataFrame:
        return materialize(parse_items(self.records))

    @property
    def purchases(self) -> DataFrame:
        return good_items(self.items)

    @property
    def rejects(self) -> DataFrame:
        return bad_items(self.items)

    def _require_readable(self) -> None:
        reject = self.rejects.orderBy(*ITEM_POSITION).first()
        if reject:
            detail = (
                f"product {reject.product_name!r}"
                if reject.bad_value is None
                else repr(reject.bad_value)
            )
            raise BadExport(
                f"{reject.reason} in file {reject.file_id}, line {reject.line_no}, item {reject.item_no}: {detail}"
            )
