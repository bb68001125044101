"""Pre-load and post-load data quality checks for exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import as_double, line_amount
from tallyhouse.functions.text import to_stored_full_name
from tallyhouse.loading.export import (
    ITEM_POSITION,
    RECORD_POSITION,
    Export,
    good_items,
    is_valid_item,
    parse_items,
)
from tallyhouse.loading.lookups import (
    NAME_COLUMN,
    build_name_lookup,
    build_name_lookups,
)
from tallyhouse.model import SalesModel
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import mode_per_key
from tallyhouse.schema import PRODUCT


def validate_files(file_ids: DataFrame, records: DataFrame) -> DataFrame:
    """Mark each file as accepted if all its items are valid, and otherwise report its first invalid item.

    `file_ids` lists all files, because header-only files do not appear in `records`.
    """
    error = struct(
        col("line_no").alias("bad_line_no"),
        col("item_no").alias("bad_item_no"),
        "reason",
        "bad_value",
    )
    count_cols = ("record_count", "item_count", "bad_item_count")
    # A file's valid items all have a null `fault`, so they are hash-aggregated and only errors need sorting.
    file_stats = (
        parse_items(records)
        .groupBy("file_id", when(~is_valid_item(), error).alias("fault"))
        .agg(count_if(col("item_no") == 1).alias("records"), count("*").alias("items"))
        .groupBy("file_id")
        .agg(
            F.sum("records").alias("record_count"),
            F.sum("items").alias("item_count"),
            count("fault").alias("bad_item_count"),
            F.min("fault").alias("first_fault"),
        )
    )
    return file_ids.join(file_stats, "file_id", "left").select(
        "file_id",
        *(zeroifnull(column).alias(column) for column in count_cols),
        isnull("first_fault").alias("accepted"),
        "first_fault.*",
    )


def _explode_by_kind(**columns_by_kind: dict[str, Column]) -> Column:
    """Build a generator column that emits one row per kind, containing `kind` and its named columns."""
    return inline(
        array(
            *(
                struct(
                    lit(kind).alias("kind"),
                    *(column.alias(name) for name, column in columns.items()),
                )
                for kind, columns in columns_by_kind.items()
            )
        )
    )


def find_unknown_names(records: DataFrame, model: SalesModel) -> DataFrame:
    """Return names in the export that are missing from the stored model, with their count and first position."""
    record_names = _explode_by_kind(
        region={"name": col("region")},
        country={"name": col("country")},
        customer={"name": to_stored_full_name("name")},
    )
    item_names = _explode_by_kind(
        category={"name": col("category_name")}, product={"name": col("product_name")}
    )
    return (
        records.select(*RECORD_POSITION, record_names)
        .unionByName(
            good_items(parse_items(records)).select(*RECORD_POSITION, item_names)
        )
        .groupBy("kind", "name")
        .agg(
            count("*").alias("occurrences"),
            F.min(struct(*RECORD_POSITION)).alias("first"),
        )
        .transform(
            lookup_join,
            build_name_lookups(model, *NAME_COLUMN).select("kind", "name"),
            ["kind", "name"],
            "left_anti",
        )
        .select(
            "kind",
            "name",
            "occurrences",
            col("first.file_id").alias("first_file_id"),
            col("first.line_no").alias("first_line_no"),
        )
    )


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Return names with conflicting attribute values in the export, with the first and last value in file order."""

    def build_attribute(name_col: Column | str, value_col: str) -> dict[str, Column]:
        return {
            "name": col(name_col) if isinstance(name_col, str) else name_col,
            "value": col(value_col).cast("string"),
        }

    record_attributes = _explode_by_kind(
        country_region=build_attribute("country", "region"),
        customer_address=build_attribute(to_stored_full_name("name"), "address"),
    )
    item_attributes = _explode_by_kind(
        category_description=build_attribute("category_name", "category_description"),
        product_price=build_attribute("product_name", "unit_price"),
        product_category=build_attribute("product_name", "category_name"),
    )
    position = struct(*ITEM_POSITION)
    return (
        records.select(*RECORD_POSITION, lit(0).alias("item_no"), record_attributes)
        .unionByName(
            good_items(parse_items(records)).select(*ITEM_POSITION, item_attributes)
        )
        .groupBy("kind", "name", "value")
        .agg(
            count("*").alias("occurrences"),
            F.min(position).alias("first"),
            F.max(position).alias("last"),
        )
        .groupBy("kind", "name")
        .agg(
            count("*").alias("value_count"),
            F.sum("occurrences").alias("occurrences"),
            min_by("value", "first").alias("earliest_value"),
            max_by("value", "last").alias("latest_value"),
        )
        .filter(col("value_count") > 1)
    )


def reconcile_revenue(purchases: DataFrame, model: SalesModel) -> DataFrame:
    """Compare line counts and revenue per product name between the export and the loaded tables.

    The model stores no price on order lines, so a name sold at several prices has higher revenue after loading.
    """
    export_totals = purchases.groupBy("product_name").agg(
        count("*").alias("export_items"), F.sum(line_amount()).alias("export_revenue")
    )
    loaded_totals = (
        model.priced_lines("product_name")
        .groupBy("product_name")
        .agg(count("*").alias("loaded_lines"), F.sum("amount").alias("loaded_revenue"))
    )
    export_revenue = zeroifnull("export_revenue")
    loaded_revenue = zeroifnull("loaded_revenue")
    return export_totals.join(loaded_totals, "product_name", "full").select(
        "product_name",
        zeroifnull("export_items").alias("export_items"),
        zeroifnull("loaded_lines").alias("loaded_lines"),
        as_double(export_revenue).alias("export_revenue"),
        as_double(loaded_revenue).alias("loaded_revenue"),
        as_double(loaded_revenue - export_revenue).alias("difference"),
    )


def fill_missing_prices(export: Export, products: DataFrame) -> DataFrame:
    """Impute a price for each item whose only invalid field is its price.

    Use the product name's most frequent price in the export (the lowest on a tie), falling back to its stored price.
    """
    unpriced_items = export.items.filter(isnull("unit_price")).dropna(
        subset=[
            "category_name",
            "category_description",
            "quantity_ordered",
            "order_date",
        ]
    )
    mode_prices = mode_per_key(
        export.purchases, ["product_name"], "unit_price", "usual_price"
    )
    stored_prices = build_name_lookup(PRODUCT, products, "unit_price").select(
        "product_name", col("unit_price").alias("stored_price")
    )
    price_source = (
        when(isnotnull("usual_price"), "export")
        .when(isnotnull("stored_price"), "stored")
        .otherwise("none")
    )
    return (
        unpriced_items.transform(
            lookup_join, mode_prices, "product_name", "left", hot_in=unpriced_items
        )
        .transform(
            lookup_join, stored_prices, "product_name", "left", hot_in=unpriced_items
        )
        .select(
            *ITEM_POSITION,
            "product_name",
            coalesce("usual_price", "stored_price").alias("unit_price"),
            price_source.alias("price_source"),
        )
    )
