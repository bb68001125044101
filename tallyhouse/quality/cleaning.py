"""Clean a raw export so that it passes a strict load, and record every change in audit tables.

1. Deduplicate records with identical text, keeping the first in file order.
2. Where price is an item's only invalid field, impute the product's most frequent price across the whole export.
3. Drop items that are still invalid, and any records left without items.
4. Standardize countries that differ only in case or whitespace to their most frequent spelling and region.

The changes are computed from hashes, positions, locations and invalid items, then applied to the records as
patches. Valid items are never shuffled and reassembled.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallyhouse.functions.parsing import parse_price
from tallyhouse.functions.text import normalize_text, strip
from tallyhouse.loading.export import ITEM_POSITION, RECORD_POSITION, Export
from tallyhouse.operators.frames import run_concurrently, union_all
from tallyhouse.operators.joins import lookup_join, materialize_if_large
from tallyhouse.operators.partitions import repartition_small_scan
from tallyhouse.operators.ranking import mode_per_key
from tallyhouse.quality.exports import fill_missing_prices
from tallyhouse.sources.export_files import (
    HEADER,
    LIST_FIELDS,
    filter_record_lines,
    records_from_lines,
    write_export_files,
)
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse

CLEANED_TABLE = "cleaned_export_records"
# Both audit tables reference positions in the raw export. `item_no` is null for record-level entries.
REMOVALS_TABLE = "cleaning_rejects"
REPLACEMENTS_TABLE = "cleaning_replacements"
# Key of the commit note that stores the output folder of the cleaned files.
FILES_NOTE = "cleaned_export"

_PLACE_FIELDS = ("country", "region")


def clean_export(
    warehouse: Warehouse,
    lines: DataFrame,
    products: DataFrame,
    output_dir: str | None = None,
) -> str:
    """Clean `lines`, write them as export files to a new `output_dir` and return its path.

    `output_dir` defaults to a folder in the warehouse. Every record keeps its file and line number. `products`
    supplies fallback prices for product names with no price in the export. The cleaned table and both audit tables
    are replaced in one commit, after the files are fully written.
    """
    spark = warehouse.spark
    output_dir = output_dir or f"{warehouse.root}/cleaned-export-{uuid.uuid4().hex}"
    if FileSystem(spark, output_dir).exists(output_dir):
        raise FileExistsError(output_dir)

    with scratch_scope(spark), warehouse.commit() as txn:
        records = records_from_lines(lines)
        duplicates, invalid_items = run_concurrently(
            spark,
            lambda: _find_duplicate_records(lines),
            lambda: _find_invalid_items(Export(records), products),
        )
        validated = _validate_records(records, duplicates, invalid_items)
        patches = _with_canonical_locations(validated.filter(isnull("reason")))
        invalid_items = invalid_items.join(
            duplicates, list(RECORD_POSITION), "left_anti"
        )
        tables = {
            CLEANED_TABLE: _apply_patches(records, patches),
            REMOVALS_TABLE: _build_removal_log(validated, invalid_items),
            REPLACEMENTS_TABLE: _build_replacement_log(patches, invalid_items),
        }
        run_concurrently(
            spark, *(partial(txn.replace, name, df) for name, df in tables.items())
        )
        write_export_files(txn.read(CLEANED_TABLE), output_dir, header=HEADER)
        txn.notes[FILES_NOTE] = output_dir
    return output_dir


def _find_duplicate_records(lines: DataFrame) -> DataFrame:
    """Return the position of each duplicate record, with the position of its first occurrence as `original`."""
    position = struct(*RECORD_POSITION)
    digests = materialize(
        filter_record_lines(lines).select(
            *RECORD_POSITION, unhex(sha2("line_text", 256)).alias("digest")
        )
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min(position).alias("original"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests,
        materialize_if_large(digest_groups.filter(col("copies") > 1)),
        "digest",
        hot_in=digests,
    )
    return materialize(
        duplicates.filter(position != col("original")).select(
            *RECORD_POSITION, "original"
        )
    )


def _find_invalid_items(export: Export, products: DataFrame) -> DataFrame:
    """Return invalid items, with `new_price` where imputation fixes them. Prices too large for the format are ignored."""
    imputed_prices = (
        fill_missing_prices(export, products)
        .select(*ITEM_POSITION, col("unit_price").cast("string").alias("new_price"))
        .filter(parse_price("new_price").isNotNull())
    )
    return materialize(export.rejects.join(imputed_prices, list(ITEM_POSITION), "left"))


def _validate_records(
    records: DataFrame, duplicates: DataFrame, invalid_items: DataFrame
) -> DataFrame:
    """Return each record's country, region, item count (`items`), invalid items (`faults`) and any rejection `reason`."""
    errors_by_record = invalid_items.groupBy(*RECORD_POSITION).agg(
        collect_list(
            struct("item_no", "new_price", isnotnull("new_price").alias("stays"))
        ).alias("faults"),
        count_if(isnull("new_price")).alias("lost_items"),
    )
    reason = when(isnotnull("original"), "repeated_record").when(
        col("lost_items") == col("items"), "no_items"
    )
    return materialize(
        records.select(
            *RECORD_POSITION,
            *_PLACE_FIELDS,
            size(split("products", ";")).alias("items"),
        )
        .join(errors_by_record, list(RECORD_POSITION), "left")
        .join(duplicates, list(RECORD_POSITION), "left")
        .withColumns({"reason": reason, "faults": coalesce("faults", array())})
    )


def _with_canonical_locations(records: DataFrame) -> DataFrame:
    """Add `new_country` and `new_region`, the most frequent values per normalized country name."""
    keyed = records.withColumn("country_key", normalize_text("country"))
    country_modes, region_modes = (
        mode_per_key(keyed, ["country_key"], field, f"new_{field}")
        for field in _PLACE_FIELDS
    )
    return lookup_join(
        keyed,
        materialize(country_modes.join(region_modes, "country_key")),
        "country_key",
        hot_in=keyed,
    )


def _apply_patches(records: DataFrame, patches: DataFrame) -> DataFrame:
    """Rebuild `line_text` for each retained record, and add its `item_count` and `prices_filled` count."""

    def build_noop_patch(item_no: Column) -> Column:
        return struct(
            item_no.alias("item_no"),
            lit(None).alias("new_price"),
            lit(True).alias("stays"),
        )

    def serialize_list_field(field: str) -> Column:
        def get_patched_value(item: Column) -> Column:
            return (
                coalesce(item["fate"]["new_price"], strip(item[field]))
                if field == "prices"
                else strip(item[field])
            )

        return array_join(transform("kept", get_patched_value), ";")

    # Sort to align the patches with the items. A per-item lookup would be quadratic in a very long record.
    valid_item_nos = array_except(sequence(lit(1), "items"), "faults.item_no")
    item_patches = sort_array(
        concat("faults", transform(valid_item_nos, build_noop_patch))
    )
    items = arrays_zip(
        item_patches.alias("fate"),
        *(split(field, ";").alias(field) for field in LIST_FIELDS),
    )
    fields = (
        "name",
        "address",
        "city",
        "new_country",
        "new_region",
        *map(serialize_list_field, LIST_FIELDS),
    )
    return (
        lookup_join(
            repartition_small_scan(records, *RECORD_POSITION),
            patches.drop(*_PLACE_FIELDS),
            RECORD_POSITION,
        )
        .withColumn("kept", F.filter(items, lambda item: item["fate"]["stays"]))
        .select(
            *RECORD_POSITION,
            concat_ws("\t", *fields).alias("line_text"),
            size("kept").cast("long").alias("item_count"),
            size(array_compact("faults.new_price")).cast("long").alias("prices_filled"),
        )
    )


def _build_removal_log(validated: DataFrame, invalid_items: DataFrame) -> DataFrame:
    rejected_records = validated.filter(isnotnull("reason")).select(
        *RECORD_POSITION, "reason", "original"
    )
    return (
        invalid_items.filter(isnull("new_price"))
        .drop("new_price")
        .unionByName(rejected_records, allowMissingColumns=True)
    )


def _build_replacement_log(patches: DataFrame, invalid_items: DataFrame) -> DataFrame:
    def get_field_changes(df: DataFrame, field: str) -> DataFrame:
        replaced = df.filter(~equal_null(field, f"new_{field}")).select(
            *ITEM_POSITION, lit(field), field, f"new_{field}"
        )
        return replaced.toDF(*ITEM_POSITION, "field", "old_value", "new_value")

    prices = invalid_items.filter(isnotnull("new_price")).withColumnRenamed(
        "bad_value", "price"
    )
    locations = patches.withColumn("item_no", lit(None).cast("int"))
    return union_all(
        [
            get_field_changes(prices, "price"),
            *(get_field_changes(locations, field) for field in _PLACE_FIELDS),
        ]
    )
