"""The incremental load: only an export's unknown names join the dimensions, and each file counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.text import full_name
from tallyhouse.loading import builders
from tallyhouse.loading.export import ITEM_POSITION, RECORD_POSITION, Export
from tallyhouse.loading.load import (
    offset_file_ids,
    write_in_dependency_order,
    record_load,
)
from tallyhouse.loading.lookups import NAME_COLUMN, resolve_or_fail, stored_name
from tallyhouse.loading.stored_model import (
    LOADED_FILES_TABLE,
    create_model_tables,
    get_max_ids,
)
from tallyhouse.model import SalesModel
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.quality.constraints import enforce_constraints
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    MODEL_TABLES,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources.export_files import file_fingerprints
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Draft, Warehouse


def merge_export(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Merge an export into the stored model in one commit, and return the order lines that it added.

    Stored rows never change. A name that is not stored yet gets one new row, with ids continuing in name
    order, and every purchase is appended under the highest ids of its names. Files are remembered by their
    content, so one that any earlier load took in, under whatever name, adds nothing.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as draft:
        return stage_export(draft, records, strict)


def stage_export(draft: Draft, records: DataFrame, strict: bool = False) -> DataFrame:
    """`merge_export` as part of a larger commit."""
    create_model_tables(draft)
    records = offset_file_ids(draft, records)
    new_files = _find_unloaded_files(draft, records)
    if new_files.isEmpty():
        return draft.read(ORDER_DETAIL.name).limit(0)

    export = Export(
        lookup_join(records, new_files.select("file_id"), "file_id", "left_semi"),
        strict,
    )
    stored = {dimension: draft.read(dimension.name) for dimension in NAME_COLUMN}
    highest = get_max_ids(draft, MODEL_TABLES)
    added: dict[Table, DataFrame] = {}

    def append_table(table: Table) -> None:
        merged = SalesModel.from_warehouse(draft)
        if table is ORDER_DETAIL:
            rows = builders.build_order_lines(export, merged, highest[table])
        else:
            rows = _build_new_dimension_rows(table, export, merged, highest[table])
        added[table] = draft.append(table.name, rows)

    write_in_dependency_order(
        draft.spark,
        append_table,
        lambda: record_load(draft, export, new_files.dropna(subset="file_id")),
    )
    enforce_constraints(added, stored)
    return added[ORDER_DETAIL]


def _find_unloaded_files(draft: Draft, records: DataFrame) -> DataFrame:
    files = file_fingerprints(records)
    draft.create(LOADED_FILES_TABLE, files.schema)
    return materialize(
        files.join(
            draft.read(LOADED_FILES_TABLE), ["record_count", "fingerprint"], "left_anti"
        )
    )


def _get_latest_customers(export: Export) -> DataFrame:
    customers = builders.extract_customers(export).withColumn("full_name", full_name())
    return latest_per_key(customers, ["full_name"], RECORD_POSITION)


def _get_latest_products(export: Export) -> DataFrame:
    products = export.purchases.select(
        *ITEM_POSITION, "product_name", "unit_price", "category_name"
    )
    return latest_per_key(products, ["product_name"], ITEM_POSITION)


_DIMENSION_EXTRACTORS = {
    REGION: builders.stated_regions,
    COUNTRY: builders.stated_countries,
    CUSTOMER: _get_latest_customers,
    CATEGORY: builders.stated_categories,
    PRODUCT: _get_latest_products,
}


def _build_new_dimension_rows(
    dimension: Table, export: Export, merged: SalesModel, after: int
) -> DataFrame:
    name = NAME_COLUMN[dimension]
    known = merged.table(dimension).select(stored_name(dimension)).distinct()
    rows = _DIMENSION_EXTRACTORS[dimension](export).join(known, name, "left_anti")
    for parent in dimension.parents:
        rows = resolve_or_fail(rows, parent, merged.table(parent))
    return builders.assign_surrogate_keys(dimension, rows, [name], after)
