"""Jobs that read the denormalized export and load it into the sales model."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading import load
from tallyhouse.loading.export import good_items, parse_items
from tallyhouse.loading.merge import merge_export
from tallyhouse.loading.refresh import refresh_model
from tallyhouse.loading.stored_model import load_progress, build_load_summary
from tallyhouse.model import SalesModel
from tallyhouse.plans.workspace import (
    read_archived_records,
    open_output,
    restore_export_files,
    create_working_copy,
)
from tallyhouse.reports import (
    country_rank_in_region,
    publish_reports,
    aggregate_lines,
    table_of,
)
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FEED,
    MODEL_TABLES,
    ORDER_FEED,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources.export_files import read_export
from tallyhouse.sources.warehouse import Warehouse


def scan_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export's text files into records of eleven fields, each with its file ID and line number."""
    return read_export(spark, restore_export_files(spark, folder)).drop("file_path")


def parse_export_items(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the export's six parallel lists into one typed row per valid item."""
    return good_items(parse_items(read_archived_records(spark, folder)))


def normalize_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the export files into the six validated tables and return their row counts and the reject count."""
    warehouse = open_output(spark, output)
    load.load_export(warehouse, restore_export_files(spark, folder))
    return build_load_summary(warehouse.snapshot())


def export_to_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the export files, publish all eleven reports and return the country ranking."""
    warehouse = open_output(spark, output)
    load.load_export(warehouse, restore_export_files(spark, folder))
    publish_reports(warehouse)
    return warehouse.read(table_of(country_rank_in_region)).orderBy(
        "Region", "CountryRegionalRank", "Country"
    )


def resume_stopped_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate recovery: interrupt a load mid-table, rerun it twice and return which run committed each table."""

    def interrupt_at_category(table: Table) -> None:
        if table is CATEGORY:
            raise InterruptedError

    root = open_output(spark, output).root
    export_path = restore_export_files(spark, folder)
    with suppress(InterruptedError):
        load.resume_load(
            Warehouse(spark, root), export_path, before_commit=interrupt_at_category
        )
    for _ in range(2):
        load.resume_load(Warehouse(spark, root), export_path)
    return load_progress(Warehouse(spark, root).snapshot())


def append_export_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the export to the stored model with new IDs and return each table's row counts before and after."""
    return load.append_export(
        create_working_copy(spark, folder, output, *MODEL_TABLES),
        read_archived_records(spark, folder),
    )


def merge_export_into_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert dimension rows for the export's unmatched names, append its items and return the new order lines."""
    return merge_export(
        create_working_copy(spark, folder, output, *MODEL_TABLES),
        read_archived_records(spark, folder),
    )


def refresh_model_and_reports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply both feeds and the export to the model and its reports, and return the changes per country and year."""
    source = SalesModel.open(spark, folder)
    warehouse = create_working_copy(
        spark, folder, open_output(spark, output).root, *MODEL_TABLES
    )
    snapshot = warehouse.snapshot()
    line_aggregates = aggregate_lines(snapshot)
    if table_of(country_rank_in_region) not in snapshot.tables:
        publish_reports(warehouse, sums=line_aggregates)
    inputs = (
        source.table(CUSTOMER_FEED),
        source.table(ORDER_FEED),
        read_archived_records(spark, folder),
    )
    return refresh_model(warehouse, *inputs, sums=line_aggregates)


def _build_tables(
    spark: SparkSession, folder: str, output: str | None, *tables: Table
) -> DataFrame:
    warehouse = open_output(spark, output)
    load.load_tables(warehouse, read_archived_records(spark, folder), *tables)
    return warehouse.read(tables[-1].name)


def build_region(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the region table: the export's distinct regions, with IDs assigned in name order."""
    return _build_tables(spark, folder, output, REGION)


def build_country(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the country table: one row per country, with the region from its first record."""
    return _build_tables(spark, folder, output, REGION, COUNTRY)


def build_customer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the customer table: one customer per record, with the name split and the country resolved."""
    return _build_tables(spark, folder, output, REGION, COUNTRY, CUSTOMER)


def build_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the category table: one row per category, with its latest description."""
    return _build_tables(spark, folder, output, CATEGORY)


def build_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the product table: the distinct combinations of name, price and category."""
    return _build_tables(spark, folder, output, CATEGORY, PRODUCT)


def build_orderdetail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the fact table: one order line per valid item, with its primary and foreign keys."""
    return _build_tables(spark, folder, output, *MODEL_TABLES)
