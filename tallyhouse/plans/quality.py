"""Jobs that validate and clean exports, the stored model and the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading.export import (
    ITEMS_TABLE,
    REJECTS_TABLE,
    Export,
    good_items,
    parse_items,
)
from tallyhouse.loading.load import load_tables, quarantine
from tallyhouse.model import SalesModel
from tallyhouse.plans.workspace import (
    read_archived_records,
    open_output,
    read_table,
    create_working_copy,
)
from tallyhouse.quality import cleaning, constraints, customers, exports, order_lines
from tallyhouse.schema import (
    CUSTOMER,
    EXPORT_LINES,
    FEED_TABLES,
    MODEL_TABLES,
    ORDER_DETAIL,
    PRODUCT,
)


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each export file, reporting its first invalid value."""
    file_ids = read_table(spark, folder, EXPORT_LINES).select("file_id").distinct()
    return exports.validate_files(file_ids, read_archived_records(spark, folder))


def quarantine_export_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the export's valid and rejected items to separate tables and return the rejects."""
    warehouse = open_output(spark, output)
    with warehouse.commit() as transaction:
        transaction.drop(ITEMS_TABLE, REJECTS_TABLE)
        quarantine(transaction, Export(read_archived_records(spark, folder)))
    return warehouse.read(REJECTS_TABLE)


def unknown_export_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names in the export that have no match in the stored model."""
    return exports.find_unknown_names(
        read_archived_records(spark, folder), SalesModel.open(spark, folder)
    )


def export_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find names in the export with conflicting attribute values that a load must resolve."""
    return exports.find_attribute_conflicts(read_archived_records(spark, folder))


def reconcile_export_revenue(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the export, then reconcile source revenue against the loaded tables by product name."""
    warehouse = open_output(spark, output)
    records = read_archived_records(spark, folder)
    load_tables(warehouse, records, *MODEL_TABLES)
    return exports.reconcile_revenue(
        good_items(parse_items(records)), SalesModel.from_warehouse(warehouse)
    )


def fill_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the typical price for each item whose only error is a missing or unparseable price."""
    return exports.fill_missing_prices(
        Export(read_archived_records(spark, folder)), read_table(spark, folder, PRODUCT)
    )


def clean_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write cleaned export files that pass a strict load, log every change and return the cleaned records."""
    source = SalesModel.open(spark, folder)
    warehouse = open_output(spark, output)
    cleaning.clean_export(warehouse, source.table(EXPORT_LINES), source.products)
    return warehouse.read(cleaning.CLEANED_TABLE)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the model and the feeds."""
    return constraints.find_orphan_keys(
        SalesModel.open(spark, folder), MODEL_TABLES + FEED_TABLES
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in the model and the feeds, distinguishing exact duplicates from conflicts."""
    return constraints.find_duplicate_keys(
        SalesModel.open(spark, folder), MODEL_TABLES + FEED_TABLES
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and empty strings in every column of the model and the feeds."""
    return constraints.count_missing_values(
        SalesModel.open(spark, folder), MODEL_TABLES + FEED_TABLES
    )


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find potential duplicate order lines and the revenue they affect."""
    return order_lines.find_duplicate_lines(SalesModel.open(spark, folder))


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines with an unusually high quantity for their product."""
    return order_lines.find_quantity_outliers(read_table(spark, folder, ORDER_DETAIL))


def dedupe_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge duplicate customers, reassign their order lines and return the merge result for each customer."""
    warehouse = create_working_copy(spark, folder, output, CUSTOMER, ORDER_DETAIL)
    customers.merge_duplicate_customers(warehouse)
    return warehouse.read(customers.MERGES_TABLE)


def near_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customers in the same city whose names are within an edit distance of one."""
    return customers.near_duplicates(read_table(spark, folder, CUSTOMER))


def customer_households(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into households: connected components linked by shared addresses and names."""
    return customers.assign_households(read_table(spark, folder, CUSTOMER))
