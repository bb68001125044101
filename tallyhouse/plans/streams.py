"""Jobs that replay archived input through a streaming query in batches, restarting the query between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.calendar import wall_clock_seconds
from tallyhouse.loading.export import ITEMS_TABLE
from tallyhouse.plans.workspace import read_table, create_working_copy
from tallyhouse.schema import (
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FEED,
    DOOR_COUNTS,
    EXPORT_LINES,
    ORDER_DETAIL,
    ORDER_FEED,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources.export_files import write_export_files
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest, live_reports, stores
from tallyhouse.streaming.commits import run_available_now, has_committed_batch
from tallyhouse.streaming.replay import (
    split_into_batches,
    create_landing_folder,
    replay,
)


def _create_target_warehouse(
    spark: SparkSession, folder: str, output: str | None, stream: str, *tables: Table
) -> Warehouse:
    """Return the target warehouse for a replay, seeded with the stream's lookup tables."""
    warehouse = create_working_copy(spark, folder, output, *tables)
    if has_committed_batch(warehouse, stream):
        raise ValueError(
            f"a stream has already written {stream} in {warehouse.root}; replay into a new warehouse"
        )
    return warehouse


def _read_order_messages(spark: SparkSession, folder: str) -> tuple[DataFrame, Column]:
    return read_table(spark, folder, ORDER_FEED), wall_clock_seconds("sent_at")


def stream_export_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest export files on arrival, appending valid and rejected items exactly once; return one row per file."""
    warehouse = _create_target_warehouse(spark, folder, output, ITEMS_TABLE)
    landing_path = create_landing_folder(spark)
    for batch_df in split_into_batches(
        read_table(spark, folder, EXPORT_LINES), col("file_id")
    ):
        write_export_files(batch_df, landing_path)
        run_available_now(ingest.ingest_exports(landing_path, warehouse))
    return ingest.summarize_ingested_files(warehouse.snapshot())


def stream_order_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest point-of-sale messages exactly once, classifying each as on-time, late or invalid."""
    warehouse = _create_target_warehouse(spark, folder, output, ingest.MESSAGES_TABLE)
    replay(
        partial(ingest.ingest_orders, warehouse=warehouse),
        _read_order_messages(spark, folder),
    )
    return warehouse.read(ingest.MESSAGES_TABLE).select("feed_id", "order_id", "status")


def stream_customer_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert a change stream into the customer table, rejecting changes that violate its constraints."""
    warehouse = _create_target_warehouse(
        spark, folder, output, CUSTOMER.name, CUSTOMER, COUNTRY
    )
    changes_source = read_table(spark, folder, CUSTOMER_FEED), col("change_id")
    replay(partial(ingest.upsert_customers, warehouse=warehouse), changes_source)
    return warehouse.read(CUSTOMER.name)


def stream_daily_region_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain daily revenue per region, accepting sales that arrive up to one day late."""
    warehouse = _create_target_warehouse(
        spark,
        folder,
        output,
        live_reports.DAILY_SALES_TABLE,
        PRODUCT,
        CUSTOMER,
        COUNTRY,
        REGION,
    )
    replay(
        partial(live_reports.daily_region_sales, warehouse=warehouse),
        _read_order_messages(spark, folder),
    )
    return live_reports.stored_daily_sales(warehouse)


def stream_top_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the top five customers per quarter as sales, corrections and voids arrive."""
    warehouse = _create_target_warehouse(
        spark, folder, output, live_reports.TOP_CUSTOMERS_TABLE, PRODUCT
    )
    replay(
        partial(live_reports.top_customers, warehouse=warehouse),
        _read_order_messages(spark, folder),
    )
    return warehouse.read(live_reports.TOP_CUSTOMERS_TABLE)


def stream_longest_order_gap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each customer's longest gap between orders, including when a late-arriving line splits the gap."""
    warehouse = _create_target_warehouse(
        spark, folder, output, live_reports.ORDER_GAPS_TABLE
    )
    order_lines_df = read_table(spark, folder, ORDER_DETAIL).select(
        "order_id", "customer_id", "order_date"
    )
    replay(
        partial(live_reports.longest_order_gaps, warehouse=warehouse),
        (order_lines_df, col("order_id")),
    )
    return warehouse.read(live_reports.ORDER_GAPS_TABLE)


def stream_store_visits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize point-of-sale lines into store visits as they arrive."""
    warehouse = _create_target_warehouse(spark, folder, output, stores.VISITS_TABLE)
    replay(
        partial(stores.store_visits, warehouse=warehouse),
        _read_order_messages(spark, folder),
    )
    return stores.stored_visits(warehouse)


def stream_store_conversion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the hourly conversion rate per store from the point-of-sale and door count streams."""
    warehouse = _create_target_warehouse(spark, folder, output, stores.TRAFFIC_TABLE)
    door_counts_source = read_table(spark, folder, DOOR_COUNTS), col("reading_id")
    replay(
        partial(stores.store_traffic, warehouse=warehouse),
        _read_order_messages(spark, folder),
        door_counts_source,
    )
    return stores.conversion(warehouse.read(stores.TRAFFIC_TABLE))
