"""Streaming ingestion of raw data into the warehouse: export files, POS messages and customer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.money import as_double, line_amount
from tallyhouse.loading import feeds
from tallyhouse.loading.customer_changes import stage_customer_changes
from tallyhouse.loading.export import (
    ITEMS_TABLE,
    REJECTS_TABLE,
    Export,
    bad_items,
    good_items,
    parse_items,
)
from tallyhouse.loading.load import quarantine
from tallyhouse.schema import CUSTOMER, EXPORT_LINES
from tallyhouse.sources.export_files import (
    records_from_lines,
    records_from_text,
    scan_text,
)
from tallyhouse.sources.warehouse import Draft, Snapshot, Warehouse, empty_dataframe
from tallyhouse.streaming.commits import append_deduplicated, commit_each_batch

MESSAGES_TABLE = "order_messages"
# Maps each `file_id` ingested by the export stream to its path.
INGESTED_FILES_TABLE = "ingested_export_files"

_MAX_FILE_ID_NOTE = "highest_export_file_id"


def ingest_exports(
    input_dir: str, warehouse: Warehouse, max_bytes: int | None = None
) -> DataStreamWriter:
    """Stream export files from a directory, appending valid and rejected items to separate tables."""
    with warehouse.commit() as txn:
        empty_items = parse_items(
            records_from_lines(empty_dataframe(warehouse.spark, EXPORT_LINES.schema))
        )
        txn.create(ITEMS_TABLE, good_items(empty_items).schema)
        txn.create(REJECTS_TABLE, bad_items(empty_items).schema)

    def append_items(batch_df: DataFrame, txn: Draft) -> None:
        max_file_id = txn.notes.get(_MAX_FILE_ID_NOTE, 0)
        export = Export(records_from_text(batch_df, max_file_id))
        quarantine(txn, export)
        files = txn.append(
            INGESTED_FILES_TABLE,
            export.records.select("file_id", "file_path").distinct(),
        )
        txn.notes[_MAX_FILE_ID_NOTE] = max(
            max_file_id, files.agg(F.max("file_id")).first()[0] or 0
        )

    reader = warehouse.spark.readStream
    text_stream = scan_text(
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader,
        input_dir,
    )
    # Line numbers depend on file read order, so the batch is not staged first.
    return commit_each_batch(
        text_stream, warehouse, ITEMS_TABLE, append_items, staged=False
    )


def summarize_ingested_files(snapshot: Snapshot) -> DataFrame:
    """Return valid and rejected item counts, stated revenue and order date range per ingested export file."""
    items = snapshot.read(ITEMS_TABLE).unionByName(
        snapshot.read(REJECTS_TABLE), allowMissingColumns=True
    )
    return items.groupBy("file_id").agg(
        count_if(isnull("reason")).alias("good_items"),
        count("reason").alias("bad_items"),
        as_double(zeroifnull(F.sum(line_amount()))).alias("stated_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def ingest_orders(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append deduplicated POS messages, partitioned by day and `status` (on_time, late or invalid)."""
    status = (
        when(~feeds.is_valid_message(), "invalid")
        .when(feeds.is_kind("new") & feeds.is_late(), "late")
        .otherwise("on_time")
    )

    def append_messages(batch_df: DataFrame, txn: Draft) -> None:
        append_deduplicated(
            txn,
            MESSAGES_TABLE,
            batch_df,
            ["feed_id"],
            "sent_at",
            partition_by=["status"],
        )

    return commit_each_batch(
        messages.withColumn("status", status),
        warehouse,
        MESSAGES_TABLE,
        append_messages,
    )


def upsert_customers(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each customer's latest valid change into the customer table, regardless of arrival order."""

    def apply_changes(batch_df: DataFrame, txn: Draft) -> None:
        stage_customer_changes(txn, batch_df)

    return commit_each_batch(changes, warehouse, CUSTOMER.name, apply_changes)
