"""Apply the customer change feed to the customer table. Shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tallyhouse.loading import feeds
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.schema import COUNTRY, CUSTOMER
from tallyhouse.sources.warehouse import VERSION, Draft, Snapshot

# Sort columns that determine the latest change for each customer.
_CHANGE_ORDER = ("changed_at", "change_id")


def stage_customer_changes(txn: Draft, changes: DataFrame) -> None:
    """Upsert each customer's latest valid change and write invalid changes to the rejects table.

    Changes are versioned by event time, so arrival order does not matter and the customer table is never read.
    """
    valid_changes, rejects = feeds.split_customer_changes(
        changes, txn.read(COUNTRY.name)
    )
    latest_changes = latest_per_key(
        valid_changes, [CUSTOMER.key], _CHANGE_ORDER
    ).withColumn(VERSION, struct(*_CHANGE_ORDER))
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(
            CUSTOMER.name, latest_changes.drop(*_CHANGE_ORDER), [CUSTOMER.key]
        ),
        lambda: txn.upsert(
            feeds.CUSTOMER_REJECTS_TABLE, rejects.distinct(), ["change_id"]
        ),
    )


def exclude_rejected_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Filter out changes that are already in the rejects table."""
    if feeds.CUSTOMER_REJECTS_TABLE not in snapshot.tables:
        return changes
    rejected_ids = snapshot.read(feeds.CUSTOMER_REJECTS_TABLE).select("change_id")
    return lookup_join(changes, rejected_ids, "change_id", "left_anti")
