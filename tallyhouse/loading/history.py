"""Customer address history (SCD Type 2) and point-in-time attribution of sales to the customer's country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.calendar import wall_clock_seconds, month_start
from tallyhouse.functions.money import as_double
from tallyhouse.loading import feeds
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.operators.running import is_hot_key, with_last_before, with_sum_before
from tallyhouse.schema import COUNTRY, CUSTOMER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

HISTORY_TABLE = "customer_address_history"

_ADDRESS = ("address", "city", "country_id")
# Sentinel earlier than any timestamp, so a customer's stored row sorts before all of their changes.
_MIN_EPOCH_SECONDS = -(10**13)


def _hot_key_minute_bucket(events: DataFrame, epoch_seconds: Column) -> Column:
    """Bucket the events of hot customer keys by minute to spread skewed data across tasks."""
    return when(is_hot_key(events, "customer_id"), floor(epoch_seconds / 60))


def _deduplicate_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Keep the change with the highest `change_id` for each customer and timestamp."""
    dedup_keys = ["customer_id", "changed_at"]
    return latest_per_key(
        changes.select(*dedup_keys, "change_id", *columns), dedup_keys, ["change_id"]
    ).drop("change_id")


def build_address_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build one row per customer address version from the stored customers and their valid changes.

    `valid_from` is null for the stored row and `valid_to` is null for the current version. A change that does
    not modify the address creates no new version.
    """
    address_events = customers.select("customer_id", *_ADDRESS).unionByName(
        _deduplicate_changes(changes, *_ADDRESS), allowMissingColumns=True
    )
    address = struct(*_ADDRESS)
    epoch_seconds = coalesce(wall_clock_seconds("changed_at"), lit(_MIN_EPOCH_SECONDS))
    partition_keys = ["customer_id"]
    minute_bucket = _hot_key_minute_bucket(changes, epoch_seconds)
    return (
        with_last_before(
            address_events, address, partition_keys, epoch_seconds, minute_bucket
        )
        .filter(~address.eqNullSafe(col("last_before")))
        .transform(
            with_sum_before, lit(1), partition_keys, epoch_seconds, minute_bucket
        )
        .transform(
            with_last_before,
            "changed_at",
            partition_keys,
            -epoch_seconds,
            -minute_bucket,
        )
        .select(
            "customer_id",
            (col("sum_before") + 1).cast("int").alias("version_no"),
            *_ADDRESS,
            col("changed_at").alias("valid_from"),
            col("last_before").alias("valid_to"),
        )
    )


def store_address_history(
    model: SalesModel, customer_feed: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the address history and the rejected changes in a single commit."""
    valid_changes, rejects = feeds.split_customer_changes(
        customer_feed, model.countries
    )
    with warehouse.commit() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                HISTORY_TABLE, build_address_versions(model.customers, valid_changes)
            ),
            lambda: txn.replace(feeds.CUSTOMER_REJECTS_TABLE, rejects.distinct()),
        )


def with_country_as_of(
    model: SalesModel, sales: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the customer's `country_id` as of `sold_at` to each sale, or null if it is unknown.

    This as-of join unions sales and changes into one timeline per customer and forward-fills the country. Unlike
    a range join, it avoids a cross product of each customer's sales and changes.
    """
    country_changes = _deduplicate_changes(changes, "country_id").withColumnsRenamed(
        {"changed_at": "sold_at", "country_id": "_moved_to"}
    )
    events = sales.filter(isnotnull("customer_id")).unionByName(
        country_changes, allowMissingColumns=True
    )
    is_sale = isnull("_moved_to")
    minute_bucket = _hot_key_minute_bucket(events, wall_clock_seconds("sold_at"))
    filled_events = with_last_before(
        events, "_moved_to", ["customer_id"], struct("sold_at", is_sale), minute_bucket
    )
    sales_with_country = model.follow(
        filled_events.filter(is_sale), CUSTOMER, "country_id", how="left", hot_in=sales
    ).select(*sales.columns, coalesce("last_before", "country_id").alias("country_id"))
    return sales_with_country.unionByName(
        sales.filter(isnull("customer_id")), allowMissingColumns=True
    )


def compute_monthly_sales_by_home_country(
    model: SalesModel, order_feed: DataFrame, customer_feed: DataFrame
) -> DataFrame:
    """Aggregate line count and revenue by month and the customer's country at the time of sale (null if unknown).

    Sales are pre-aggregated by customer and timestamp, since time bucketing cannot split rows that share both.
    """
    filtered_feed = order_feed.filter(
        feeds.all_not_null(["sold_at", "quantity_ordered"])
    )
    sales = materialize(
        model.with_amount(
            feeds.sales(filtered_feed, *feeds.LINE_FIELDS), hot_in=filtered_feed
        )
        .groupBy("customer_id", "sold_at")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )
    changes, _ = feeds.split_customer_changes(customer_feed, model.countries)
    return (
        model.follow(
            with_country_as_of(model, sales, changes),
            COUNTRY,
            "country_name",
            how="left",
        )
        .groupBy(
            month_start(col("sold_at").cast("date")).alias("sale_month"), "country_name"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            as_double(F.sum("revenue")).alias("revenue"),
        )
    )
