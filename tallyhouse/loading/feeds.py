"""Validation and ordering rules for the order and customer change feeds, shared by batch and streaming jobs.

Both feeds have at-least-once delivery, and messages with the same id are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.schema import CUSTOMER_FEED

# Fields required to build an order line from an order feed message.
LINE_FIELDS = ("customer_id", "product_id", "sold_at", "quantity_ordered")
LATE_AFTER_HOURS = 24
# Sort columns that determine the latest message for each order line.
MESSAGE_ORDER = ("sent_at", "feed_id")

ORDER_REJECTS_TABLE = "order_feed_rejects"
CUSTOMER_REJECTS_TABLE = "customer_feed_rejects"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (isnotnull(column) for column in columns))


def is_kind(change_kind: str) -> Column:
    """Return whether an order message has exactly the given `change_kind`; never null."""
    return col("change_kind").eqNullSafe(change_kind)


def is_valid_message() -> Column:
    """Return whether a message has an `order_id` and is either a `void` or a complete `new` or `fix`; never null."""
    is_complete_upsert = (is_kind("new") | is_kind("fix")) & all_not_null(LINE_FIELDS)
    return isnotnull("order_id") & (is_kind("void") | is_complete_upsert)


def is_late() -> Column:
    """Return whether a message was sent more than a day after the sale; null if `sold_at` is null."""
    return col("sent_at") - col("sold_at") > expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")


def is_timely_sale() -> Column:
    """Return whether a message is a `new` sale sent within a day of `sold_at`, regardless of arrival time."""
    return is_kind("new") & ~is_late()


def sales(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `feed_id` and `columns` for deduplicated `new` messages. Later corrections are not applied."""
    return feed.filter(is_kind("new")).select("feed_id", *columns).distinct()


def get_latest_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message per order line by `sent_at`, breaking ties by highest `feed_id`."""
    return latest_per_key(feed.filter(is_valid_message()), ["order_id"], MESSAGE_ORDER)


def with_order_date(messages: DataFrame) -> DataFrame:
    """Add `order_date`, the date part of `sold_at`."""
    return messages.withColumn("order_date", col("sold_at").cast("date"))


def split_customer_changes(
    feed: DataFrame, countries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split changes into those that satisfy the customer table's constraints and rejects with a `reason`."""
    country_lookup = countries.select("country_id", lit(True).alias("_known"))
    reason = when(~all_not_null(CUSTOMER_FEED.columns), "missing_value").when(
        isnull("_known"), "unknown_country"
    )
    validated = lookup_join(feed, country_lookup, "country_id", "left").select(
        *CUSTOMER_FEED.columns, reason.alias("reason")
    )
    return validated.filter(isnull("reason")).drop("reason"), validated.filter(
        isnotnull("reason")
    )
