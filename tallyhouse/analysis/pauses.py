"""Gaps between customer purchases and lapsed customer detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    count,
    datediff,
    get,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.calendar import days_since_previous
from tallyhouse.functions.text import full_name
from tallyhouse.model import SalesModel


def order_days(lines: DataFrame) -> DataFrame:
    """Return each customer's `line_count` and sorted distinct `days` from batch or streaming order lines.

    The set holds at most 366 dates per year regardless of a customer's line count, and each task partially
    aggregates its lines into such a set before the shuffle.
    """
    return lines.groupBy("customer_id").agg(
        count("*").alias("line_count"),
        sort_array(collect_set("order_date")).alias("days"),
    )


def with_longest_gap(customer_days: DataFrame) -> DataFrame:
    """Add `longest_gap_days`, `gap_start` and `gap_end` to the `order_days` output, using the earliest gap on ties.

    Multiple lines all on one day give a gap of 0. A single line gives a null gap, with its date as `gap_end`.
    """
    days = col("days")
    has_multiple_days = size(days) > 1
    has_multiple_lines = col("line_count") > 1
    end_index = when(
        has_multiple_days, array_position("_gaps", array_max("_gaps")).cast("int") - 1
    ).otherwise(0)
    return (
        customer_days.withColumn("_gaps", days_since_previous(days))
        .withColumn("_end_at", end_index)
        .withColumn(
            "gap_start",
            when(has_multiple_lines, get(days, greatest(col("_end_at") - 1, lit(0)))),
        )
        .withColumn("gap_end", get(days, "_end_at"))
        .withColumn("longest_gap_days", datediff("gap_end", "gap_start"))
        .drop("_gaps", "_end_at")
    )


def find_lapsed_customers(
    model: SalesModel, min_order_days: int = 3, min_days_inactive: int = 90
) -> DataFrame:
    """Find repeat customers whose inactivity, as of the latest order date, exceeds their longest previous gap."""
    repeat_customers = order_days(model.lines).filter(size("days") >= min_order_days)
    inactive_customers = (
        repeat_customers.withColumn("last_order_date", array_max("days"))
        .withColumn("days_away", datediff(model.last_day(), "last_order_date"))
        .filter(col("days_away") > min_days_inactive)
    )
    return (
        with_longest_gap(inactive_customers)
        .filter(col("days_away") > col("longest_gap_days"))
        .join(model.customers, "customer_id")
        .select(
            "customer_id",
            full_name().alias("full_name"),
            size("days").cast("long").alias("order_days"),
            "last_order_date",
            "days_away",
            "longest_gap_days",
        )
    )
