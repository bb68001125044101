"""Streaming store metrics: visit sessionization and conversion rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.calendar import wall_clock_bucket, hour_start
from tallyhouse.functions.money import safe_ratio
from tallyhouse.loading import feeds
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pruning import date_range_filter
from tallyhouse.sources.warehouse import REMOVED, Draft, Warehouse
from tallyhouse.streaming.commits import (
    add_to_totals,
    append_deduplicated,
    commit_each_batch,
)

VISITS_TABLE = "live_store_visits"
TRAFFIC_TABLE = "live_store_traffic"
# Deduplication state: sales already counted in visits, and buyers and door readings already counted in traffic.
COUNTED_SALES_TABLE = "live_counted_visit_sales"
COUNTED_TRAFFIC_TABLE = "live_counted_traffic"

_VISITOR_KEY = ("store_id", "customer_id")
# Date columns used to prune reads of stored visits, mapped to their source timestamp columns.
_VISIT_DAY_COLUMNS = {"start_day": "visit_start", "end_day": "visit_end"}


def _build_visit_aggregations() -> list[Column]:
    return [
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
    ]


def _merge_intervals(intervals: DataFrame, max_gap: Column) -> DataFrame:
    """Merge each visitor's time intervals that overlap or are at most `max_gap` apart.

    If a `stored` interval now starts earlier, also return a tombstone (`REMOVED`) for its old start time.
    """
    visitor_window = Window.partitionBy(*_VISITOR_KEY).orderBy(
        "visit_start", "visit_end"
    )
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_starts = collect_set(when(col("stored"), col("visit_start")))
    return (
        intervals.withColumn("_opens", col("visit_start") > max_previous_end + max_gap)
        .withColumn("_visit_no", count_if("_opens").over(visitor_window))
        .groupBy(*_VISITOR_KEY, "_visit_no")
        .agg(
            *_build_visit_aggregations(),
            array_union(stored_starts, array(F.min("visit_start"))).alias("_starts"),
        )
        .withColumn("_start", explode("_starts"))
        .withColumns(
            {REMOVED: col("_start") > col("visit_start"), "visit_start": col("_start")}
        )
        .drop("_visit_no", "_starts", "_start")
    )


def store_visits(
    messages: DataFrame, warehouse: Warehouse, pause_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize on-time sales by store and customer into one row per visit, split at gaps over `pause_minutes`.

    A visit is emitted as soon as it starts, and later sales can extend it or merge two existing visits; a session
    window would delay output until the watermark passes. Sales are pre-aggregated into `pause_minutes` buckets,
    which never span two visits, so even a hot key contributes few rows per day to the window.
    """
    max_gap = expr(f"INTERVAL {pause_minutes} MINUTES")
    date_columns = {
        date_col: col(timestamp_col).cast("date")
        for date_col, timestamp_col in _VISIT_DAY_COLUMNS.items()
    }

    def overlaps_padded_range(first_day: Column, last_day: Column) -> Column:
        padding_days = pause_minutes // (24 * 60) + 1
        return (col("end_day") >= first_day - padding_days) & (
            col("start_day") <= last_day + padding_days
        )

    def upsert_visits(batch_df: DataFrame, txn: Draft) -> None:
        new_sales = append_deduplicated(
            txn, COUNTED_SALES_TABLE, batch_df, ["feed_id"], "sent_at"
        )
        time_bucket = wall_clock_bucket("visit_start", 60 * pause_minutes).alias(
            "_slot"
        )
        new_intervals = (
            new_sales.groupBy(*_VISITOR_KEY, time_bucket)
            .agg(*_build_visit_aggregations())
            .drop("_slot")
        )
        txn.create(VISITS_TABLE, new_intervals.withColumns(date_columns).schema)
        visits_in_range = txn.read(
            VISITS_TABLE,
            date_range_filter(
                new_sales.withColumns(date_columns), "start_day", overlaps_padded_range
            ),
        )
        matched_visits = lookup_join(
            visits_in_range,
            new_sales.select(*_VISITOR_KEY).distinct(),
            _VISITOR_KEY,
            "left_semi",
        )
        intervals = matched_visits.withColumn("stored", lit(True)).unionByName(
            new_intervals, allowMissingColumns=True
        )
        txn.upsert(
            VISITS_TABLE,
            _merge_intervals(intervals, max_gap).withColumns(date_columns),
            ["visit_start", *_VISITOR_KEY],
        )

    sale_events = messages.filter(
        feeds.is_timely_sale() & feeds.all_not_null(_VISITOR_KEY)
    ).select(
        "feed_id",
        "sent_at",
        *_VISITOR_KEY,
        col("sold_at").alias("visit_start"),
        col("sold_at").alias("visit_end"),
        lit(1).alias("line_count"),
        zeroifnull("quantity_ordered").alias("units"),
    )
    return commit_each_batch(sale_events, warehouse, VISITS_TABLE, upsert_visits)


def stored_visits(warehouse: Warehouse) -> DataFrame:
    """Read the visits maintained by `store_visits`."""
    return warehouse.read(VISITS_TABLE).drop(*_VISIT_DAY_COLUMNS)


def store_traffic(
    messages: DataFrame, readings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain distinct buyers and footfall per store and clock hour from the POS and door counter streams.

    Arbitrarily late rows must be counted, which rules out a watermarked outer join. Instead, the streams are
    unioned, and each new buyer or reading is added to the totals for its store and hour.
    """
    store_hour_key = ("hour_start", "store_id")
    buyer_events = messages.filter(
        feeds.is_kind("new") & feeds.all_not_null([*_VISITOR_KEY, "sold_at"])
    ).select(
        hour_start("sold_at").alias("hour_start"),
        "store_id",
        col("customer_id").alias("counted_id"),
        lit(1).alias("buyers"),
        lit(0).alias("footfall"),
    )
    footfall_events = readings.filter(
        feeds.all_not_null(["store_id", "counted_at"]) & (col("visitors") >= 0)
    ).select(
        hour_start("counted_at").alias("hour_start"),
        "store_id",
        col("reading_id").alias("counted_id"),
        lit(0).alias("buyers"),
        col("visitors").alias("footfall"),
    )

    def update_traffic_totals(batch_df: DataFrame, txn: Draft) -> None:
        new_events = append_deduplicated(
            txn,
            COUNTED_TRAFFIC_TABLE,
            batch_df,
            [*store_hour_key, "buyers", "counted_id"],
            "hour_start",
        )
        increments = new_events.groupBy(*store_hour_key).agg(
            F.sum("buyers").alias("buyers"), F.sum("footfall").alias("footfall")
        )
        increments_with_day = increments.withColumn(
            "day", col("hour_start").cast("date")
        )
        add_to_totals(txn, TRAFFIC_TABLE, increments_with_day, ["day", *store_hour_key])

    return commit_each_batch(
        buyer_events.unionByName(footfall_events),
        warehouse,
        TRAFFIC_TABLE,
        update_traffic_totals,
    )


def conversion(traffic: DataFrame) -> DataFrame:
    """Return hourly traffic with its conversion rate (buyers per visitor), which is null when footfall is zero."""
    rate = safe_ratio("buyers", "footfall").alias("conversion")
    return traffic.select("store_id", "hour_start", "buyers", "footfall", rate)
