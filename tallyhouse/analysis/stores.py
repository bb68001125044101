"""Store analytics: revenue relative to floor area and footfall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hour,
    isnotnull,
    rank,
    weekday,
    zeroifnull,
)

from tallyhouse.functions.money import as_double, safe_ratio
from tallyhouse.loading import feeds
from tallyhouse.model import SalesModel
from tallyhouse.schema import DOOR_COUNTS, ORDER_FEED, STORE


def _get_valid_store_sales(model: SalesModel, *columns: str) -> DataFrame:
    """Return deduplicated sales that have a store and an `amount`."""
    orders = model.table(ORDER_FEED).filter(
        feeds.all_not_null(["store_id", "quantity_ordered"])
    )
    return model.with_amount(
        feeds.sales(orders, "store_id", "product_id", "quantity_ordered", *columns),
        hot_in=orders,
    )


def _get_valid_footfall_readings(model: SalesModel, *columns: str) -> DataFrame:
    """Return deduplicated readings, excluding negative values from faulty door counters."""
    readings = model.table(DOOR_COUNTS).filter(col("visitors") >= 0)
    return readings.select("reading_id", "store_id", "visitors", *columns).distinct()


def compute_store_performance(model: SalesModel) -> DataFrame:
    """Compute each store's revenue, buyers, footfall, revenue per visitor and per square metre, and revenue rank.

    Sales are pre-aggregated by customer to reduce skew from busy stores. The ranking runs on one row per store.
    """
    store_sales = (
        _get_valid_store_sales(model, "customer_id")
        .groupBy("store_id", "customer_id")
        .agg(F.sum("amount").alias("revenue"))
        .groupBy("store_id")
        .agg(F.sum("revenue").alias("revenue"), count("customer_id").alias("buyers"))
    )
    footfall = (
        _get_valid_footfall_readings(model)
        .groupBy("store_id")
        .agg(F.sum("visitors").alias("footfall"))
    )
    return (
        model.table(STORE)
        .join(store_sales, "store_id", "left")
        .join(footfall, "store_id", "left")
        .withColumns(
            {
                measure: zeroifnull(measure)
                for measure in ("revenue", "buyers", "footfall")
            }
        )
        .select(
            "store_id",
            "store_name",
            as_double("revenue"),
            "buyers",
            "footfall",
            safe_ratio("revenue", "footfall").alias("revenue_per_visitor"),
            safe_ratio("revenue", "floor_area").alias("revenue_per_area"),
            rank()
            .over(Window.orderBy(desc("revenue")))
            .cast("long")
            .alias("store_rank"),
        )
    )


def compute_hourly_store_activity(model: SalesModel) -> DataFrame:
    """Compute each store's footfall, sales and revenue by hour of the week, for staff planning. Monday is day 1.

    `footfall_share` is the hour's share of the store's visitors; each window partition has at most 168 rows.
    """
    sales = _get_valid_store_sales(model, "sold_at").select(
        "store_id", col("sold_at").alias("moment"), "amount"
    )
    readings = _get_valid_footfall_readings(model, "counted_at").select(
        "store_id", col("counted_at").alias("moment"), "visitors"
    )
    hourly = (
        sales.unionByName(readings, allowMissingColumns=True)
        .filter(isnotnull("moment"))
        .groupBy(
            "store_id",
            (weekday("moment") + 1).alias("day_of_week"),
            hour("moment").alias("hour_of_day"),
        )
        .agg(
            zeroifnull(F.sum("visitors")).alias("footfall"),
            count("amount").alias("line_count"),
            as_double(zeroifnull(F.sum("amount"))).alias("revenue"),
        )
    )
    total_footfall = F.sum("footfall").over(Window.partitionBy("store_id"))
    return model.follow(hourly, STORE, how="left_semi").withColumn(
        "footfall_share", safe_ratio("footfall", total_footfall)
    )
