"""Reports maintained incrementally from a stream.

Each batch updates only the affected rows, using the warehouse model's prices and locations at processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import reports
from tallyhouse.analysis.pauses import order_days, with_longest_gap
from tallyhouse.functions.money import as_double
from tallyhouse.loading import feeds
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pruning import id_range_filter
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.commits import (
    add_to_totals,
    append_deduplicated,
    commit_each_batch,
)
from tallyhouse.streaming.leaders import update_top_customers

DAILY_SALES_TABLE = "live_daily_region_sales"
TOP_CUSTOMERS_TABLE = "live_top_customers"
ORDER_GAPS_TABLE = "live_order_gaps"
# Deduplication state: sales already included in the daily totals.
COUNTED_SALES_TABLE = "live_counted_sales"
# The contribution of each order line's latest message to the top-customer totals.
ACTIVE_LINES_TABLE = "live_standing_lines"


def daily_region_sales(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the count and exact revenue of on-time sales per day and region, regardless of arrival time."""

    def add_sales(batch_df: DataFrame, txn: Draft) -> None:
        model = SalesModel.from_warehouse(txn)
        new_sales = append_deduplicated(
            txn, COUNTED_SALES_TABLE, batch_df, ["feed_id"], "sent_at"
        )
        sales = model.with_amount(new_sales, hot_in=new_sales).withColumn(
            "sale_date", col("sold_at").cast("date")
        )
        increments = model.sum_by_place(
            sales, ["region_name"], ["sale_date"], line_count=lit(1), revenue="amount"
        )
        add_to_totals(txn, DAILY_SALES_TABLE, increments, ["sale_date", "region_name"])

    on_time_sales = messages.filter(
        feeds.is_timely_sale() & feeds.all_not_null(feeds.LINE_FIELDS)
    )
    sale_lines = on_time_sales.select("feed_id", "sent_at", *feeds.LINE_FIELDS)
    return commit_each_batch(sale_lines, warehouse, DAILY_SALES_TABLE, add_sales)


def stored_daily_sales(warehouse: Warehouse) -> DataFrame:
    """Read the totals maintained by `daily_region_sales`."""
    return warehouse.read(DAILY_SALES_TABLE).select(
        "sale_date", "region_name", "line_count", as_double("revenue")
    )


def top_customers(
    messages: DataFrame, warehouse: Warehouse, places: int = 5
) -> DataStreamWriter:
    """Maintain each quarter's top customers as sales, corrections and voids arrive in any order.

    When a line's latest message changes, its old amount is retracted from the old customer and quarter, and its
    new amount is added to the new ones. Reads of stored lines are pruned to the batch's order ID ranges.
    """

    def get_latest_lines(batch_df: DataFrame, model: SalesModel) -> DataFrame:
        lines = model.with_amount(
            feeds.with_order_date(feeds.get_latest_valid_messages(batch_df)),
            how="left",
            hot_in=batch_df,
        )
        non_void_amount = when(~feeds.is_kind("void"), col("amount")).alias("amount")
        lines_with_quarter = lines.withColumns(reports.quarter_columns())
        return lines_with_quarter.select(
            "order_id",
            *feeds.MESSAGE_ORDER,
            *reports.CUSTOMER_QUARTER_KEY,
            non_void_amount,
        )

    def update_rankings(
        txn: Draft, previous_lines: DataFrame, current_lines: DataFrame
    ) -> None:
        signed_lines = current_lines.withColumn("sign", lit(1)).unionByName(
            previous_lines.withColumn("sign", lit(-1))
        )
        increments = (
            signed_lines.filter(isnotnull("amount"))
            .groupBy(*reports.CUSTOMER_QUARTER_KEY)
            .agg(
                F.sum("sign").alias("line_count"),
                F.sum(col("sign") * col("amount")).alias("revenue"),
            )
        )
        txn.replace(TOP_CUSTOMERS_TABLE, update_top_customers(txn, increments, places))

    def apply_messages(batch_df: DataFrame, txn: Draft) -> None:
        incoming_lines = get_latest_lines(batch_df, SalesModel.from_warehouse(txn))
        txn.create(ACTIVE_LINES_TABLE, incoming_lines.schema)
        lines_in_range = txn.read(
            ACTIVE_LINES_TABLE, id_range_filter(batch_df, "order_id")
        )
        previous_lines = materialize(
            lookup_join(
                lines_in_range,
                batch_df.select("order_id").distinct(),
                "order_id",
                "left_semi",
            )
        )
        current_lines = materialize(
            latest_per_key(
                previous_lines.unionByName(incoming_lines),
                ["order_id"],
                feeds.MESSAGE_ORDER,
            )
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(ACTIVE_LINES_TABLE, current_lines, ["order_id"]),
            lambda: update_rankings(txn, previous_lines, current_lines),
        )

    return commit_each_batch(
        messages.filter(feeds.is_valid_message()),
        warehouse,
        TOP_CUSTOMERS_TABLE,
        apply_messages,
    )


def longest_order_gaps(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each customer's longest gap between purchases.

    A late-arriving line can split the longest gap, after which any other gap may be the longest. The state is
    therefore each customer's set of order dates, bounded by the calendar. Each batch emits only updated customers.
    """
    gaps = with_longest_gap(order_days(lines)).select(
        "customer_id", "line_count", "longest_gap_days", "gap_start", "gap_end"
    )
    return commit_each_batch(
        gaps,
        warehouse,
        ORDER_GAPS_TABLE,
        lambda batch_df, txn: txn.upsert(ORDER_GAPS_TABLE, batch_df, ["customer_id"]),
    )
