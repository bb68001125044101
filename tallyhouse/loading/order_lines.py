"""Fact table operations: append sales, apply corrections, reload and publish."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc

from tallyhouse import reports
from tallyhouse.functions.calendar import quarter_label
from tallyhouse.functions.money import as_double, round_amount
from tallyhouse.loading import feeds
from tallyhouse.loading.builders import assign_surrogate_keys
from tallyhouse.loading.stored_model import get_max_ids
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.quality.constraints import enforce_constraints
from tallyhouse.schema import CUSTOMER, ORDER_DETAIL, PRODUCT
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import REMOVED, VERSION, Draft, Warehouse

QUARTERLY_SALES_TABLE = "quarterly_customer_sales"
PRICED_LINES_TABLE = "priced_order_lines"


def append_sales(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append a feed's sales to the fact table in one commit, and return the new lines.

    Surrogate keys continue from the table's maximum, ordered by customer and then message. Sales with a missing
    value go to the rejects table; unknown customers and products are accepted.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        txn.create(ORDER_DETAIL.name, ORDER_DETAIL.schema)
        is_complete = feeds.all_not_null(feeds.LINE_FIELDS)
        valid_sales = feeds.with_order_date(
            feeds.sales(feed.filter(is_complete), *feeds.LINE_FIELDS)
        )
        max_id = get_max_ids(txn, [ORDER_DETAIL])[ORDER_DETAIL]
        appended, _ = run_concurrently(
            warehouse.spark,
            lambda: txn.append(
                ORDER_DETAIL.name,
                assign_surrogate_keys(
                    ORDER_DETAIL, valid_sales, ["customer_id", "feed_id"], max_id
                ),
            ),
            lambda: _quarantine_messages(
                txn, feed.filter(feeds.is_kind("new") & ~is_complete)
            ),
        )
    return appended


def apply_order_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge new, corrected and voided lines into the fact table in one commit.

    Each line is versioned by its latest message, including voids, so feeds may overlap and arrive out of order.
    Only the feed's lines are written, and invalid messages go to the rejects table. The fact table is read only
    if the warehouse stores the quarterly report, in which case one scan updates the report in the same commit.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        stage_order_feed(txn, feed)


def stage_order_feed(txn: Draft, feed: DataFrame) -> None:
    """Stage the changes of `apply_order_feed` in an existing transaction."""
    txn.create(ORDER_DETAIL.name, ORDER_DETAIL.schema)
    existing_lines = txn.read_with_removed(ORDER_DETAIL.name)
    metadata_columns = struct(*feeds.MESSAGE_ORDER).alias(VERSION), feeds.is_kind(
        "void"
    ).alias(REMOVED)
    latest_messages = feeds.with_order_date(
        feeds.get_latest_valid_messages(feed.drop("store_id"))
    )
    changes, _ = run_concurrently(
        txn.spark,
        lambda: txn.upsert(
            ORDER_DETAIL.name,
            latest_messages.select(*ORDER_DETAIL.columns, *metadata_columns),
            ["order_id"],
        ),
        lambda: _quarantine_messages(txn, feed.filter(~feeds.is_valid_message())),
    )
    if QUARTERLY_SALES_TABLE in txn.tables:
        _refresh_quarterly_sales(txn, existing_lines, changes)


def _quarantine_messages(txn: Draft, messages: DataFrame) -> None:
    txn.upsert(feeds.ORDER_REJECTS_TABLE, messages.distinct(), ["feed_id"])


def store_quarterly_sales(warehouse: Warehouse) -> None:
    """Store the quarterly customer report with its exact sums, partitioned by quarter.

    `apply_order_feed` updates it incrementally. Any other change to the lines or the products drops it.
    """
    with warehouse.commit() as txn:
        lines = SalesModel.from_warehouse(txn).priced_lines().withColumn("sign", lit(1))
        txn.replace(
            QUARTERLY_SALES_TABLE,
            _aggregate_by_customer_quarter(_to_signed_deltas(lines)),
            reports.QUARTER_KEY,
        )
        txn.mark_derived(QUARTERLY_SALES_TABLE, ORDER_DETAIL.name, PRODUCT.name)


def read_quarterly_sales(warehouse: Warehouse) -> DataFrame:
    """Read the report written by `store_quarterly_sales`."""
    return warehouse.read(QUARTERLY_SALES_TABLE).select(
        "Quarter", "Year", "CustomerID", "Total"
    )


def _to_signed_deltas(lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into deltas per customer and quarter. Lines with a negative `sign` are subtracted."""
    sign = col("sign")
    agg_exprs = F.sum(sign).alias("line_count"), F.sum(sign * col("amount")).alias(
        "revenue"
    )
    deltas = lines.groupBy(
        trunc("order_date", "quarter").alias("order_date"), "customer_id"
    ).agg(*agg_exprs)
    return deltas.withColumns(reports.quarter_columns()).select(
        *reports.CUSTOMER_QUARTER_KEY, "line_count", "revenue"
    )


def _aggregate_by_customer_quarter(partial_sums: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("line_count", "revenue"))
    return (
        partial_sums.groupBy(*reports.CUSTOMER_QUARTER_KEY)
        .agg(*agg_exprs)
        .withColumn("Total", as_double(round_amount("revenue")))
    )


def _refresh_quarterly_sales(
    txn: Draft, existing_lines: DataFrame, changes: DataFrame
) -> None:
    """Subtract the changed lines' old values from the report and add their new ones, writing only affected rows."""
    old_lines = materialize(
        lookup_join(existing_lines, changes.select("order_id"), "order_id", "left_semi")
    )
    incoming_lines = changes.withColumn("sign", lit(1))
    all_versions = old_lines.withColumn("sign", lit(-1)).unionByName(
        incoming_lines, allowMissingColumns=True
    )
    latest_lines = latest_per_key(
        all_versions, ["order_id"], [VERSION, "sign"]
    ).withColumn("sign", lit(1))
    signed_lines = latest_lines.unionByName(
        all_versions.filter(col("sign") < 0)
    ).filter(~col(REMOVED))
    deltas = materialize(
        _to_signed_deltas(
            SalesModel.from_warehouse(txn).with_amount(signed_lines, hot_in=changes)
        )
    )

    affected_quarters = txn.read(QUARTERLY_SALES_TABLE, reports.quarter_filter(deltas))
    old_totals = lookup_join(
        affected_quarters,
        deltas.select(*reports.CUSTOMER_QUARTER_KEY),
        reports.CUSTOMER_QUARTER_KEY,
        "left_semi",
    )
    new_totals = _aggregate_by_customer_quarter(
        old_totals.drop("Total").unionByName(deltas)
    ).withColumn(REMOVED, col("line_count") == 0)
    txn.upsert(QUARTERLY_SALES_TABLE, new_totals, reports.CUSTOMER_QUARTER_KEY)
    txn.mark_derived(QUARTERLY_SALES_TABLE, ORDER_DETAIL.name, PRODUCT.name)


def remove_orphan_lines(warehouse: Warehouse) -> None:
    """Remove fact rows whose customer or product does not exist, validating key constraints before committing."""
    with warehouse.commit() as txn:
        model = SalesModel.from_warehouse(txn)
        valid_lines = model.lines
        for parent in ORDER_DETAIL.parents:
            valid_lines = model.follow(
                valid_lines, parent, how="left_semi", hot_in=model.lines
            )
        reloaded = txn.replace(
            ORDER_DETAIL.name, valid_lines.select(*ORDER_DETAIL.columns)
        )
        enforce_constraints(
            {ORDER_DETAIL: reloaded},
            {CUSTOMER: model.customers, PRODUCT: model.products},
        )


def compare_by_month(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each month in `before`, return its line count alongside the line count and quantity in `after`."""
    month = trunc("order_date", "month").alias("order_month")
    monthly_before = before.groupBy(month).agg(count("*").alias("rows_before"))
    monthly_after = after.groupBy(month).agg(
        count("*").alias("rows_after"),
        F.sum("quantity_ordered").alias("quantity_after"),
    )
    return monthly_before.join(monthly_after, "order_month", "left").fillna(0)


def publish_priced_lines(model: SalesModel, warehouse: Warehouse) -> None:
    """Store every order line with its product name, price and amount, partitioned by year and quarter."""
    priced_lines = model.priced_lines("product_name", how="left").select(
        *ORDER_DETAIL.columns,
        "product_name",
        "unit_price",
        "amount",
        F.year("order_date").alias("order_year"),
        quarter_label("order_date").alias("order_quarter"),
    )
    with warehouse.commit() as txn:
        txn.replace(PRICED_LINES_TABLE, priced_lines, ["order_year", "order_quarter"])


def read_priced_lines(
    warehouse: Warehouse,
    columns: Sequence[str],
    quarters: Sequence[tuple[int, str]] | None = None,
) -> DataFrame:
    """Read selected columns of the published lines. Pass quarters such as `(2024, "Q3")` to prune partitions."""
    priced_lines = warehouse.read(PRICED_LINES_TABLE)
    if quarters is not None:
        predicates = (
            (col("order_year") == year) & (col("order_quarter") == label)
            for year, label in quarters
        )
        priced_lines = priced_lines.filter(reduce(or_, predicates, lit(False)))
    return priced_lines.select(*columns)
