"""Recurring refresh: load new data into the model and update the reports in the same commit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year, zeroifnull

from tallyhouse.functions.money import as_double
from tallyhouse.loading.customer_changes import (
    exclude_rejected_changes,
    stage_customer_changes,
)
from tallyhouse.loading.merge import stage_export
from tallyhouse.loading.order_lines import stage_order_feed
from tallyhouse.loading.stored_model import create_model_tables
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.reports import LineSums, stage_reports, aggregate_lines
from tallyhouse.schema import COUNTRY, CUSTOMER, MODEL_TABLES
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse


def refresh_model(
    warehouse: Warehouse,
    customer_feed: DataFrame | None = None,
    order_feed: DataFrame | None = None,
    export_records: DataFrame | None = None,
    strict: bool = False,
    sums: LineSums | None = None,
) -> DataFrame:
    """Apply the customer feed, order feed and export records in that order, and return the resulting `movement`.

    Each step sees the previous step's changes. Tables, rejects and all eleven reports are published atomically.
    The refresh is idempotent: rerunning it with the same inputs changes no rows. Pass precomputed aggregates of
    the stored lines as `sums` to save a scan.
    """
    with warehouse.commit() as txn:
        create_model_tables(txn)
        before = SalesModel(
            {table: txn.read(table.name) for table in MODEL_TABLES}.__getitem__
        )
        if sums is None or not sums.are_current(txn):
            # The returned DataFrame reads these aggregates, so they must outlive the scratch scope below.
            sums = aggregate_lines(txn)
        with scratch_scope(warehouse.spark):
            if customer_feed is not None:
                # Rejections are permanent, since a later export may assign the unknown country id to any new country.
                stage_customer_changes(
                    txn, exclude_rejected_changes(txn, customer_feed)
                )
            if order_feed is not None:
                stage_order_feed(txn, order_feed)
            run_concurrently(
                txn.spark, *(partial(txn.settle, table.name) for table in MODEL_TABLES)
            )
            if export_records is not None:
                stage_export(txn, export_records, strict)
            stage_reports(txn, sums=sums)
    after = SalesModel.from_warehouse(warehouse)
    published_lines = after.line_amounts("left", sums.best_sellers).withColumn(
        "lines", lit(1)
    )
    return movement(
        revenue_by_country_year(before, sums.quarters),
        revenue_by_country_year(after, published_lines),
    )


def revenue_by_country_year(model: SalesModel, amounts: DataFrame) -> DataFrame:
    """Aggregate `lines` and exact `revenue` by `country_name` and `order_year`, without dropping any lines.

    `amounts` holds the model's order lines, individual or pre-aggregated, with a `lines` count and an `amount`.
    Lines with an unknown customer or country are grouped under a null name. Unknown products add no revenue.
    """
    per_customer = amounts.groupBy(
        "customer_id", year("order_date").alias("order_year")
    ).agg(F.sum("lines").alias("lines"), F.sum("amount").alias("revenue"))
    agg_exprs = [F.sum(name).alias(name) for name in ("lines", "revenue")]
    with_country_id = model.follow(per_customer, CUSTOMER, "country_id", how="left")
    per_country = with_country_id.groupBy("country_id", "order_year").agg(*agg_exprs)
    with_country_name = model.follow(per_country, COUNTRY, "country_name", how="left")
    return with_country_name.groupBy("country_name", "order_year").agg(*agg_exprs)


def movement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two `revenue_by_country_year` results side by side, filling missing values with zero."""

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"lines": f"lines_{suffix}", "revenue": f"revenue_{suffix}"}
        )

    combined = add_suffix(before, "before").unionByName(
        add_suffix(after, "after"), allowMissingColumns=True
    )
    return combined.groupBy("country_name", "order_year").agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("lines_before", "lines_after")
        ),
        *(
            as_double(zeroifnull(F.sum(name))).alias(name)
            for name in ("revenue_before", "revenue_after")
        ),
    )
