"""The command line: `python -m tallyhouse <command> ...`, or the same arguments through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import reports, schema
from tallyhouse.loading import load
from tallyhouse.loading.export import BadExport
from tallyhouse.loading.merge import merge_export
from tallyhouse.loading.order_lines import apply_order_feed
from tallyhouse.loading.refresh import refresh_model
from tallyhouse.loading.stored_model import drop_model_tables, get_table_sizes
from tallyhouse.model import SalesModel
from tallyhouse.plans import analysis, estimates, loads, quality, streams, tables
from tallyhouse.plans import reports as report_jobs
from tallyhouse.quality.cleaning import clean_export
from tallyhouse.quality.constraints import ConstraintViolation
from tallyhouse.session import build_session
from tallyhouse.sources.export_files import read_export, read_export_lines
from tallyhouse.sources.warehouse import (
    CommitConflict,
    MissingTable,
    Warehouse,
    empty_dataframe,
)
from tallyhouse.sql import run_statement
from tallyhouse.streaming import ingest, live_reports, stores
from tallyhouse.streaming.commits import run_available_now
from tallyhouse.streaming.replay import read_parquet_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (loads, report_jobs, tables, quality, analysis, streams, estimates)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# The parameters that some jobs take, each with its reader and its meaning.
JOB_OPTIONS = {
    "output": (str, "the warehouse in which a job that writes tables puts them"),
    "name": (str, "the customer of a one-customer report"),
    "cutoff": (
        date.fromisoformat,
        "the first day that a model may not learn from, as YYYY-MM-DD",
    ),
    "seed": (int, "the seed of a sample"),
}

# Errors that the caller can put right, and that need no traceback.
USER_ERRORS = (
    AnalysisException,
    BadExport,
    CommitConflict,
    ConstraintViolation,
    FileExistsError,
    MissingTable,
    reports.UnknownCustomer,
)

# Each stream of Parquet files, with the feeds whose landing folders it takes.
FEED_STREAMS = {
    "orders": (ingest.ingest_orders, [schema.ORDER_FEED]),
    "customers": (ingest.upsert_customers, [schema.CUSTOMER_FEED]),
    "daily-sales": (live_reports.daily_region_sales, [schema.ORDER_FEED]),
    "top-customers": (live_reports.top_customers, [schema.ORDER_FEED]),
    "order-gaps": (live_reports.longest_order_gaps, [schema.ORDER_DETAIL]),
    "visits": (stores.store_visits, [schema.ORDER_FEED]),
    "traffic": (stores.store_traffic, [schema.ORDER_FEED, schema.DOOR_COUNTS]),
}


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load export files into a warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.mode == "replace":
        load.load_export(warehouse, options.export, options.strict)
    elif options.mode == "resume":
        load.resume_load(warehouse, options.export, options.strict)
    else:
        add = load.append_export if options.mode == "append" else merge_export
        add(warehouse, read_export(spark, options.export), options.strict)
    return get_table_sizes(warehouse.snapshot())


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mend export files into a new folder that a strict load accepts, and note each change in a warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    product = schema.PRODUCT
    stored = warehouse.snapshot()
    products = (
        stored.read(product.name)
        if product.name in stored.tables
        else empty_dataframe(spark, product.schema)
    )
    print(
        clean_export(
            warehouse, read_export_lines(spark, options.export), products, options.to
        )
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy Parquet tables into a warehouse, replacing those of the same name."""
    source = SalesModel.open(spark, options.folder)
    with Warehouse(spark, options.warehouse).commit() as draft:
        for table in [
            schema.TABLES[name] for name in options.table or ()
        ] or schema.MODEL_TABLES:
            draft.replace(table.name, source.table(table))


def _apply(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet feed of new, corrected and voided order lines into a warehouse."""
    feed = spark.read.schema(schema.ORDER_FEED.schema).parquet(options.feed)
    apply_order_feed(Warehouse(spark, options.warehouse), feed)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply customer changes, till messages and export files, and renew the reports, all in one commit."""

    def read_feed(table: schema.Table, path: str | None) -> DataFrame | None:
        return spark.read.schema(table.schema).parquet(path) if path else None

    return refresh_model(
        Warehouse(spark, options.warehouse),
        read_feed(schema.CUSTOMER_FEED, options.customers),
        read_feed(schema.ORDER_FEED, options.orders),
        read_export(spark, options.export) if options.export else None,
        options.strict,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the eleven reports into the warehouse they are made from."""
    reports.publish_reports(Warehouse(spark, options.warehouse), options.name)


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Show a table of a warehouse, or list its tables."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    if options.table:
        return snapshot.read(options.table)
    print(*sorted(snapshot.tables), sep="\n")
    return None


def _drop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop tables, or the whole model, from a warehouse."""
    with Warehouse(spark, options.warehouse).commit() as draft:
        if options.model:
            drop_model_tables(draft)
        else:
            draft.drop(*options.table)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the small files that many commits have left in a table."""
    with Warehouse(spark, options.warehouse).commit() as draft:
        draft.compact(options.table)


def _unused(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the files of a warehouse that no current table uses."""
    return Warehouse(spark, options.warehouse).unused_files()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the six model tables."""
    model = SalesModel.open(spark, options.folder)
    return run_statement(
        model, options.statement, dict(options.param or ()), options.report_names
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a warehouse or a folder of Parquet tables."""
    job = JOBS[options.job]
    given = {
        key: value
        for key in JOB_OPTIONS
        if (value := getattr(options, key)) is not None
    }
    if surplus := given.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.job} takes no --{min(surplus)}")
    return job(spark, options.folder, **given)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a warehouse table current from the files that land in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    start, feeds = FEED_STREAMS.get(options.stream, (None, [schema.EXPORT_LINES]))
    if len(options.folders) != len(feeds):
        raise SystemExit(
            f"{options.stream} takes the folders of: {', '.join(feed.name for feed in feeds)}"
        )
    if start is None:
        job = ingest.ingest_exports(options.folders[0], warehouse, options.max_bytes)
    else:
        landings = zip(options.folders, feeds)
        job = start(
            *(
                read_parquet_stream(spark, at, feed.schema, options.max_bytes)
                for at, feed in landings
            ),
            warehouse,
        )
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(job)


def _parameter(assignment: str) -> tuple[str, object]:
    """`name=value`, where a value that reads as JSON, such as a number, is taken as that."""
    name, _, value = assignment.partition("=")
    with suppress(ValueError):
        return name, json.loads(value, parse_float=Decimal)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        return added

    loading = command(_load, "export", "warehouse")
    loading.add_argument(
        "--mode", choices=["replace", "resume", "append", "merge"], default="replace"
    )
    loading.add_argument(
        "--strict", action="store_true", help="refuse an export that has a bad item"
    )

    command(_clean, "export", "warehouse").add_argument(
        "--to", metavar="FOLDER", help="by default in the warehouse"
    )

    refreshing = command(_refresh, "warehouse")
    refreshing.add_argument(
        "--customers", metavar="FEED", help="a Parquet feed of customer changes"
    )
    refreshing.add_argument(
        "--orders", metavar="FEED", help="a Parquet feed of till messages"
    )
    refreshing.add_argument("--export", help="an export file, or a folder of them")
    refreshing.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if the export has a bad item",
    )

    command(_import, "folder", "warehouse").add_argument(
        "--table", action="append", choices=schema.TABLES
    )
    command(_apply, "feed", "warehouse")
    command(_publish, "warehouse").add_argument(
        "--name", help="the customer of the one-customer reports"
    )
    command(_show, "warehouse").add_argument("table", nargs="?")
    command(_compact, "warehouse", "table")
    command(_unused, "warehouse")

    dropping = command(_drop, "warehouse").add_mutually_exclusive_group(required=True)
    dropping.add_argument("--table", action="append")
    dropping.add_argument("--model", action="store_true")

    querying = command(_sql, "folder", "statement")
    querying.add_argument(
        "--param", action="append", type=_parameter, metavar="NAME=VALUE"
    )
    querying.add_argument(
        "--report-names",
        action="store_true",
        help="use names like OrderDetail.CustomerID",
    )

    running = command(_run)
    running.add_argument("job", choices=JOBS, metavar="job")
    running.add_argument("folder")
    for key, (read, meaning) in JOB_OPTIONS.items():
        running.add_argument(f"--{key}", type=read, help=meaning)

    streaming = command(_stream)
    streaming.add_argument("stream", choices=["exports", *FEED_STREAMS])
    streaming.add_argument("folders", nargs="+")
    streaming.add_argument("warehouse")
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '30 seconds'"
    )
    streaming.add_argument(
        "--max-bytes", type=int, help="the most input to take into one batch"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        print(
            *(f"{name:32}{inspect.getdoc(job)}" for name, job in JOBS.items()), sep="\n"
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except USER_ERRORS as refusal:
        print(f"{type(refusal).__name__}: {refusal}", file=sys.stderr)
        return 1
    if result is not None and options.save:
        result.write.format(options.format).option("header", True).save(options.save)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0
