"""Test that streaming matches batch results regardless of batch boundaries, arrival order, duplicates and crashes."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse import Warehouse
from tallyhouse.loading import feeds
from tallyhouse.loading.export import (
    ITEMS_TABLE,
    REJECTS_TABLE,
    bad_items,
    good_items,
    parse_items,
)
from tallyhouse.plans import streams, streams_sql
from tallyhouse.plans.workspace import create_working_copy
from tallyhouse.schema import (
    COUNTRY,
    CUSTOMER,
    CUSTOMER_FEED,
    DOOR_COUNTS,
    MODEL_TABLES,
    ORDER_DETAIL,
    ORDER_FEED,
    PRODUCT,
)
from tallyhouse.streaming import ingest, leaders, live_reports, stores
from tallyhouse.streaming.commits import run_available_now
from tallyhouse.streaming.replay import create_landing_folder, read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.small_export import RECORDS, create_records_df, write_export
from tests.support import (
    assert_matches_sql,
    create_df,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)

EDGE_CASE_TABLES = generate_edge_case_tables(seed=11)


class LandingFolder:
    """A Parquet streaming source for one feed, backed by a folder that tests append rows to."""

    def __init__(self, spark, table):
        self.spark = spark
        self.table = table
        self.folder = create_landing_folder(spark)
        self.stream = read_parquet_stream(spark, self.folder, table.schema)

    def deliver(self, rows):
        create_df(self.spark, self.table.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)


def split_into_overlapping_batches(rows: list[tuple]) -> list[list[tuple]]:
    """Split rows into three batches, duplicating some rows from the first batch in the other two."""
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size - 10 : 2 * batch_size],
        rows[2 * batch_size :] + rows[:batch_size:2],
    ]


def shuffled(table) -> list[tuple]:
    return Random(1).sample(
        EDGE_CASE_TABLES[table.name], len(EDGE_CASE_TABLES[table.name])
    )


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture
def feed_in(spark, folder, warehouse):
    """Return a function that streams rows to a job in three overlapping batches, restarting the job for each."""
    create_working_copy(spark, folder, warehouse.root, *MODEL_TABLES)

    def run_in_batches(job, table, rows):
        landing = LandingFolder(spark, table)
        for batch in split_into_overlapping_batches(rows):
            landing.deliver(batch)
            run_available_now(job(landing.stream, warehouse))

    return run_in_batches


def test_ingest_deduplicates_messages_and_partitions_by_status(
    feed_in, warehouse, folder, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.MAX_FOLDERS", 2)
    feed_in(ingest.ingest_orders, ORDER_FEED, shuffled(ORDER_FEED))
    ingested_df = warehouse.read(ingest.MESSAGES_TABLE)
    assert_matches_sql(
        ingested_df.select("feed_id", "order_id", "status"),
        folder,
        streams_sql.STREAM_ORDER_INGEST,
    )
    assert collect_sorted_rows(
        ingested_df.select(*ORDER_FEED.columns)
    ) == collect_sorted_rows(list(set(EDGE_CASE_TABLES[ORDER_FEED.name])))
    partitions = [tuple(file.split("/")[-3:-1]) for file in ingested_df.inputFiles()]
    assert len(partitions) == len(set(partitions))
    assert {status for _, status in partitions} == {
        "status=invalid",
        "status=late",
        "status=on_time",
    }


def test_customer_upsert_ignores_stale_changes(feed_in, warehouse, folder):
    feed_in(ingest.upsert_customers, CUSTOMER_FEED, shuffled(CUSTOMER_FEED))
    assert_matches_sql(
        warehouse.read(CUSTOMER.name), folder, streams_sql.STREAM_CUSTOMER_UPSERT
    )
    country_ids = {row[0] for row in EDGE_CASE_TABLES["dim_country"]}
    invalid_rows = {
        row
        for row in EDGE_CASE_TABLES[CUSTOMER_FEED.name]
        if None in row or row[6] not in country_ids
    }
    rejected_df = warehouse.read(feeds.CUSTOMER_REJECTS_TABLE).select(
        *CUSTOMER_FEED.columns
    )
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(list(invalid_rows))


@pytest.mark.parametrize("front_runners", [1, 100])
def test_top_customers_handles_out_of_order_fixes_and_voids(
    feed_in, warehouse, folder, monkeypatch, front_runners
):
    monkeypatch.setattr(leaders, "FRONT_RUNNERS_PER_PLACE", front_runners)
    feed_in(live_reports.top_customers, ORDER_FEED, shuffled(ORDER_FEED))
    assert_matches_sql(
        warehouse.read(live_reports.TOP_CUSTOMERS_TABLE),
        folder,
        streams_sql.STREAM_TOP_CUSTOMERS,
    )


def test_non_candidate_ranks_first_after_small_increments_or_top_customer_retraction(
    spark, warehouse, monkeypatch
):
    def apply_increments(*rows):
        schema = "CustomerID long, line_count long, revenue decimal(38,2)"
        increments_df = create_df(spark, schema, rows).withColumns(
            {"Year": lit(2025), "Quarter": lit("Q1")}
        )
        return [
            row[2:4]
            for row in collect_sorted_rows(
                leaders.update_top_customers(txn, increments_df, places=1)
            )
        ]

    monkeypatch.setattr(leaders, "FRONT_RUNNERS_PER_PLACE", 1)
    with warehouse.commit() as txn:
        assert apply_increments((1, 1, 100), (2, 1, 60), (3, 1, -5)) == [(1, 100.0)]
        assert apply_increments((2, 1, 30)) == [(1, 100.0)]
        assert apply_increments((2, 1, 10)) == [(1, 100.0), (2, 100.0)]
        assert apply_increments((1, -1, -100), (2, -3, -100)) == [(3, -5.0)]


@pytest.mark.parametrize(
    ("job", "stored", "statement"),
    [
        (stores.store_visits, stores.stored_visits, streams_sql.STREAM_STORE_VISITS),
        (
            live_reports.daily_region_sales,
            live_reports.stored_daily_sales,
            streams_sql.STREAM_DAILY_REGION_SALES,
        ),
    ],
    ids=["visits", "daily sales"],
)
def test_no_data_loss_with_out_of_order_duplicate_or_future_dated_sales(
    feed_in, warehouse, tmp_path, monkeypatch, job, stored, statement
):
    monkeypatch.setattr("tallyhouse.sources.warehouse.MAX_FOLDERS", 1)
    sale = next(
        row
        for row in EDGE_CASE_TABLES[ORDER_FEED.name]
        if row[1] == "new" and None not in row
    )
    messages = [
        (10**9, *sale[1:6], datetime(2031, 1, 1), 1, datetime(2031, 1, 1)),
        *shuffled(ORDER_FEED),
    ]
    feed_in(job, ORDER_FEED, messages)
    full_feed_path = write_tables(
        tmp_path / "all", **EDGE_CASE_TABLES | {ORDER_FEED.name: messages}
    )
    assert_matches_sql(stored(warehouse), full_feed_path, statement)


HISTORY_ROWS = 60_000
# SQL expressions that generate each feed's history from `id`, evenly spaced at 1,000 rows per day.
TIMESTAMP_EXPR = (
    "TIMESTAMP_NTZ '2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 86.4)"
)
HISTORY_EXPRS = {
    ORDER_FEED: [
        "id",
        "'new'",
        "id",
        "id",
        "1",
        "id % 50",
        TIMESTAMP_EXPR,
        "1 + 100000 DIV (1 + id % 9000)",
        TIMESTAMP_EXPR,
    ],
    DOOR_COUNTS: ["id", "id % 50", TIMESTAMP_EXPR, "3"],
    CUSTOMER_FEED: [
        "id",
        "id",
        "'Ann'",
        "'Lee'",
        "'1 Elm St'",
        "'Lyon'",
        "1",
        TIMESTAMP_EXPR,
    ],
    ORDER_DETAIL: ["id", "id", "1", TIMESTAMP_EXPR, "1"],
}


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.upsert_customers, [CUSTOMER_FEED]),
        (ingest.ingest_orders, [ORDER_FEED]),
        (live_reports.top_customers, [ORDER_FEED]),
        (live_reports.longest_order_gaps, [ORDER_DETAIL]),
        (stores.store_traffic, [ORDER_FEED, DOOR_COUNTS]),
    ],
)
def test_small_batch_with_late_row_avoids_reprocessing_full_history(
    spark, warehouse, job, tables
):
    def run_batch(ids_df):
        for landing in landings:
            columns = zip(HISTORY_EXPRS[landing.table], landing.table.schema)
            batch_df = ids_df.select(
                *(
                    F.expr(expr).cast(field.dataType).alias(field.name)
                    for expr, field in columns
                )
            )
            batch_df.coalesce(1).write.mode("append").parquet(landing.folder)
        with work_done(spark) as metrics:
            run_available_now(job(*(landing.stream for landing in landings), warehouse))
        return metrics

    with warehouse.commit() as txn:
        txn.append(COUNTRY.name, create_df(spark, COUNTRY.schema, [(1, "France", 1)]))
        txn.append(PRODUCT.name, create_df(spark, PRODUCT.schema, [(1, "Tea", 2, 1)]))
    landings = [LandingFolder(spark, table) for table in tables]
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        run_batch(spark.range(HISTORY_ROWS).filter("id != 500"))
        metrics = run_batch(
            spark.range(HISTORY_ROWS, HISTORY_ROWS + 20).union(spark.range(500, 501))
        )
    assert metrics["read"] < HISTORY_ROWS / 2 and metrics["written"] < HISTORY_ROWS / 20


def test_store_traffic_counts_late_and_duplicate_events_exactly_once(
    spark, warehouse, folder
):
    order_landing = LandingFolder(spark, ORDER_FEED)
    door_landing = LandingFolder(spark, DOOR_COUNTS)
    for messages, readings in zip(
        split_into_overlapping_batches(shuffled(ORDER_FEED)),
        split_into_overlapping_batches(shuffled(DOOR_COUNTS)),
    ):
        order_landing.deliver(messages)
        door_landing.deliver(readings)
        run_available_now(
            stores.store_traffic(order_landing.stream, door_landing.stream, warehouse)
        )
    result = stores.conversion(warehouse.read(stores.TRAFFIC_TABLE))
    assert_matches_sql(result, folder, streams_sql.STREAM_STORE_CONVERSION)


def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, warehouse, folder, monkeypatch
):
    create_working_copy(spark, folder, warehouse.root, *MODEL_TABLES)
    original_publish = Warehouse._publish

    def crash_before_commit(*_):
        raise OSError("crash")

    def crash_after_commit(*args):
        original_publish(*args)
        raise OSError("crash")

    landing = LandingFolder(spark, ORDER_FEED)
    messages = sorted(EDGE_CASE_TABLES[ORDER_FEED.name], key=lambda row: row[-1])
    for failing_publish, batch in [
        (crash_before_commit, messages[:250]),
        (crash_after_commit, messages[200:]),
    ]:
        landing.deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Warehouse, "_publish", failing_publish)
            run_available_now(
                live_reports.daily_region_sales(landing.stream, warehouse)
            )
        run_available_now(live_reports.daily_region_sales(landing.stream, warehouse))

    assert_matches_sql(
        live_reports.stored_daily_sales(warehouse),
        folder,
        streams_sql.STREAM_DAILY_REGION_SALES,
    )


def test_stream_with_committed_batches_cannot_restart_without_checkpoint(
    spark, warehouse, folder
):
    with warehouse.commit() as txn:
        txn.notes[f"last_batch_of_{ingest.MESSAGES_TABLE}"] = 7
    with pytest.raises(FileNotFoundError, match="is gone"):
        ingest.ingest_orders(LandingFolder(spark, ORDER_FEED).stream, warehouse)
    with pytest.raises(ValueError, match="replay into a new warehouse"):
        streams.stream_order_ingest(spark, folder, warehouse.root)


def test_late_sale_merges_two_visit_sessions(spark, warehouse):
    def to_ts(minutes):
        return datetime(2025, 1, 1) + timedelta(minutes=minutes)

    def process_sales(*minutes):
        landing.deliver(
            [
                (minute, "new", minute, 1, 1, 1, to_ts(minute), 2, to_ts(200))
                for minute in minutes
            ]
        )
        run_available_now(stores.store_visits(landing.stream, warehouse))
        return [row[2:] for row in collect_sorted_rows(stores.stored_visits(warehouse))]

    landing = LandingFolder(spark, ORDER_FEED)
    assert process_sales(0, 60, 91) == [
        (to_ts(0), to_ts(0), 1, 2),
        (to_ts(60), to_ts(60), 1, 2),
        (to_ts(91), to_ts(91), 1, 2),
    ]
    assert process_sales(30) == [
        (to_ts(0), to_ts(60), 3, 6),
        (to_ts(91), to_ts(91), 1, 2),
    ]


def test_late_order_line_splits_longest_gap(spark, warehouse):
    def process_order_lines(*days):
        landing.deliver([(day, 1, 1, date(2024, 1, day), 1) for day in days])
        run_available_now(live_reports.longest_order_gaps(landing.stream, warehouse))
        return collect_sorted_rows(warehouse.read(live_reports.ORDER_GAPS_TABLE))

    landing = LandingFolder(spark, ORDER_DETAIL)
    assert process_order_lines(1, 8, 20) == [
        (1, 3, 12, date(2024, 1, 8), date(2024, 1, 20))
    ]
    assert process_order_lines(13) == [(1, 4, 7, date(2024, 1, 1), date(2024, 1, 8))]


def test_export_files_are_numbered_in_arrival_order(spark, warehouse, tmp_path):
    # The last record is intentionally truncated.
    files = {"z.tsv": RECORDS[:2], "a.tsv": [*RECORDS[1:], "Kai|6 Old Rd"]}
    for name, records in files.items():
        write_export(tmp_path / "landing" / name, records)
        run_available_now(ingest.ingest_exports(str(tmp_path / "landing"), warehouse))
    items_df = parse_items(create_records_df(spark, *files.values()))
    assert collect_sorted_rows(warehouse.read(ITEMS_TABLE)) == collect_sorted_rows(
        good_items(items_df)
    )
    assert collect_sorted_rows(warehouse.read(REJECTS_TABLE)) == collect_sorted_rows(
        bad_items(items_df)
    )
