"""Test the warehouse state after running jobs that modify stored tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import SalesModel, reports
from tallyhouse.loading import feeds, order_lines
from tallyhouse.loading.merge import merge_export
from tallyhouse.plans import quality, tables, tables_sql
from tallyhouse.plans.shared_sql import MESSAGES_CTE, VALID_CHANGES_CTE
from tallyhouse.plans.workspace import read_table, create_working_copy
from tallyhouse.quality.customers import merge_duplicate_customers
from tallyhouse.schema import CUSTOMER, MODEL_TABLES, ORDER_DETAIL, ORDER_FEED, PRODUCT
from tests.awkward import generate_edge_case_tables
from tests.small_export import RECORDS, create_records_df
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    get_executed_plan,
    create_df,
    query_duckdb,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def test_order_feed_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder, warehouse
):
    def get_report_files(*years: int) -> set[str]:
        files = warehouse.read(order_lines.QUARTERLY_SALES_TABLE).inputFiles()
        return {
            file for file in files if any(f"/Year={year}/" in file for year in years)
        }

    create_working_copy(spark, folder, warehouse.root, ORDER_DETAIL, PRODUCT)
    order_lines.store_quarterly_sales(warehouse)
    old_quarter_files = get_report_files(2021, 2022)
    recent_quarter_files = get_report_files(2023, 2024)
    old_lines_df = warehouse.read(ORDER_DETAIL.name).filter(F.year("order_date") < 2023)
    feed_df = read_table(spark, folder, ORDER_FEED).join(
        old_lines_df.select("order_id"), "order_id", "left_anti"
    )

    states = []
    for _ in range(2):
        order_lines.apply_order_feed(warehouse, feed_df)
        states.append(
            {
                name: collect_sorted_rows(warehouse.read(name))
                for name in warehouse.snapshot().tables
            }
        )
    assert states[0] == states[1]
    assert old_quarter_files and get_report_files(2021, 2022) == old_quarter_files
    assert get_report_files(2023, 2024) != recent_quarter_files
    recomputed_df = reports.quarterly_customer_sales(
        SalesModel.from_warehouse(warehouse)
    )
    assert collect_sorted_rows(
        order_lines.read_quarterly_sales(warehouse)
    ) == collect_sorted_rows(recomputed_df)


def test_overlapping_out_of_order_batches_match_full_feed(spark, folder, warehouse):
    create_working_copy(spark, folder, warehouse.root, ORDER_DETAIL, PRODUCT)
    order_lines.store_quarterly_sales(warehouse)
    newest_first = sorted(
        generate_edge_case_tables()[ORDER_FEED.name],
        key=lambda row: row[-1],
        reverse=True,
    )
    midpoint = len(newest_first) // 2
    for batch in (
        newest_first[: midpoint + 20],
        newest_first[midpoint:],
        newest_first[::3],
    ):
        order_lines.apply_order_feed(
            warehouse, create_df(spark, ORDER_FEED.schema, batch)
        )
    assert_matches_sql(
        warehouse.read(ORDER_DETAIL.name), folder, tables_sql.UPSERT_ORDER_FEED
    )
    assert_matches_sql(
        order_lines.read_quarterly_sales(warehouse),
        folder,
        tables_sql.REFRESH_QUARTERLY_SALES,
    )


def test_voided_line_stays_deleted_and_its_key_is_not_reused(spark, warehouse):
    def make_message(feed_id, kind):
        return (
            feed_id,
            kind,
            7,
            1,
            1,
            1,
            datetime(2025, 1, 1),
            1,
            datetime(2025, 1, feed_id),
        )

    for messages in (
        [make_message(1, "new"), make_message(2, "void")],
        [make_message(1, "new")],
    ):
        order_lines.apply_order_feed(
            warehouse, create_df(spark, ORDER_FEED.schema, messages)
        )
    order_lines.append_sales(
        warehouse, create_df(spark, ORDER_FEED.schema, [make_message(3, "new")])
    )
    assert collect_sorted_rows(
        warehouse.read(ORDER_DETAIL.name).select("order_id")
    ) == [(8,)]


@pytest.mark.parametrize(
    "write",
    [
        lambda warehouse, folder: order_lines.append_sales(
            warehouse, read_table(warehouse.spark, folder, ORDER_FEED)
        ),
        lambda warehouse, folder: order_lines.remove_orphan_lines(warehouse),
        lambda warehouse, folder: merge_duplicate_customers(warehouse),
        lambda warehouse, folder: merge_export(
            warehouse, create_records_df(warehouse.spark, RECORDS)
        ),
    ],
    ids=["append", "orphans", "customers", "export"],
)
def test_other_order_line_writers_invalidate_materialized_report(spark, folder, write):
    warehouse = create_working_copy(spark, folder, None, *MODEL_TABLES)
    order_lines.store_quarterly_sales(warehouse)
    write(warehouse, folder)
    assert order_lines.QUARTERLY_SALES_TABLE not in warehouse.snapshot().tables


def test_updates_scan_order_lines_once_and_write_only_affected_rows(spark, warehouse):
    lines_df = spark.range(50_000).selectExpr(
        "id", "id % 1000", "1L", "DATE '2025-01-01'", "1"
    )
    duplicate_customers = [(key, "Ann", "Lee", "1 Elm St", "Lyon", 1) for key in (1, 2)]
    fix_df = create_df(
        spark,
        ORDER_FEED.schema,
        [(1, "fix", 7, 1, 1, 1, datetime(2025, 1, 1), 2, datetime(2025, 1, 1))],
    )
    with warehouse.commit() as txn:
        txn.append(ORDER_DETAIL.name, lines_df.toDF(*ORDER_DETAIL.columns))
        txn.append(PRODUCT.name, create_df(spark, PRODUCT.schema, [(1, "Tea", 2, 1)]))
        txn.append(
            CUSTOMER.name, create_df(spark, CUSTOMER.schema, duplicate_customers)
        )
    order_lines.store_quarterly_sales(warehouse)

    for update in (
        lambda: order_lines.apply_order_feed(warehouse, fix_df),
        lambda: merge_duplicate_customers(warehouse),
    ):
        with settings(spark, CLUSTER_LIKE_CONF), work_done(spark) as metrics:
            update()
        assert metrics["read"] < 55_000 and metrics["written"] < 200


def test_working_copy_with_output_path_is_isolated_from_source_changes(
    spark, warehouse, tmp_path
):
    source_path = write_tables(tmp_path / "input", dim_product=[(1, "Tea", 2, 1)])
    create_working_copy(spark, source_path, warehouse.root, PRODUCT)
    write_tables(tmp_path / "input")
    assert collect_sorted_rows(warehouse.read(PRODUCT.name)) == [(1, "Tea", 2, 1)]


@pytest.mark.parametrize(
    ("job", "rejects", "expected"),
    [
        (
            tables.upsert_order_feed,
            feeds.ORDER_REJECTS_TABLE,
            f"WITH {MESSAGES_CTE} SELECT feed_id FROM messages WHERE NOT is_valid",
        ),
        (
            tables.append_table,
            feeds.ORDER_REJECTS_TABLE,
            f"""WITH {MESSAGES_CTE} SELECT feed_id FROM sales
                WHERE customer_id + product_id + quantity_ordered IS NULL OR sold_at IS NULL""",
        ),
        (
            tables.customer_address_history,
            feeds.CUSTOMER_REJECTS_TABLE,
            f"WITH {VALID_CHANGES_CTE} SELECT change_id FROM customer_feed EXCEPT SELECT change_id FROM valid_changes",
        ),
    ],
    ids=["upsert", "append", "history"],
)
def test_rejected_rows_are_quarantined_exactly_once(
    spark, folder, warehouse, job, rejects, expected
):
    job(spark, folder, warehouse.root)
    rejected_ids = [row[:1] for row in collect_sorted_rows(warehouse.read(rejects))]
    assert rejected_ids and rejected_ids == sorted(query_duckdb(folder, expected))


def test_replace_table_is_idempotent(spark, folder, warehouse):
    tables.replace_table(spark, folder, warehouse.root)
    order_lines.remove_orphan_lines(warehouse)
    monthly_df = order_lines.compare_by_month(
        read_table(spark, folder, ORDER_DETAIL), warehouse.read(ORDER_DETAIL.name)
    )
    assert_matches_sql(monthly_df, folder, tables_sql.REPLACE_TABLE)


def test_read_priced_lines_prunes_partitions_and_columns(spark, folder, warehouse):
    all_rows = collect_sorted_rows(tables.scan_table(spark, folder, warehouse.root))
    quarters = [(2022, "Q3"), (2024, "Q1")]
    pruned_df = order_lines.read_priced_lines(warehouse, ["order_id"], quarters)
    assert collect_sorted_rows(pruned_df) == [
        row[:1] for row in all_rows if row[2:4] in quarters
    ]
    assert "PartitionFilters: [(((order_year" in get_executed_plan(pruned_df)
    assert "ReadSchema: struct<order_id:bigint>" in get_executed_plan(pruned_df)


def test_customer_deduplication_preserves_all_order_lines(spark, folder, warehouse):
    survivor_ids = {
        row[0]: row[1]
        for row in quality.dedupe_customers(spark, folder, warehouse.root).collect()
    }
    source = generate_edge_case_tables()
    survivors = [row for row in source[CUSTOMER.name] if survivor_ids[row[0]] == row[0]]
    remapped_lines = [
        (key, survivor_ids.get(customer_id, customer_id), *rest)
        for key, customer_id, *rest in source[ORDER_DETAIL.name]
    ]
    assert len(survivors) < len(survivor_ids)
    assert collect_sorted_rows(warehouse.read(CUSTOMER.name)) == sorted(survivors)
    assert collect_sorted_rows(warehouse.read(ORDER_DETAIL.name)) == sorted(
        remapped_lines
    )
