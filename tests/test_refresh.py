"""Tests for the recurring model refresh, using the small export and synthetic feeds."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse import SalesModel, Warehouse, cli, reports
from tallyhouse.loading import feeds
from tallyhouse.loading.export import REJECTS_TABLE, BadExport
from tallyhouse.loading.load import append_export
from tallyhouse.loading.order_lines import apply_order_feed
from tallyhouse.loading.refresh import refresh_model
from tallyhouse.loading.stored_model import get_max_ids
from tallyhouse.plans.loads import refresh_model_and_reports
from tallyhouse.plans.loads_sql import REFRESH_MODEL_AND_REPORTS
from tallyhouse.plans.workspace import read_table, create_working_copy
from tallyhouse.schema import (
    CUSTOMER_FEED,
    MODEL_TABLES,
    ORDER_DETAIL,
    ORDER_FEED,
    PRODUCT,
)
from tests.small_export import RECORDS, create_records_df, write_export
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_matches_sql,
    create_df,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)

NOON = datetime(2025, 3, 1, 12)
CHANGES = [
    (1, 1, "Anna", "Dijk", "2 Oak Rd", "Lima", 4, NOON),
    (2, 6, "Kai", "Roth", "6 Elm St", "Lyon", 2, NOON),
    # Country 5 is unknown until the export adds Chile under that id.
    (3, 5, "Zoe", "Park", "1 Elm St", "Lyon", 5, NOON),
]
MESSAGES = [
    (1, "void", 8, None, None, None, None, None, NOON),
    (2, "new", 12, 99, 3, 1, NOON, 2, NOON),
    (3, "new", 13, 5, 99, 1, NOON, 1, NOON),
    (4, "fix", 9, 5, None, 1, NOON, 1, NOON),
    # No order line has this id, and it must not be assigned to a line from the export.
    (5, "void", 14, None, None, None, None, None, NOON),
]
EXPORT = [
    "Kai Roth|9 Bay Av|Arica|Chile|South|Tea;Jam|Drinks;Spreads|Hot;Sweet|9.99;oops|4;1|20250301;20250301",
    "Luz Vera|7 Sol Av|Arica|Chile|South|Mate|Drinks|Hot|3.00|5|20250302",
]


def load_warehouse(warehouse: Warehouse) -> Warehouse:
    append_export(warehouse, create_records_df(warehouse.spark, RECORDS))
    return warehouse


def refresh(warehouse: Warehouse, strict: bool = False) -> list[tuple]:
    spark = warehouse.spark
    feed_dfs = create_df(spark, CUSTOMER_FEED.schema, CHANGES), create_df(
        spark, ORDER_FEED.schema, MESSAGES
    )
    return collect_sorted_rows(
        refresh_model(warehouse, *feed_dfs, create_records_df(spark, EXPORT), strict)
    )


def collect_all_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(warehouse.read(name))
        for name in warehouse.snapshot().tables
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = load_warehouse(
        Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    )
    return warehouse, refresh(warehouse)


def test_each_refresh_step_reads_previous_step_output(refreshed):
    assert refreshed[1] == [
        ("Belgium", 2020, 2, 2, 5.0, 5.0),
        ("Chile", 2025, 0, 1, 0.0, 15.0),
        ("France", 2020, 3, 3, 18.5, 18.5),
        ("France", 2025, 0, 2, 0.0, 10.0),
        ("Netherlands", 2020, 2, 0, 18.75, 0.0),
        ("Peru", 2020, 2, 4, 15.25, 34.0),
        ("Peru", 2021, 2, 1, 47.75, 17.0),
        (None, 2025, 0, 1, 0.0, 5.0),
    ]


def test_rejects_are_recorded_for_each_input(refreshed):
    read = refreshed[0].read
    assert collect_sorted_rows(
        read(feeds.CUSTOMER_REJECTS_TABLE).select("change_id", "reason")
    ) == [(3, "unknown_country")]
    assert collect_sorted_rows(read(feeds.ORDER_REJECTS_TABLE).select("feed_id")) == [
        (4,)
    ]
    assert collect_sorted_rows(read(REJECTS_TABLE).select("reason", "bad_value")) == [
        ("bad_price", "oops")
    ]


def test_stored_reports_match_recomputed_reports(refreshed):
    warehouse = refreshed[0]
    model = SalesModel.from_warehouse(warehouse)
    recomputed = {
        report: report(model, "Anna Dijk") for report in reports.CUSTOMER_REPORTS
    }
    recomputed |= {
        report: report(model)
        for report in reports.LINE_REPORTS + reports.REVENUE_REPORTS
    }
    for report, expected_df in recomputed.items():
        assert (
            collect_sorted_rows(warehouse.read(reports.table_of(report)))
            == collect_sorted_rows(expected_df)
            != []
        )


def test_refresh_is_idempotent(refreshed):
    warehouse = refreshed[0]
    tables_before = collect_all_tables(warehouse)
    assert all(row[2] == row[3] and row[4] == row[5] for row in refresh(warehouse))
    assert collect_all_tables(warehouse) == tables_before


def test_feed_too_large_to_broadcast_does_not_shuffle_stored_order_lines(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input",
        dim_region=[(1, "West")],
        dim_country=[(1, "France", 1)],
        dim_customer=[(key, "Kai", str(key), "", "Lyon", 1) for key in range(50)],
        dim_product=[(1, "Tea", 2, 1)],
        order_detail=[
            (key, key % 50, 1, date(2024, 1, 1), 1) for key in range(100_000)
        ],
        order_feed=[
            (key, "new", key, key % 50, 1, 1, NOON, 2, NOON)
            for key in range(99_990, 120_000)
        ],
    )
    create_working_copy(spark, data_dir, warehouse.root, *MODEL_TABLES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}), work_done(
        spark
    ) as metrics:
        summary_df = refresh_model(
            warehouse, order_feed=read_table(spark, data_dir, ORDER_FEED)
        )
        assert_matches_sql(summary_df, data_dir, REFRESH_MODEL_AND_REPORTS)
    assert collect_sorted_rows(warehouse.read("report_sales_by_region")) == [
        ("West", 99_990 * 2.0 + 20_010 * 4.0)
    ]
    assert metrics["shuffled"] < 50_000


def test_refresh_steps_share_order_line_scans(spark, tmp_path):
    num_lines = 200_000
    data_dir = write_tables(
        tmp_path,
        dim_region=[(1, "West")],
        dim_country=[(1, "France", 1)],
        dim_customer=[(key, "Kai", str(key), "", "Lyon", 1) for key in range(50)],
        dim_product=[(key, "Tea", key, 1) for key in range(5000)],
        order_detail=[
            (key, key % 50, key % (7 if key % 10 else 6000), date(2024, 1, 1), 1)
            for key in range(num_lines)
        ],
        order_feed=[(1, "new", num_lines, 1, 4999, 1, NOON, 2, NOON)],
    )
    with settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), work_done(spark) as metrics:
        assert_matches_sql(
            refresh_model_and_reports(spark, data_dir),
            data_dir,
            REFRESH_MODEL_AND_REPORTS,
        )
    assert metrics["read"] < 15 * num_lines


def test_reports_from_shared_aggregates_match_recomputed_reports_on_edge_cases(
    spark, warehouse, tmp_path
):
    day = date(2024, 5, 1)
    data_dir = write_tables(
        tmp_path / "input",
        dim_region=[(1, "West")],
        dim_country=[(1, "France", 1)],
        dim_customer=[(key, "Kai", str(key), "", "Lyon", 1) for key in (1, 2, 3)],
        dim_product=[(1, "Tea", 2, 1), (1, "Tea", 2, 1), (2, "Jam", None, 1)],
        # Customer 1 ordered only unknown products; customer 2 ordered only a product with a null price.
        order_detail=[
            (1, 1, 9, day, 1),
            (2, 1, None, day, 1),
            (3, 2, 2, day, 1),
            (4, 3, 1, None, 3),
        ]
        + [(5, None, 1, day, 1)] * 2,
    )
    summary = collect_sorted_rows(
        refresh_model(
            create_working_copy(spark, data_dir, warehouse.root, *MODEL_TABLES)
        )
    )
    assert summary == [
        ("France", 2024, 3, 3, 0.0, 0.0),
        ("France", None, 2, 2, 12.0, 12.0),
        (None, 2024, 4, 4, 8.0, 8.0),
    ]
    model = SalesModel.from_warehouse(warehouse)
    assert collect_sorted_rows(warehouse.read("report_customer_total")) == [
        (None, None)
    ]
    for report in reports.REVENUE_REPORTS:
        assert collect_sorted_rows(
            warehouse.read(reports.table_of(report))
        ) == collect_sorted_rows(report(model))


def test_stale_aggregates_are_ignored_after_source_tables_change(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "input", order_detail=[(1, 1, 1, date(2024, 1, 1), 3)]
    )
    stale_aggregates = reports.aggregate_lines(
        create_working_copy(
            spark, data_dir, warehouse.root, ORDER_DETAIL, PRODUCT
        ).snapshot()
    )
    with warehouse.commit() as transaction:
        transaction.append(
            PRODUCT.name, create_df(spark, PRODUCT.schema, [(1, "Tea", 2, 1)])
        )
    assert collect_sorted_rows(refresh_model(warehouse, sums=stale_aggregates)) == [
        (None, 2024, 1, 1, 6.0, 6.0)
    ]


@pytest.mark.parametrize(
    ("voided", "highest", "most_read"),
    [(9000, 9000, 10), (7, 4999, 5010), (None, 4999, 5010)],
)
def test_max_id_lookup_skips_rows_below_changed_id(
    spark, warehouse, tmp_path, voided, highest, most_read
):
    data_dir = write_tables(
        tmp_path / "input",
        order_detail=[(key, 1, 1, date(2024, 1, 1), 1) for key in range(5000)],
    )
    create_working_copy(spark, data_dir, warehouse.root, ORDER_DETAIL)
    apply_order_feed(
        warehouse,
        create_df(spark, ORDER_FEED.schema, [(1, "void", voided, *[None] * 5, NOON)]),
    )
    with work_done(spark) as metrics:
        assert get_max_ids(warehouse.snapshot(), [ORDER_DETAIL]) == {
            ORDER_DETAIL: highest
        }
    assert metrics["read"] <= most_read


def test_refresh_commits_nothing_when_last_input_fails(warehouse):
    version = load_warehouse(warehouse).snapshot().version
    with pytest.raises(BadExport):
        refresh(warehouse, strict=True)
    assert warehouse.snapshot().version == version


def test_refresh_command_initializes_warehouse_in_one_commit(warehouse, tmp_path):
    assert (
        cli.main(
            [
                "refresh",
                warehouse.root,
                "--export",
                write_export(tmp_path / "jan.tsv", RECORDS),
            ]
        )
        == 0
    )
    assert warehouse.snapshot().version == 1
    assert collect_sorted_rows(warehouse.read("report_sales_by_region")) == [
        ("South", 63.0),
        ("West", 42.25),
    ]
