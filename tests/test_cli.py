"""End-to-end CLI tests, from loading an export file to saving a report."""

from __future__ import annotations

import pytest

from tallyhouse.cli import JOBS, main
from tests.awkward import generate_edge_case_tables
from tests.small_export import RECORDS, write_export
from tests.support import write_tables


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return invoke_cli


def test_lists_each_job_with_one_line_description(run):
    lines = run("jobs").splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_loads_export_and_generates_reports(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    assert "orderdetail" in run(
        "load", write_export(tmp_path / "sales.tsv", RECORDS), warehouse, "--strict"
    )
    assert "18.5" in run("run", "customer_total", warehouse, "--name", "Zoe Park")
    assert "UnknownCustomer" in run(
        "run", "customer_total", warehouse, "--name", "Nobody", exit_code=1
    )
    assert "Rice" in run(
        "sql",
        warehouse,
        "SELECT * FROM dim_product WHERE unit_price > :low",
        "--param",
        "low=4.5",
    )

    run(
        "--save",
        tmp_path / "regions",
        "--format",
        "csv",
        "run",
        "sales_by_region",
        warehouse,
    )
    (report_path,) = (tmp_path / "regions").glob("*.csv")
    assert report_path.read_text().split() == [
        "Region,Total",
        "South,63.0",
        "West,42.25",
    ]

    run("drop", warehouse, "--model")
    assert "MissingTable" in run("show", warehouse, "dim_region", exit_code=1)


def test_imports_updates_and_compacts_tables(run, tmp_path):
    folder = write_tables(tmp_path / "tables", **generate_edge_case_tables())
    warehouse = tmp_path / "warehouse"
    run("import", folder, warehouse, "--table", "order_detail")
    run("apply", f"{folder}/order_feed.parquet", warehouse)
    run("--save", tmp_path / "landing", "show", warehouse, "order_detail")
    run("stream", "order-gaps", tmp_path / "landing", warehouse)
    assert run("show", warehouse).split() == [
        "live_order_gaps",
        "order_detail",
        "order_feed_rejects",
    ]
    run("compact", warehouse, "order_detail")
    assert "order_detail/write=" in run("unused", warehouse)


def test_job_accepts_only_supported_options(run, tmp_path):
    folder = write_tables(tmp_path, **generate_edge_case_tables())
    assert "2023-07-10" in run(
        "run", "forecast_category_demand", folder, "--cutoff", "2023-07-03"
    )
    assert "PATH_NOT_FOUND" in run(
        "run", "sales_by_region", tmp_path / "nowhere", exit_code=1
    )
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        run("run", "sales_by_region", folder, "--cutoff", "2023-07-03")
