"""Test the eleven reports against hand-calculated results. All customer data is fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tallyhouse import SalesModel, Warehouse, reports
from tallyhouse.loading.load import load_export
from tallyhouse.sql import run_statement
from tests.small_export import (
    RECORDS,
    EXPECTED_TABLES,
    format_rows,
    read_formatted_tables,
    write_export,
)
from tests.support import create_sales_model, collect_rows, collect_sorted_rows

EXPECTED = {
    "customer_order_lines": [
        "Zoe Park|Tea|2020-01-01|2.5|1|2.5",
        "Zoe Park|Jam|2020-01-11|4.25|2|8.5",
        "Zoe Park|Tea|2020-01-21|2.5|3|7.5",
    ],
    "customer_total": ["Zoe Park|18.5"],
    "sales_by_customer": [
        "Mei Lin|32.25",
        "Omar Diaz|30.75",
        "Ana van Dijk|18.75",
        "Zoe Park|18.5",
        "Ana Berg|5.0",
    ],
    "sales_by_region": ["South|63.0", "West|42.25"],
    "sales_by_country": ["Peru|63.0", "France|19.0", "Netherlands|19.0", "Belgium|5.0"],
    # France and the Netherlands tie only after rounding. Dense ranking puts Belgium second, not third.
    "country_rank_in_region": [
        "South|Peru|63.0|1",
        "West|France|19.0|1",
        "West|Netherlands|19.0|1",
        "West|Belgium|5.0|2",
    ],
    "top_country_per_region": [
        "South|Peru|63.0|1",
        "West|France|19.0|1",
        "West|Netherlands|19.0|1",
    ],
    "quarterly_customer_sales": [
        "Q1|2020|1|9.0",
        "Q1|2020|2|5.0",
        "Q1|2020|5|19.0",
        "Q2|2020|1|10.0",
        "Q3|2020|3|5.0",
        "Q4|2020|3|10.0",
        "Q1|2021|3|17.0",
        "Q1|2021|4|31.0",
    ],
    "top_customers_per_quarter": [
        "Q1|2020|5|19.0|1",
        "Q1|2020|1|9.0|2",
        "Q1|2020|2|5.0|3",
        "Q2|2020|1|10.0|1",
        "Q3|2020|3|5.0|1",
        "Q4|2020|3|10.0|1",
        "Q1|2021|4|31.0|1",
        "Q1|2021|3|17.0|2",
    ],
    # January is aggregated across two years; rounding the sum instead of each order line would give 66.
    "monthly_sales_rank": [
        "January|68.0|1",
        "April|10.0|2",
        "December|10.0|2",
        "March|9.0|4",
        "February|6.0|5",
        "July|5.0|6",
    ],
    # Zoe Park has two equal gaps, Ana Berg has two order lines on the same day, and Omar Diaz has only one line.
    "longest_order_gap": [
        "3|Mei|Lin|Peru|2020-12-31|2020-07-01|183.0",
        "5|Zoe|Park|France|2020-01-11|2020-01-01|10.0",
        "1|Ana|van Dijk|Netherlands|2020-04-01|2020-03-31|1.0",
        "2|Ana|Berg|Belgium|2020-02-29|2020-02-29|0.0",
        "4|Omar|Diaz|Peru|2021-01-15|None|None",
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("reports")
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    load_export(warehouse, write_export(folder / "sales.tsv", RECORDS), strict=True)
    return warehouse


@pytest.fixture(scope="module")
def model(spark, loaded):
    return SalesModel.open(spark, loaded.root)


def test_load_export_creates_expected_tables(loaded):
    assert read_formatted_tables(loaded) == EXPECTED_TABLES


@pytest.mark.parametrize("report", reports.REVENUE_REPORTS + reports.LINE_REPORTS)
def test_report_returns_expected_rows_in_order(model, report):
    assert format_rows(collect_rows(report(model))) == EXPECTED[report.__name__]


@pytest.mark.parametrize("report", reports.CUSTOMER_REPORTS)
def test_customer_report_filters_by_case_sensitive_name(model, report):
    assert (
        format_rows(collect_rows(report(model, "Zoe Park")))
        == EXPECTED[report.__name__]
    )
    with pytest.raises(reports.UnknownCustomer, match="zoe park"):
        report(model, "zoe park")


def test_all_reports_are_published_in_one_commit(loaded):
    initial_version = loaded.snapshot().version
    reports.publish_reports(loaded, "Zoe Park")
    assert loaded.snapshot().version == initial_version + 1
    for name, expected in EXPECTED.items():
        assert sorted(
            format_rows(collect_rows(loaded.read(f"report_{name}")))
        ) == sorted(expected)


def test_duplicate_name_resolves_to_last_customer_even_without_orders(spark):
    duplicate_name_model = create_sales_model(
        spark,
        dim_customer=[(1, "Kai", "", "", "", 1), (2, "Kai", "", "", "", 1)],
        dim_product=[(1, "Tea", Decimal(2), 1)],
        order_detail=[(1, 1, 1, date(2020, 1, 1), 1)],
    )
    assert collect_rows(reports.customer_order_lines(duplicate_name_model, "Kai")) == []
    assert collect_rows(reports.customer_total(duplicate_name_model, "Kai ")) == [
        (None, None)
    ]


def test_revenue_avoids_floating_point_rounding_error(spark):
    single_line_model = create_sales_model(
        spark,
        dim_country=[(1, "Peru", 1)],
        dim_customer=[(1, "Kai", "", "", "", 1)],
        dim_product=[(1, "Tea", Decimal("1.15"), 1)],
        order_detail=[(1, 1, 1, date(2020, 1, 1), 50)],
    )
    assert collect_rows(reports.sales_by_country(single_line_model)) == [("Peru", 58.0)]


def test_top_customers_includes_ties_at_rank_five(spark):
    totals = ["70", "60", "50", "40", "30.25", "29.75", "10"]
    single_quarter_model = create_sales_model(
        spark,
        dim_product=[(key, "", Decimal(total), 1) for key, total in enumerate(totals)],
        order_detail=[
            (key, key, key, date(2020, 1, 1), 1) for key in range(len(totals))
        ],
    )
    assert [
        row[-1]
        for row in collect_rows(reports.top_customers_per_quarter(single_quarter_model))
    ] == [1, 2, 3, 4, 5, 5]


def test_sql_is_case_insensitive_and_binds_parameters(model):
    statement = "SELECT Country_ID FROM DIM_Country WHERE country_name = :name"
    assert collect_rows(run_statement(model, statement, {"name": "Peru"})) == [(4,)]
    assert collect_rows(run_statement(model, statement, {"name": "x' OR '' = '"})) == []


def test_sql_supports_report_column_names(model):
    statement = """
        SELECT FirstName || ' ' || LastName, sum(ProductUnitPrice * QuantityOrdered)
        FROM OrderDetail JOIN Customer USING (CustomerID) JOIN Product USING (ProductID)
        JOIN Country USING (CountryID) JOIN Region USING (RegionID) JOIN ProductCategory USING (ProductCategoryID)
        WHERE Region = ? AND ProductCategory = ? GROUP BY 1"""
    result = run_statement(model, statement, ["South", "Grains"], report_names=True)
    assert collect_sorted_rows(result) == [
        ("Mei Lin", Decimal("10.25")),
        ("Omar Diaz", Decimal("30.75")),
    ]


def test_sql_supports_strftime_and_julianday(model):
    statement = """
        SELECT strftime('%Y', order_date) AS sold_in, strftime('%d.%m. %j/%w', min(order_date)),
               julianday(min(order_date)), max(JULIANDAY(order_date)) - min(JULIANDAY(order_date))
        FROM order_detail GROUP BY sold_in"""
    assert collect_sorted_rows(run_statement(model, statement)) == [
        ("2020", "01.01. 001/3", 2458849.5, 365.0),
        ("2021", "01.01. 001/5", 2459215.5, 14.0),
    ]
    with pytest.raises(SparkRuntimeException, match="supports only"):
        run_statement(
            model, "SELECT strftime('%W', order_date) FROM order_detail"
        ).collect()


def test_sql_errors_propagate_to_caller(model):
    with pytest.raises(AnalysisException, match="no_such_column"):
        run_statement(model, "SELECT no_such_column FROM dim_region")
