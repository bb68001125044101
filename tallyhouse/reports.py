"""The eleven standard sales reports.

Revenue is summed exactly and rounded afterwards, except in the monthly ranking, which rounds each line.
Rankings compare the rounded totals. Every report joins only the tables it needs, so a line counts in the
quarterly reports even if its customer is unknown. Sorts include tiebreakers, so row order is deterministic.

Seven reports need only revenue per customer and quarter. They accept `quarter_amounts` as `amounts`, so several
reports can share one pricing pass over the fact table. The five non-quarterly ones and `customer_total` also
accept `customer_amounts`, and the four location reports also accept `country_amounts`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    month,
    rank,
    trunc,
    year,
)

from tallyhouse.analysis.pauses import order_days, with_longest_gap
from tallyhouse.functions.calendar import month_name, quarter_label
from tallyhouse.functions.money import as_double, line_amount, round_amount
from tallyhouse.functions.text import full_name, to_stored_full_name
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.schema import COUNTRY, ORDER_DETAIL, PRODUCT, REGION, Table
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Draft, Snapshot, Warehouse

QUARTER_KEY = ("Year", "Quarter")
CUSTOMER_QUARTER_KEY = (*QUARTER_KEY, "CustomerID")


class UnknownCustomer(KeyError):
    """Raised when no customer has the given name."""


def get_first_customer_name(model: SalesModel) -> str | None:
    """Return the full name of the customer with the lowest id, or None if there are no customers."""
    first_row = model.customers.orderBy("customer_id").select(full_name()).first()
    return first_row[0] if first_row else None


def lookup_customer_id(model: SalesModel, name: str) -> int:
    """Return the highest customer id matching `name`. Single-customer reports call this when no id is given."""
    customer_id = (
        model.customers.filter(full_name() == to_stored_full_name(lit(name)))
        .agg(F.max("customer_id"))
        .first()[0]
    )
    if customer_id is None:
        raise UnknownCustomer(name)
    return customer_id


def _get_customer_lines(
    model: SalesModel,
    name: str,
    customer_id: int | None,
    amounts: DataFrame | None = None,
) -> DataFrame:
    """Return the customer's priced lines, or their `amounts` if given. The id is resolved first for predicate pushdown."""
    customer_filter = col("customer_id") == (
        lookup_customer_id(model, name) if customer_id is None else customer_id
    )
    lines = (
        model.with_amount(model.lines.filter(customer_filter), "product_name")
        if amounts is None
        else amounts.filter(customer_filter)
    )
    return lines.withColumn("Name", to_stored_full_name(lit(name)))


def customer_order_lines(
    model: SalesModel, name: str, customer_id: int | None = None
) -> DataFrame:
    """Return the customer's order lines with unit price and amount, sorted by order id."""
    return (
        _get_customer_lines(model, name, customer_id)
        .orderBy("order_id")
        .select(
            "Name",
            col("product_name").alias("ProductName"),
            col("order_date").alias("OrderDate"),
            as_double("unit_price").alias("ProductUnitPrice"),
            col("quantity_ordered").cast("long").alias("QuantityOrdered"),
            as_double("amount").alias("Total"),
        )
    )


def customer_total(
    model: SalesModel,
    name: str,
    customer_id: int | None = None,
    amounts: DataFrame | None = None,
) -> DataFrame:
    """Return the customer's total revenue as a single row, with nulls if they have no orders."""
    lines = _get_customer_lines(model, name, customer_id, amounts)
    return lines.agg(
        F.max("Name").alias("Name"), as_double(F.sum("amount")).alias("Total")
    )


def quarter_amounts(priced_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate exact `amount` and any `extra_aggs` per customer and quarter, with the quarter start as `order_date`."""
    by_quarter = priced_lines.groupBy(
        trunc("order_date", "quarter").alias("order_date"), "customer_id"
    )
    return by_quarter.agg(F.sum("amount").alias("amount"), *extra_aggs)


def customer_amounts(amounts: DataFrame) -> DataFrame:
    """Return each customer's exact all-time `amount`."""
    return amounts.groupBy("customer_id").agg(F.sum("amount").alias("amount"))


def country_amounts(model: SalesModel, amounts: DataFrame) -> DataFrame:
    """Roll up customer amounts to an exact `amount` per `country_name` and `region_id`."""
    return (
        model.with_country(amounts)
        .groupBy("country_name", "region_id")
        .agg(F.sum("amount").alias("amount"))
    )


def _resolve_amounts(model: SalesModel, amounts: DataFrame | None) -> DataFrame:
    return model.priced_lines() if amounts is None else amounts


def _revenue_by_location(
    model: SalesModel, amounts: DataFrame | None, *location_cols: str
) -> DataFrame:
    if amounts is None or "customer_id" in amounts.columns:
        return model.sum_by_place(
            _resolve_amounts(model, amounts), location_cols, revenue="amount"
        )
    location_amounts = (
        model.follow(amounts, REGION, "region_name")
        if "region_name" in location_cols
        else amounts
    )
    return location_amounts.groupBy(*location_cols).agg(
        F.sum("amount").alias("revenue")
    )


def sales_by_customer(model: SalesModel, amounts: DataFrame | None = None) -> DataFrame:
    """Return revenue per customer, highest first. Customers with the same name are reported separately."""
    totals = (
        _resolve_amounts(model, amounts)
        .groupBy("customer_id")
        .agg(as_double(F.sum("amount")).alias("Total"))
    )
    names = model.customers.select("customer_id", full_name().alias("Name"))
    return (
        totals.join(names, "customer_id")
        .orderBy(desc("Total"), "customer_id")
        .select("Name", "Total")
    )


def sales_by_region(model: SalesModel, amounts: DataFrame | None = None) -> DataFrame:
    """Return revenue per region name, highest first."""
    return (
        _revenue_by_location(model, amounts, "region_name")
        .select(col("region_name").alias("Region"), as_double("revenue").alias("Total"))
        .orderBy(desc("Total"), "Region")
    )


def sales_by_country(model: SalesModel, amounts: DataFrame | None = None) -> DataFrame:
    """Return revenue per country name, rounded to whole units, highest first."""
    return (
        _revenue_by_location(model, amounts, "country_name")
        .select(
            col("country_name").alias("Country"),
            as_double(round_amount("revenue")).alias("CountryTotal"),
        )
        .orderBy(desc("CountryTotal"), "Country")
    )


def country_rank_in_region(
    model: SalesModel, amounts: DataFrame | None = None
) -> DataFrame:
    """Dense-rank the countries in each region by revenue rounded to whole units."""
    rank_window = Window.partitionBy("Region").orderBy(desc("CountryTotal"))
    return (
        _revenue_by_location(model, amounts, "region_name", "country_name")
        .select(
            col("region_name").alias("Region"),
            col("country_name").alias("Country"),
            round_amount("revenue").alias("CountryTotal"),
        )
        .withColumn("CountryRegionalRank", dense_rank().over(rank_window).cast("long"))
        .withColumn("CountryTotal", as_double("CountryTotal"))
        .orderBy("Region", "CountryRegionalRank", "Country")
    )


def top_country_per_region(
    model: SalesModel, places: int = 1, amounts: DataFrame | None = None
) -> DataFrame:
    """Return the countries in the top `places` revenue ranks of each region, including ties."""
    return country_rank_in_region(model, amounts).filter(
        col("CountryRegionalRank") <= places
    )


def quarter_columns() -> dict[str, Column]:
    """Return the expressions that derive the quarterly reports' key columns from an order line."""
    return {
        "Quarter": quarter_label("order_date"),
        "Year": year("order_date").cast("long"),
        "CustomerID": col("customer_id"),
    }


def quarter_filter(df: DataFrame) -> Column:
    """Build a predicate of literal values that matches the quarters present in `df`."""
    quarters = df.select(*QUARTER_KEY).distinct().collect()
    predicates = (
        (col("Year") == row.Year) & (col("Quarter") == row.Quarter) for row in quarters
    )
    return reduce(or_, predicates, lit(False))


def format_quarterly_totals(quarter_revenue: DataFrame) -> DataFrame:
    """Select the quarterly report columns from each customer's exact `revenue` per quarter."""
    return quarter_revenue.select(
        "Quarter",
        "Year",
        "CustomerID",
        as_double(round_amount("revenue")).alias("Total"),
    )


def quarterly_totals(priced_lines: DataFrame, summed: bool = False) -> DataFrame:
    """Return unsorted quarterly report rows from priced lines or, if `summed`, from their `quarter_amounts`."""
    amounts = priced_lines if summed else quarter_amounts(priced_lines)
    return format_quarterly_totals(
        amounts.withColumnRenamed("amount", "revenue").withColumns(quarter_columns())
    )


def quarterly_top_customers(totals: DataFrame, places: int) -> DataFrame:
    """Return the quarterly report rows in the top `places` ranks of each quarter, unsorted."""
    return top_n_per_group(totals, QUARTER_KEY, "Total", places, "CustomerRank")


def quarterly_customer_sales(
    model: SalesModel, amounts: DataFrame | None = None
) -> DataFrame:
    """Return revenue per customer and calendar quarter, rounded to whole units."""
    return quarterly_totals(
        _resolve_amounts(model, amounts), summed=amounts is not None
    ).orderBy(*QUARTER_KEY, "CustomerID")


def top_customers_per_quarter(
    model: SalesModel, places: int = 5, amounts: DataFrame | None = None
) -> DataFrame:
    """Return each quarter's top customers by revenue. Ties share a rank, so there can be more than `places`."""
    top_customers = quarterly_top_customers(
        quarterly_totals(_resolve_amounts(model, amounts), summed=amounts is not None),
        places,
    )
    return top_customers.orderBy(*QUARTER_KEY, "CustomerRank", "CustomerID")


def monthly_sales_rank(model: SalesModel) -> DataFrame:
    """Rank calendar months by revenue across all years. The unpartitioned window has at most twelve rows.

    Lines with the same price and quantity round to the same amount, so they are counted first and the decimal
    arithmetic runs once per group.
    """
    return (
        model.product_sums(
            {
                "month_no": month("order_date"),
                "quantity_ordered": col("quantity_ordered"),
            }
        )
        .groupBy("month_no", "unit_price", "quantity_ordered")
        .agg(F.sum("lines").alias("count"))
        .groupBy("month_no")
        .agg(F.sum(round_amount(line_amount()) * col("count")).alias("revenue"))
        .select(
            month_name("month_no").alias("Month"),
            as_double("revenue").alias("Total"),
            rank()
            .over(Window.orderBy(desc("revenue")))
            .cast("long")
            .alias("TotalRank"),
        )
        .orderBy("TotalRank", "Month")
    )


def longest_order_gap(model: SalesModel) -> DataFrame:
    """Return each customer's longest gap between orders with its start and end dates, longest first."""
    gaps = with_longest_gap(order_days(model.lines))
    customers = model.customers.select(
        "customer_id", "first_name", "last_name", "country_id"
    )
    return (
        model.follow(gaps.join(customers, "customer_id"), COUNTRY, "country_name")
        .select(
            col("customer_id").alias("CustomerID"),
            col("first_name").alias("FirstName"),
            col("last_name").alias("LastName"),
            col("country_name").alias("Country"),
            col("gap_end").alias("OrderDate"),
            col("gap_start").alias("PreviousOrderDate"),
            as_double("longest_gap_days").alias("MaxDaysWithoutOrder"),
        )
        .orderBy(desc_nulls_last("MaxDaysWithoutOrder"), "CustomerID")
    )


CUSTOMER_REPORTS = (customer_order_lines, customer_total)
LINE_REPORTS = (monthly_sales_rank, longest_order_gap)
REVENUE_REPORTS = (
    sales_by_customer,
    sales_by_region,
    sales_by_country,
    country_rank_in_region,
    top_country_per_region,
    quarterly_customer_sales,
    top_customers_per_quarter,
)


def table_of(report: Callable[..., DataFrame]) -> str:
    """Return the name of the warehouse table that a report is published to."""
    return f"report_{report.__name__}"


@dataclass(frozen=True, eq=False)
class LineSums:
    """Aggregates from one pass over the order lines, materialized in scratch space for reuse later in a run.

    `quarters` holds the `quarter_amounts` of all lines, with counts of `lines` and `unknown_lines` (lines with no
    matching product). `states` identifies the versions of the order line and product tables that were read.
    `best_sellers` does not affect results, so it remains usable after those tables change.
    """

    quarters: DataFrame
    best_sellers: DataFrame | None
    states: dict[str, str | None]

    def are_current(self, snapshot: Snapshot) -> bool:
        """Return whether the order line and product tables in `snapshot` match the versions that were aggregated."""
        return snapshot.states(*self.states) == self.states


def aggregate_lines(snapshot: Snapshot) -> LineSums:
    """Price the snapshot's order lines and aggregate them by customer and quarter."""
    model = SalesModel.from_warehouse(snapshot)
    best_sellers = model.best_sellers()
    counts = count("*").alias("lines"), count_if(isnull("has_product")).alias(
        "unknown_lines"
    )
    by_quarter = materialize(
        quarter_amounts(model.line_amounts("left", best_sellers), *counts)
    )
    return LineSums(
        by_quarter, best_sellers, snapshot.states(ORDER_DETAIL.name, PRODUCT.name)
    )


def publish_reports(
    warehouse: Warehouse, customer_name: str | None = None, sums: LineSums | None = None
) -> None:
    """Write each report to its own warehouse table, all in one commit.

    The two single-customer reports use `customer_name`, which defaults to the first customer's name, and are
    omitted if the model has no customers. Precomputed `sums` are reused unless they are stale.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        stage_reports(txn, customer_name, sums)


def stage_reports(
    txn: Draft, customer_name: str | None = None, sums: LineSums | None = None
) -> None:
    """Stage the output of `publish_reports` in an existing transaction, reflecting its uncommitted changes."""

    def read_table(table: Table) -> DataFrame:
        df = txn.read(table.name)
        return materialize(df) if txn.shuffles_on_read(table.name) else df

    model = SalesModel(read_table)
    name = get_first_customer_name(model) if customer_name is None else customer_name
    customer_id = None if name is None else lookup_customer_id(model, name)
    results = {report: report(model) for report in LINE_REPORTS}
    if sums and sums.are_current(txn):
        by_quarter = sums.quarters.filter(col("lines") > col("unknown_lines"))
    else:
        by_quarter = materialize(
            quarter_amounts(
                model.line_amounts(best_sellers=sums.best_sellers if sums else None)
            )
        )
    by_customer = materialize(customer_amounts(by_quarter))
    by_country = materialize(country_amounts(model, by_customer))
    fine_grained_inputs = {
        quarterly_customer_sales: by_quarter,
        top_customers_per_quarter: by_quarter,
        sales_by_customer: by_customer,
    }
    results |= {
        report: report(model, amounts=fine_grained_inputs.get(report, by_country))
        for report in REVENUE_REPORTS
    }
    if name is not None:
        results[customer_order_lines] = customer_order_lines(model, name, customer_id)
        results[customer_total] = customer_total(model, name, customer_id, by_customer)

    txn.drop(*map(table_of, CUSTOMER_REPORTS))
    run_concurrently(
        txn.spark,
        *(partial(txn.replace, table_of(report), df) for report, df in results.items()),
    )
