"""Jobs for the eleven standard reports. The two single-customer reports default to the first customer's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import reports
from tallyhouse.model import SalesModel


def customer_order_lines(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return the named customer's order lines with unit price and amount."""
    model = SalesModel.open(spark, folder)
    return reports.customer_order_lines(
        model, reports.get_first_customer_name(model) if name is None else name
    )


def customer_total(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return total revenue for the named customer."""
    model = SalesModel.open(spark, folder)
    return reports.customer_total(
        model, reports.get_first_customer_name(model) if name is None else name
    )


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer, highest first."""
    return reports.sales_by_customer(SalesModel.open(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per region, highest first."""
    return reports.sales_by_region(SalesModel.open(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per country, rounded to whole units, highest first."""
    return reports.sales_by_country(SalesModel.open(spark, folder))


def country_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by revenue within each region."""
    return reports.country_rank_in_region(SalesModel.open(spark, folder))


def top_country_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top country by revenue in each region, including ties."""
    return reports.top_country_per_region(SalesModel.open(spark, folder))


def quarterly_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer and calendar quarter."""
    return reports.quarterly_customer_sales(SalesModel.open(spark, folder))


def top_customers_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five customers by revenue in each quarter, including ties."""
    return reports.top_customers_per_quarter(SalesModel.open(spark, folder))


def monthly_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank calendar months by revenue aggregated across all years."""
    return reports.monthly_sales_rank(SalesModel.open(spark, folder))


def longest_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's longest gap between orders, with its start and end dates."""
    return reports.longest_order_gap(SalesModel.open(spark, folder))
