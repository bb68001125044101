"""Run user-supplied SQL against the sales model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.model import SalesModel
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    MODEL_TABLES,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
)

# Each table's column names as they appear in the export and the reports.
REPORT_HEADINGS = {
    REGION: ("RegionID", "Region"),
    COUNTRY: ("CountryID", "Country", "RegionID"),
    CUSTOMER: ("CustomerID", "FirstName", "LastName", "Address", "City", "CountryID"),
    CATEGORY: ("ProductCategoryID", "ProductCategory", "ProductCategoryDescription"),
    PRODUCT: ("ProductID", "ProductName", "ProductUnitPrice", "ProductCategoryID"),
    ORDER_DETAIL: (
        "OrderID",
        "CustomerID",
        "ProductID",
        "OrderDate",
        "QuantityOrdered",
    ),
}

# SQL UDFs for compatibility with common SQLite date functions. Spark inlines them like any expression.
DATE_FUNCTIONS = {
    "julianday": "(day DATE) RETURNS DOUBLE RETURN unix_date(day) + 2440587.5D",
    "strftime": """(pattern STRING, day DATE) RETURNS STRING RETURN if(
        regexp_replace(pattern, '%[Ymdjw]', '') RLIKE '%',
        raise_error('strftime supports only %Y, %m, %d, %j and %w'),
        replace(replace(replace(replace(replace(pattern,
            '%Y', date_format(day, 'yyyy')), '%m', date_format(day, 'MM')), '%d', date_format(day, 'dd')),
            '%j', date_format(day, 'DDD')), '%w', CAST(dayofweek(day) - 1 AS STRING)))""",
}


def register_views(model: SalesModel, report_names: bool = False) -> None:
    """Register the six model tables as temporary views, such as `order_detail` with column `customer_id`.

    With `report_names`, use entity names and report column names instead: `OrderDetail`, `CustomerID`.
    """
    for table in MODEL_TABLES:
        df = model.table(table).select(*table.columns)
        if report_names:
            df.toDF(*REPORT_HEADINGS[table]).createOrReplaceTempView(table.entity)
        else:
            df.createOrReplaceTempView(table.name)


def run_statement(
    model: SalesModel,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
    report_names: bool = False,
) -> DataFrame:
    """Run Spark SQL against the views from `register_views`, with `strftime` and `julianday` available for dates.

    Values for `:name` or `?` placeholders are bound by Spark and never interpolated into the SQL text.
    """
    spark = model.lines.sparkSession
    register_views(model, report_names)
    for name, definition in DATE_FUNCTIONS.items():
        if name in statement.lower():
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    arguments = (
        dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    )
    return spark.sql(statement, args=arguments or None)
