"""Strict parsers for export fields. Each returns null for invalid input, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, substring, when

from tallyhouse.schema import DATE, INT, PRICE

# Validation patterns for the prices, quantities and dates in an export.
PRICE_FORMAT = r"\A[+-]?[0-9]{1,12}(\.[0-9]+)?\z"
QUANTITY_FORMAT = r"\A[+-]?[0-9]{1,9}\z"
DATE_FORMAT = r"\A(?!0000)[0-9]{8}\z"


def parse_price(column: str) -> Column:
    """Parse a plain decimal number and round it to cents, with ties away from zero."""
    return when(col(column).rlike(PRICE_FORMAT), col(column).try_cast(PRICE))


def parse_quantity(column: str) -> Column:
    """Parse an integer of up to nine digits."""
    return when(col(column).rlike(QUANTITY_FORMAT), col(column).try_cast(INT))


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in YYYYMMDD format."""
    iso_date = concat_ws(
        "-", substring(column, 1, 4), substring(column, 5, 2), substring(column, 7, 2)
    )
    return when(col(column).rlike(DATE_FORMAT), iso_date.try_cast(DATE))
