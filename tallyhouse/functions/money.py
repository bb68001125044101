"""Monetary arithmetic.

Amounts are aggregated as exact decimals, so totals do not depend on summation order or cluster size.
They are cast to double only in the last step of a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def line_amount() -> Column:
    """Return `quantity_ordered` multiplied by `unit_price`."""
    return col("quantity_ordered") * col("unit_price")


def as_double(amount: Column | str) -> Column:
    """Cast an exact amount to double for reporting. A named column keeps its name."""
    return _to_column(amount).cast("double")


def round_amount(amount: Column | str) -> Column:
    """Round an amount to zero decimal places, with ties away from zero. Decimal input stays decimal."""
    return F.round(amount, 0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null.

    The division uses doubles because Spark keeps only six decimal places when dividing high-precision decimals.
    """
    return when(
        _to_column(denominator) > 0, as_double(numerator) / as_double(denominator)
    )
