"""Duplicate and outlier detection for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.functions.money import as_double
from tallyhouse.model import SalesModel
from tallyhouse.operators.counting import count_high_cardinality_keys
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources.scratch import materialize


def find_duplicate_lines(model: SalesModel) -> DataFrame:
    """Return groups of order lines that differ only by id, with the excess revenue from the duplicates."""
    match_keys = ("customer_id", "product_id", "order_date", "quantity_ordered")
    duplicates = (
        count_high_cardinality_keys(model.lines, match_keys, lowest=["order_id"])
        .withColumnsRenamed({"count": "line_count", "order_id": "first_order_id"})
        .filter(col("line_count") > 1)
    )
    surplus_revenue = (col("line_count") - 1) * col("amount")
    return model.with_amount(duplicates, how="left", hot_in=model.lines).select(
        *match_keys,
        "line_count",
        "first_order_id",
        as_double(surplus_revenue).alias("surplus_revenue"),
    )


def find_quantity_outliers(lines: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return order lines whose quantity exceeds Q3 + `iqr_multiplier` * IQR for their product.

    Only positive quantities are considered. The interquartile range (IQR) has a floor of 1, so a quantity of 2 is
    not flagged for a product that is almost always ordered as a single unit.
    """
    positive_lines = lines.filter(col("quantity_ordered") > 0).select(
        "order_id", "product_id", "quantity_ordered"
    )
    histogram = positive_lines.groupBy("product_id", "quantity_ordered").count()
    quartiles = exact_quantiles(
        histogram, ["product_id"], "quantity_ordered", "count", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = col("q3") + iqr_multiplier * greatest(col("q3") - col("q1"), lit(1.0))
    thresholds = materialize(
        quartiles.select("product_id", upper_fence.alias("upper_fence"))
    )
    return (
        lookup_join(positive_lines, thresholds, "product_id", hot_in=positive_lines)
        .filter(col("quantity_ordered") > col("upper_fence"))
        .select(*positive_lines.columns, "upper_fence")
    )
