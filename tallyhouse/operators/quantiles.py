"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from tallyhouse.operators.running import with_sum_below


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles from a histogram with one row per key and distinct value.

    Returns one row per key with a named column for each probability p. Quantiles are linearly interpolated at
    the zero-based position p * (n - 1) using exact decimal arithmetic. Unlike Spark's `percentile`, this does
    not buffer a group's distinct values in a single task's memory.
    """

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("sum_before") <= position, col(value_col)))

    def compute_quantile(probability: float) -> Column:
        position = lit(Decimal(str(probability))) * (col("sum_all") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return (
        with_sum_below(histogram_df, count_col, keys, col(value_col))
        .groupBy(*keys)
        .agg(
            *(
                compute_quantile(probability).cast("double").alias(name)
                for name, probability in probabilities.items()
            )
        )
    )
