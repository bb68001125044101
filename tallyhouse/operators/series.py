"""Gap filling for time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_missing_periods(
    totals_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    first_period: Column | None,
    last_period: Column,
) -> DataFrame:
    """Return a row per key for every period from `first_period` to `last_period`, filling gaps with zeros.

    `totals_df` has one row per key and integer period; all other columns are measures. If `first_period` is
    None, each key starts at its earliest period. Each row is exploded to fill the gap after it, so the totals
    are computed once and no calendar join is needed. A key has at most one row per period, which bounds the
    window partition size.
    """
    measures = [
        column for column in totals_df.columns if column not in (*keys, period_col)
    ]
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    start = col(period_col)
    if first_period is not None:
        start = when(
            lag(period_col).over(period_window).isNull(), first_period
        ).otherwise(start)
    end = coalesce(lead(period_col).over(period_window) - 1, last_period)
    is_observed = col("_period") == col(period_col)
    return (
        totals_df.withColumn("_periods", sequence(start, end))
        .withColumn("_period", explode("_periods"))
        .select(
            *keys,
            col("_period").alias(period_col),
            *(
                when(is_observed, col(measure)).otherwise(0).alias(measure)
                for measure in measures
            ),
        )
    )
