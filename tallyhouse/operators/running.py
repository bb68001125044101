"""Running aggregates per key, computed in two stages so that no task sorts all rows of a hot key.

A standard window sends all rows of a key to one task. Here the caller splits each key's ordered rows into
slices, such as hourly buckets. One window runs within each slice, a second runs over the per-slice aggregates,
and the results are combined. `slice_by` must be non-decreasing in `order_by` order. If it is null for all rows
of a key, that key is not split and needs no per-slice aggregates. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    signum,
    sqrt,
    when,
    zeroifnull,
)

# Row count above which a key is considered hot.
ROWS_PER_TASK = 100_000
# Maximum number of hot keys to list individually. Above this limit, all keys are treated as hot.
MAX_HOT_KEYS = 1_000


def is_hot_key(rows: DataFrame, key: str) -> Column:
    """Build a predicate matching every key with too many rows for one task, used to limit slicing to hot keys."""
    hot_keys = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > ROWS_PER_TASK)
        .take(MAX_HOT_KEYS + 1)
    )
    if 0 < len(hot_keys) <= MAX_HOT_KEYS:
        return col(key).isin([row[key] for row in hot_keys])
    return lit(bool(hot_keys))


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_sum_before(
    rows: DataFrame,
    value: Column | str,
    keys: Sequence[str],
    order_by: Column | str,
    slice_by: Column,
) -> DataFrame:
    """Add `sum_before`, the sum of `value` over the key's preceding rows, and `sum_all`, the key's total."""
    slice_keys = [*keys, "_slice"]
    sliced_df = rows.withColumn("_slice", slice_by)
    slice_summary_df = (
        sliced_df.filter(isnotnull("_slice"))
        .groupBy(*slice_keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *slice_keys,
            F.sum("_sum")
            .over(_preceding_rows_window(keys, "_slice"))
            .alias("_carried"),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    preceding_window = _preceding_rows_window(slice_keys, order_by)
    slice_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {
        "sum_before": zeroifnull("_carried")
        + zeroifnull(F.sum(value).over(preceding_window)),
        "sum_all": coalesce("_total", F.sum(value).over(slice_window)),
    }
    return (
        sliced_df.join(slice_summary_df, slice_keys, "left")
        .withColumns(sum_cols)
        .drop("_slice", "_carried", "_total")
    )


def with_last_before(
    rows: DataFrame,
    value: Column | str,
    keys: Sequence[str],
    order_by: Column,
    slice_by: Column,
) -> DataFrame:
    """Add `last_before`, the latest non-null `value` among the key's preceding rows."""
    slice_keys = [*keys, "_slice"]
    sliced_df = rows.withColumn("_slice", slice_by)
    last_before_slice = last("_last", ignorenulls=True).over(
        _preceding_rows_window(keys, "_slice")
    )
    slice_summary_df = (
        sliced_df.filter(isnotnull("_slice"))
        .groupBy(*slice_keys)
        .agg(max_by(value, when(isnotnull(value), order_by)).alias("_last"))
        .select(*slice_keys, last_before_slice.alias("_carried"))
    )
    last_in_slice = last(value, ignorenulls=True).over(
        _preceding_rows_window(slice_keys, order_by)
    )
    return (
        sliced_df.join(slice_summary_df, slice_keys, "left")
        .withColumn("last_before", coalesce(last_in_slice, "_carried"))
        .drop("_slice", "_carried")
    )


def with_sum_below(
    histogram_df: DataFrame, weight: str, keys: Sequence[str], value: Column
) -> DataFrame:
    """Apply `with_sum_before` to a histogram with one row per key and distinct `value` (integers or cents).

    Rows are sliced by the square root of the value, so both the slice count and slice size grow only with the
    square root of the maximum value, independent of the underlying row count.
    """
    return with_sum_before(
        histogram_df, weight, keys, value, floor(signum(value) * sqrt(F.abs(value)))
    )
