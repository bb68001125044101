"""Pushdown filters that prune a large table scan to the value ranges in a batch.

With a single min/max range, one outlier could force a full table scan. The batch's values are instead covered
by several ranges, split at the largest gaps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, lit, unix_date

MAX_RANGES = 32
# Number of equal-width buckets between the minimum and maximum ID.
ID_BUCKETS = 4096


def date_range_filter(
    batch_df: DataFrame,
    date_col: str,
    predicate: Callable[[Column, Column], Column] | None = None,
) -> Column:
    """Build a filter matching rows whose `date_col` falls within one of the batch's date ranges.

    If provided, `predicate` is called with each range's bounds in place of the default `between` check.
    `date_col` must be a date because Spark does not push down TIMESTAMP_NTZ filters to Parquet.
    """
    return _build_range_filter(
        batch_df, date_col, unix_date(date_col), predicate or col(date_col).between
    )


def id_range_filter(batch_df: DataFrame, id_col: str) -> Column:
    """Build a filter matching rows whose `id_col` falls within one of the batch's ID ranges."""
    id_value = col(id_col).cast("double")
    min_id, max_id = (
        batch_df.agg(agg_fn(id_value)).scalar() for agg_fn in (F.min, F.max)
    )
    bucket = floor(ID_BUCKETS * (id_value - min_id) / (max_id - min_id + 1))
    return _build_range_filter(batch_df, id_col, bucket, col(id_col).between)


def _build_range_filter(
    batch_df: DataFrame,
    column: str,
    bucket: Column,
    predicate: Callable[[Column, Column], Column],
) -> Column:
    bounds = F.min(column).cast("string").alias("low"), F.max(column).cast(
        "string"
    ).alias("high")
    bucketed_df = batch_df.filter(isnotnull(column)).select(
        column, bucket.alias("stretch")
    )
    buckets = sorted(bucketed_df.groupBy("stretch").agg(*bounds).collect())
    gaps = {
        i: buckets[i].stretch - buckets[i - 1].stretch for i in range(1, len(buckets))
    }
    split_points = sorted(
        i for i in sorted(gaps, key=gaps.get)[1 - MAX_RANGES :] if gaps[i] > 1
    )

    def to_literal(value: str) -> Column:
        return lit(value).cast(batch_df.schema[column].dataType)

    runs = (
        buckets[start:end] for start, end in pairwise([0, *split_points, len(buckets)])
    )
    return reduce(
        or_,
        (
            predicate(to_literal(run[0].low), to_literal(run[-1].high))
            for run in runs
            if run
        ),
        lit(False),
    )
