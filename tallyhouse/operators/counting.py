"""Exact counts for high-cardinality keys, with bounded memory per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import tasks_per_hot_key

# Approximate number of keys that fit in one memory page of a hash aggregate.
KEYS_PER_TASK = 500_000


def find_high_cardinality_columns(df: DataFrame) -> list[str]:
    """Return the columns whose approximate distinct count exceeds `KEYS_PER_TASK`."""
    estimates = df.agg(
        *(approx_count_distinct(column, rsd=0.1) for column in df.columns)
    ).first()
    return [
        column
        for column, cardinality in zip(df.columns, estimates)
        if cardinality > KEYS_PER_TASK
    ]


def count_high_cardinality_keys(
    df: DataFrame, keys: Sequence[str], lowest: Sequence[str] = ()
) -> DataFrame:
    """Return each key's row `count` and the minimum of each `lowest` column, in bounded memory. Null keys count.

    A plain `groupBy` runs a partial aggregation on each input split, which saves nothing if keys rarely repeat,
    and then shuffles to a fixed number of partitions. Here the rows are shuffled first, with the partition count
    scaled to the row count. Hot keys found by sampling are salted by input partition and counted in two stages.
    """
    count_expr = count("*").alias("count")
    min_exprs = [F.min(column).alias(column) for column in lowest]
    min_partitions = math.ceil(df.count() / KEYS_PER_TASK)
    if min_partitions <= 1:
        return df.groupBy(*keys).agg(count_expr, *min_exprs)

    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    key_hash = xxhash64(*keys)
    hot_keys = tasks_per_hot_key(df, key_hash)
    if not hot_keys:
        return (
            df.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(count_expr, *min_exprs)
        )
    salted = df.select(
        *keys,
        *lowest,
        when(key_hash.isin(*hot_keys), spark_partition_id()).alias("_part"),
    )
    partial_counts = (
        salted.repartition(num_partitions, *keys, "_part")
        .groupBy(*keys, "_part")
        .agg(count_expr, *min_exprs)
    )
    return (
        partial_counts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *min_exprs)
    )
