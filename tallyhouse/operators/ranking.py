"""Per-group selection of top-N rows, latest records and modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, max_by, min_by, rank, struct


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], measure_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows per group by descending `measure_col`, including ties.

    Ties share a rank and leave gaps. Spark applies the rank filter within each input partition before the
    shuffle, so a group's task receives only the top rows of each partition, regardless of group size.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(measure_col))
    ranked_df = df.withColumn(rank_col, rank().over(rank_window)).filter(
        col(rank_col) <= n
    )
    return ranked_df.withColumn(rank_col, col(rank_col).cast("long"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls sorting first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *(column if column in keys else f"_latest.{column}" for column in df.columns)
    )


def mode_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent `value_col` per key as `output_col`, breaking ties by the lowest value."""
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_count"))
    return counts_df.groupBy(*keys).agg(
        min_by(value_col, struct(-col("_count"), value_col)).alias(output_col)
    )
