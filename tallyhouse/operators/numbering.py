"""Consecutive global row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.sources.scratch import materialize


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str], start_after: int = 0
) -> DataFrame:
    """Add `output_col` with consecutive row numbers starting at `start_after` + 1, ordered by `order_by`.

    Rows are range-partitioned on the full sort key, so a skewed leading value spans many partitions. Each
    partition is numbered locally, then offset by the row counts of the preceding partitions, which requires
    collecting one row per shuffle partition. Range bounds are sampled, so the sorted rows are materialized to
    ensure that counts and row numbers use the same bounds, even after an executor failure.

    `order_by` must uniquely identify each row. The result is then independent of the input partitioning.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # The first partition always writes a file, and its IDs start at 0.
    if len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn(
            output_col, col(output_col) + (start_after + 1)
        ).drop("_range")

    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = start_after + 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count

    offsets_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.withColumn(
        output_col, col(output_col) + get(offsets_array, "_range")
    ).drop("_range")
