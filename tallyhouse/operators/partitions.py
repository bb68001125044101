"""DataFrame size estimation and repartitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Minimum compressed input size that justifies a separate task, and Spark's default maximum per task.
MIN_TASK_BYTES = 256 * 2**10
MAX_TASK_BYTES = 128 * 2**20


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a scan, or an overestimate for a join or aggregate."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(frame: DataFrame) -> int:
    """The `spark.sql.autoBroadcastJoinThreshold` of the frame's session."""
    return frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(frame) <= get_broadcast_threshold(frame)


def fits_one_task(frame: DataFrame) -> bool:
    """Return whether the DataFrame is within Spark's skewed partition threshold, allowing for 4x shuffle growth."""
    spark = frame.sparkSession
    limit = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    return 4 * estimate_size_bytes(frame) <= getattr(
        spark._jvm, "org.apache.spark.util.Utils"
    ).byteStringAsBytes(limit)


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their current size.
    """
    return df.repartition(get_shuffle_partitions(df), *cols)


def repartition_small_scan(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work.

    A small file usually has a single row group, which only one task can read. Input large enough to use every
    core is returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(tasks, *cols)
        if size_bytes < cores * MAX_TASK_BYTES and len(df.inputFiles()) < tasks
        else df
    )
