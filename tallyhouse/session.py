"""Spark session setup for the CLI and the tests.

The library works with any session and gives the same results regardless of time zone, ANSI mode or partition
count. These settings only affect performance and stability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key from AQE skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when a dimension's partitions are this small, to avoid sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state off-heap and upload only each micro-batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The streams use update mode, so a no-data micro-batch after the watermark advances would emit nothing.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # A load or micro-batch has more stages than the default codegen cache holds, and a per-stream class
    # loader would recompile all of them on every restart.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
