"""Stream feeds from a landing directory, or replay them from an archived table."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.streaming.commits import run_available_now

NUM_BATCHES = 2


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, with a soft limit of `max_bytes` per batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(input_dir)


def create_landing_folder(spark: SparkSession) -> str:
    """Create an empty landing directory in scratch space and return its path."""
    path = scratch_path(spark, "landing")
    FileSystem(spark, path).make_folder(path)
    return path


def split_into_batches(
    df: DataFrame, arrival_order: Column, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into `num_batches` roughly equal batches by `arrival_order`, which must be numeric and non-null."""
    sort_key = arrival_order.cast("double")
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(percentile_approx(sort_key, probabilities, 100)).first()[0]
        or probabilities
    )
    boundaries = [float("-inf"), *quantiles[:-1], float("inf")]
    return [
        df.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(boundaries)
    ]


def replay(
    job: Callable[..., DataStreamWriter],
    *feeds: tuple[DataFrame, Column],
    num_batches: int = NUM_BATCHES,
) -> None:
    """Run a streaming job over archived feeds, each given as a (DataFrame, arrival order column) pair.

    `job` receives one stream per feed. After each batch is written, the job processes all available data and
    stops, like a scheduled incremental job, so each subsequent run resumes from the checkpoint.
    """
    spark = feeds[0][0].sparkSession
    landing_dirs = [create_landing_folder(spark) for _ in feeds]
    streams = [
        read_parquet_stream(spark, path, df.schema)
        for path, (df, _) in zip(landing_dirs, feeds)
    ]
    for batches in zip(
        *(
            split_into_batches(df, arrival_order, num_batches)
            for df, arrival_order in feeds
        )
    ):
        for batch_df, path in zip(batches, landing_dirs):
            batch_df.write.mode("append").parquet(path)
        run_available_now(job(*streams))
