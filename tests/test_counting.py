"""Tests for the correctness and memory usage of exact counts over high-cardinality keys."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse import SalesModel
from tallyhouse.analysis.exploration import profile_columns
from tallyhouse.operators import counting
from tallyhouse.quality.order_lines import find_duplicate_lines
from tallyhouse.schema import ORDER_DETAIL, PRODUCT
from tallyhouse.sources.scratch import materialize
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    get_executed_plan,
    create_df,
    settings,
    collect_sorted_rows,
)

SIZES = (100_000, 1_000_000)


@pytest.fixture(autouse=True)
def few_keys_per_task(spark, monkeypatch):
    """Lower KEYS_PER_TASK so that even the smaller dataset fills one task per core."""
    monkeypatch.setattr(
        counting,
        "KEYS_PER_TASK",
        SIZES[0] // max(spark.sparkContext.defaultParallelism, 2),
    )


def create_single_partition_model(spark: SparkSession, num_rows: int) -> SalesModel:
    """Create a model with one customer per order line, except that the last two lines duplicate the first two."""
    column_exprs = "id", f"id % {num_rows - 2}", "1L", "DATE '2024-01-01'", "3"
    lines_df = materialize(
        spark.range(0, num_rows, numPartitions=1)
        .selectExpr(*column_exprs)
        .toDF(*ORDER_DETAIL.columns)
    )
    return SalesModel(
        {
            ORDER_DETAIL: lines_df,
            PRODUCT: create_df(spark, PRODUCT.schema, [(1, "Tea", 2, 1)]),
        }.__getitem__
    )


def collect_with_peak_memory(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the sorted rows and the highest peak execution memory of any task, in bytes."""
    sc = df.sparkSession.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    status_store = sc._jsc.sc().statusStore()
    first_job_id = scheduler.numTotalJobs()
    rows = collect_sorted_rows(df)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    peak_bytes = []
    for job_id in range(first_job_id, scheduler.numTotalJobs()):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1000)
            peak_bytes += [
                tasks.apply(i).taskMetrics().get().peakExecutionMemory()
                for i in range(tasks.size())
            ]
    return rows, max(peak_bytes)


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_salted_and_counted_exactly(spark, hot):
    skewed_df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        f"if(id % 3 = 1, {hot}, id % 50000) AS key", "id"
    )
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        counts_df = counting.count_high_cardinality_keys(
            skewed_df, ["key"], lowest=["id"]
        )
        assert "SPARK_PARTITION_ID" in get_executed_plan(counts_df)
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        skewed_df.groupBy("key").agg(count("*"), F.min("id"))
    )


def test_profiling_10x_rows_does_not_double_peak_task_memory(spark):
    (_, small_peak), (rows, large_peak) = (
        collect_with_peak_memory(
            profile_columns(create_single_partition_model(spark, size), [ORDER_DETAIL])
        )
        for size in SIZES
    )
    assert [row[1:] for row in rows] == [
        ("customer_id", 1_000_000, 999_998, "0", "999997", "0", 2),
        (
            "order_date",
            1_000_000,
            1,
            "2024-01-01",
            "2024-01-01",
            "2024-01-01",
            1_000_000,
        ),
        ("order_id", 1_000_000, 1_000_000, "0", "999999", "0", 1),
        ("product_id", 1_000_000, 1, "1", "1", "1", 1_000_000),
        ("quantity_ordered", 1_000_000, 1, "3", "3", "3", 1_000_000),
    ]
    assert large_peak < 2 * small_peak


def test_duplicate_detection_on_10x_rows_does_not_double_peak_task_memory(spark):
    (_, small_peak), (rows, large_peak) = (
        collect_with_peak_memory(
            find_duplicate_lines(create_single_partition_model(spark, size))
        )
        for size in SIZES
    )
    assert rows == [(key, 1, date(2024, 1, 1), 3, 2, key, 6.0) for key in (0, 1)]
    assert large_peak < 2 * small_peak
