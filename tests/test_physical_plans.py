"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tallyhouse.operators import joins
from tallyhouse.operators.joins import lookup_join, split_lookup_join
from tallyhouse.plans import analysis, estimates, loads, quality, reports
from tests.support import (
    CLUSTER_LIKE_CONF,
    get_data_folder,
    get_executed_plan,
    settings,
    collect_sorted_rows,
    work_done,
    write_tables,
)

SKEW_JOIN_CONF = CLUSTER_LIKE_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module", autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_lookup_join_splits_skewed_partition_when_plain_join_does_not(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 90_000, numPartitions=8).select(
        join_key, xxhash64("id").alias("value")
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("latest"))
    )

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("latest"))
        )

    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_aggregation_plan(df.join(lookup_df, "key"))
        assert "skew=true" in get_aggregation_plan(lookup_join(df, lookup_df, "key"))


def test_salting_balances_join_without_adaptive_execution(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(0, 300_000, numPartitions=16).select(join_key)
    lookup_df = spark.range(1000).toDF("key")

    def get_max_partition_rows(joined_df):
        return (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_rows(lookup_join(df, lookup_df, "key")) > 100_000
        assert (
            get_max_partition_rows(lookup_join(df, lookup_df, "key", hot_in=df))
            < 30_000
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_frequent_keys_avoid_shuffle_when_lookup_is_too_large_to_broadcast(spark, how):
    key_expr = (
        "CASE WHEN id % 10 > 0 THEN id % 200 WHEN id % 1000 > 0 THEN id END AS key"
    )
    df = spark.range(0, 60_000, numPartitions=4).selectExpr(key_expr, "id")
    lookup_df = spark.range(3010).selectExpr("id % 3000 AS key", "id AS value")
    small_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, SKEW_JOIN_CONF | small_broadcast_conf), work_done(
        spark
    ) as metrics:
        actual = collect_sorted_rows(split_lookup_join(df, lookup_df, "key", how))
    assert actual == collect_sorted_rows(df.join(lookup_df, "key", how))
    assert metrics["shuffled"] < 15_000


def test_hot_keys_are_sampled_from_subset_of_files(spark, tmp_path, monkeypatch):
    spark.range(0, 640_000, numPartitions=64).selectExpr(
        "id % 2 * id AS key"
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(
        joins, "HOT_KEY_SAMPLE_BYTES", joins.estimate_size_bytes(df) // 4
    )
    with settings(spark, SKEW_JOIN_CONF), work_done(spark) as metrics:
        joined_df = lookup_join(df, spark.range(1000).toDF("key"), "key", hot_in=df)
    assert 0 < metrics["read"] < 320_000
    assert "SPARK_PARTITION_ID" in joined_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_sales_rank,
        analysis.monthly_sales_trend,
        analysis.seasonal_index,
        analysis.line_amount_statistics,
        estimates.forecast_category_demand,
    ],
)
def test_non_customer_jobs_scan_order_lines_once_and_shuffle_only_aggregates(
    spark, tmp_path, job
):
    data_dir = write_tables(
        tmp_path,
        dim_category=[(1, "Drinks", "")],
        dim_product=[(key, "Tea", 2, 1) for key in range(5)],
        order_detail=[
            (key, key, key % 5, date(2024, 1 + key % 12, 1), 1) for key in range(20_000)
        ],
    )
    with settings(spark, SKEW_JOIN_CONF | CLUSTER_LIKE_CONF), work_done(
        spark
    ) as metrics:
        job(spark, data_dir).collect()
    assert metrics["read"] < 20_100 and metrics["shuffled"] < 500


def test_dimensions_are_broadcast_only_below_size_threshold(spark):
    data_dir = get_data_folder("sf0.01")
    assert (
        get_executed_plan(reports.sales_by_region(spark, data_dir)).count(
            "BroadcastHashJoin"
        )
        == 4
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        plan = get_executed_plan(reports.sales_by_region(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert re.search(
        r"HashAggregate\(keys=\[customer_id#\d+L\], functions=\[partial_sum", plan
    )


def test_customer_total_pushes_down_filter_and_prunes_columns(spark):
    plan = get_executed_plan(reports.customer_total(spark, get_data_folder("sf0.001")))
    assert "EqualTo(customer_id," in plan
    assert (
        "ReadSchema: struct<customer_id:bigint,product_id:bigint,quantity_ordered:int>"
        in plan
    )


@pytest.mark.parametrize(
    "job", [reports.top_customers_per_quarter, analysis.top_products_per_category]
)
def test_top_n_limit_is_applied_before_shuffle(spark, job):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_executed_plan(job(spark, get_data_folder("sf0.001"))),
    )


def test_export_values_are_parsed_once_without_shuffle(spark):
    plan = get_executed_plan(
        loads.parse_export_items(spark, get_data_folder("sf0.001"))
    )
    assert plan.count("RLIKE") == 3
    assert "Exchange" not in plan


def test_single_row_group_export_is_parsed_in_parallel(spark):
    items_df = loads.parse_export_items(spark, get_data_folder("sf0.1"))
    assert items_df.select(spark_partition_id()).distinct().count() >= min(
        4, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.sales_by_customer,
        reports.country_rank_in_region,
        reports.quarterly_customer_sales,
        reports.longest_order_gap,
        analysis.sales_rollup,
        analysis.peak_sales_weeks,
        analysis.product_repeat_rate,
        analysis.customer_favourite_category,
        quality.duplicate_order_lines,
    ],
)
def test_fact_table_is_scanned_once_and_stays_distributed_in_jvm(spark, job):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_executed_plan(job(spark, get_data_folder("sf0.001")))
    assert plan.count("order_detail.parquet") == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Arrow", plan
    )
