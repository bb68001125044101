"""Tests that results stay correct when executor loss removes shuffle files and cached blocks mid-job."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tests.support import (
    CLUSTER_LIKE_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    collect_with_executor_loss,
    settings,
)

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a shuffled DataFrame in which half of the rows share one key."""
    with settings(
        spark,
        CLUSTER_LIKE_CONF
        | LOW_SKEW_THRESHOLD_CONF
        | {"spark.sql.shuffle.partitions": "8"},
    ):
        yield spark.range(NUM_ROWS).withColumn(
            "key", expr("id % 2 * (id % 100)")
        ).repartition(5, "id")


def test_row_numbers_stay_unique_and_contiguous(skewed):
    numbered_df = number_rows(skewed, "number", ["key", "id"]).select(
        "key", "id", "number"
    )
    assert [number for *_, number in collect_with_executor_loss(numbered_df)] == list(
        range(1, NUM_ROWS + 1)
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, skewed):
    joined_df = lookup_join(skewed, spark.range(100).toDF("key"), "key", hot_in=skewed)
    assert collect_with_executor_loss(joined_df.select("id")) == [
        (row_id,) for row_id in range(NUM_ROWS)
    ]
