"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import SalesModel
from tallyhouse.schema import TABLES

# Disable automatic broadcast joins and partition coalescing so small inputs execute like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
# Lower the skew threshold so hot keys are salted and split across tasks even for small inputs.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_folder(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _to_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write rows, keyed by table name, as Parquet files in `folder`. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES.values():
        pq.write_table(
            _to_arrow_table(table.schema, rows.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def create_sales_model(spark: SparkSession, **rows: Sequence[tuple]) -> SalesModel:
    """Create a SalesModel from rows keyed by table name. Omitted tables are empty."""
    return SalesModel(
        lambda table: create_df(spark, table.schema, rows.get(table.name, []))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_rows(result: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows of a DataFrame or sequence in sorted order, nulls last."""
    return sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def query_duckdb(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the Parquet tables in `folder` and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{folder}/{table.name}.parquet'"
            )
        return connection.sql(query).fetchall()


def assert_matches_sql(
    df: DataFrame, folder: str, query: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    expected_dtypes = [
        (name, dtype.lower())
        for name, dtype, *_ in query_duckdb(folder, f"DESCRIBE {query}")
    ]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in expected_dtypes
    ]

    actual = collect_rows(df)
    expected = query_duckdb(folder, query)
    if not ordered:
        actual = collect_sorted_rows(actual)
        expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield Spark metrics for the block, populated on exit: `jobs` run and rows `read`, `written` and `shuffled`."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage
        for job_id in job_ids
        for stage in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first. They processed no rows, so ignore them.
        with suppress(Py4JJavaError):
            attempt = sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=attempt.inputRecords(),
                written=attempt.outputRecords(),
                shuffled=attempt.shuffleWriteRecords(),
            )


def collect_with_executor_loss(df: DataFrame) -> list[tuple]:
    """Collect half the partitions, drop shuffle outputs and cached RDDs to simulate executor loss, then collect the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partition_ids = list(range(rdd.getNumPartitions()))
    rows_before_loss = sc.runJob(rdd, list, partition_ids[::2])

    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in sc._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return sorted(
        map(tuple, rows_before_loss + sc.runJob(rdd, list, partition_ids[1::2]))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
