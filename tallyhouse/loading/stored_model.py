"""Create, drop and describe the six model tables in a warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tallyhouse.loading.export import REJECTS_TABLE
from tallyhouse.operators.frames import union_all
from tallyhouse.schema import ID, MODEL_TABLES, Table
from tallyhouse.sources.warehouse import Draft, Snapshot

# Metadata key under which a table-by-table load records its export and the run that committed each table.
PROGRESS_NOTE = "load_progress"
# Tracks the id, path and fingerprint of each export file loaded into the model.
LOADED_FILES_TABLE = "loaded_export_files"


def create_model_tables(txn: Draft) -> list[Table]:
    """Create any missing model tables and return the ones created."""
    missing_tables = [table for table in MODEL_TABLES if table.name not in txn.tables]
    for table in MODEL_TABLES:
        txn.create(table.name, table.schema)
    return missing_tables


def drop_model_tables(txn: Draft) -> None:
    """Drop the six model tables along with their export rejects and load history."""
    txn.drop(REJECTS_TABLE, LOADED_FILES_TABLE, *(table.name for table in MODEL_TABLES))
    txn.notes.pop(PROGRESS_NOTE, None)


def get_max_ids(snapshot: Snapshot, tables: Iterable[Table]) -> dict[Table, int]:
    """Return each table's maximum key, or 0 if empty. Deleted rows count, as messages for them may still arrive."""
    by_name = {table.name: table for table in tables}
    keys = {
        name: snapshot.read_from_highest_change(name, table.key).select(table.key)
        for name, table in by_name.items()
    }
    return {
        by_name[row.table_name]: row.max_id or 0
        for row in _aggregate_key_stats(keys).collect()
    }


def get_table_sizes(
    snapshot: Snapshot, tables: Iterable[Table] = MODEL_TABLES
) -> DataFrame:
    """Return each table's entity name, row count and maximum key."""
    return _aggregate_key_stats(_read_keys(snapshot, tables))


def build_load_summary(snapshot: Snapshot) -> DataFrame:
    """Return `get_table_sizes` for the model, plus a row with the reject count."""
    return _aggregate_key_stats(
        _read_keys(snapshot, MODEL_TABLES)
        | {"rejects": snapshot.read(REJECTS_TABLE).select(lit(None).cast(ID))}
    )


def _read_keys(snapshot: Snapshot, tables: Iterable[Table]) -> dict[str, DataFrame]:
    return {
        table.entity: snapshot.read(table.name).select(table.key) for table in tables
    }


def _aggregate_key_stats(keys_by_table: dict[str, DataFrame]) -> DataFrame:
    """Compute row counts and maximum keys in one aggregation. Zero-count placeholder rows keep empty tables listed."""

    def tag_keys(name: str, keys: DataFrame) -> DataFrame:
        placeholder = keys.sparkSession.range(0, 1, numPartitions=1).select(
            lit(name), lit(0), lit(None)
        )
        return (
            keys.select(lit(name), lit(1), "*")
            .union(placeholder)
            .toDF("table_name", "rows", "key")
        )

    all_keys = union_all(tag_keys(name, keys) for name, keys in keys_by_table.items())
    return all_keys.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), F.max("key").alias("max_id")
    )


def load_progress(snapshot: Snapshot) -> DataFrame:
    """Return `get_table_sizes` for the tables committed by `resume_load`, with the run that committed each."""
    runs = snapshot.notes[PROGRESS_NOTE]["runs"]
    return union_all(
        get_table_sizes(snapshot, [table]).withColumn(
            "committed_in_run", lit(runs[table.name])
        )
        for table in MODEL_TABLES
        if table.name in runs
    )


def describe_model(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of the stored model tables, with its position, data type and table row count."""

    def describe_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        columns = (
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("column_no"),
                lit(dtype).alias("data_type"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        count_df = df.agg(count("*").alias("row_count"))
        return count_df.select(
            lit(name).alias("table_name"), inline(array(*columns)), "row_count"
        )

    return union_all(describe_table(table.name) for table in MODEL_TABLES)


def table_growth_since(
    snapshot: Snapshot, previous_max_ids: dict[Table, int]
) -> DataFrame:
    """Return each model table's before and after row counts and new id range since an earlier `get_max_ids`."""

    def compute_growth(table: Table) -> DataFrame:
        new_id = when(col(table.key) > previous_max_ids[table], col(table.key))
        return snapshot.read(table.name).agg(
            lit(table.name).alias("table_name"),
            count_if(new_id.isNull()).alias("rows_before"),
            count("*").alias("rows_after"),
            F.min(new_id).alias("first_new_id"),
            F.max(new_id).alias("last_new_id"),
        )

    return union_all(compute_growth(table) for table in MODEL_TABLES)
