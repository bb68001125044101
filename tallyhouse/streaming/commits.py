"""Commit streaming micro-batches to the warehouse.

Every streaming job returns a `DataStreamWriter`, so the caller can set a trigger and start it, or pass it to
`run_available_now`. Its checkpoint is stored in the warehouse alongside its target tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.pruning import date_range_filter
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)


def _last_batch_key(stream_name: str) -> str:
    return f"last_batch_of_{stream_name}"


def has_committed_batch(warehouse: Warehouse, stream_name: str) -> bool:
    """Return whether the stream has ever committed a batch to the warehouse."""
    return _last_batch_key(stream_name) in warehouse.snapshot().notes


def commit_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[DataFrame, Draft], None],
    staged: bool = True,
) -> DataStreamWriter:
    """Apply each micro-batch to the warehouse exactly once.

    A batch's changes are committed atomically with its batch id. A batch that Spark replays after a crash
    was therefore either never committed, or is detected and skipped.

    With `staged`, each batch is first materialized in scratch storage. It can then be read repeatedly, has a known
    size, and is joined with adaptive query execution, which Spark disables in stateful streams.
    """
    last_batch_key = _last_batch_key(stream_name)
    checkpoint = f"{warehouse.root}/_streams/{stream_name}"
    if has_committed_batch(warehouse, stream_name) and not FileSystem(
        warehouse.spark, checkpoint
    ).exists(checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches could not be told from committed ones"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.commit() as txn:
            # Stage even a replayed batch, because the streaming state only advances when the batch is consumed.
            df = materialize(batch_df, warehouse.spark) if staged else batch_df
            if batch_id <= txn.notes.get(last_batch_key, -1):
                log.info(
                    "batch %d of %s was committed before the restart",
                    batch_id,
                    stream_name,
                )
                return
            if last_batch_key in txn.notes and df.isEmpty():
                return
            apply_batch(df, txn)
            txn.notes[last_batch_key] = batch_id

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_deduplicated(
    txn: Draft,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append and return the distinct rows whose keys are not already in the table.

    Deduplicating against the target table catches arbitrarily late duplicates without growing streaming state.
    The table is partitioned by `day`, derived from `time_col`, which must not be null. Rows with equal keys must
    be exact duplicates, so only the partitions for the batch's dates are scanned.
    """
    df_with_day = df.withColumn("day", col(time_col).cast("date"))
    txn.create(table, df_with_day.schema, ["day", *partition_by])
    days = [
        row[0]
        for row in df_with_day.select(col("day").cast("string")).distinct().collect()
    ]
    existing_keys = txn.read_partitions(table, days).select(*keys)
    new_rows = materialize(
        df_with_day.distinct().join(existing_keys, list(keys), "left_anti")
    )
    txn.append(table, new_rows)
    return new_rows.select(*df.columns)


def add_to_totals(
    txn: Draft, table: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add `increments` (one row per key) to a table of running totals.

    All non-key columns are summed. The first key must be a date; only the batch's date range is scanned.
    """
    increments = materialize(increments)
    txn.create(table, increments.schema)
    measures = [column for column in increments.columns if column not in keys]
    totals = (
        lookup_join(
            txn.read(table, date_range_filter(increments, keys[0])),
            increments.select(*keys),
            keys,
            "left_semi",
        )
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    txn.upsert(table, totals, keys)
