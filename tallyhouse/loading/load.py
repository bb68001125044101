"""Load an export into a warehouse as a full refresh, an append, or a resumable load with one commit per table.

Invalid items go to the rejects table. With `strict`, the first one raises `BadExport` instead, before
anything is written to the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.loading.builders import BUILDERS
from tallyhouse.loading.export import ITEMS_TABLE, REJECTS_TABLE, BadExport, Export
from tallyhouse.loading.stored_model import (
    LOADED_FILES_TABLE,
    PROGRESS_NOTE,
    create_model_tables,
    drop_model_tables,
    table_growth_since,
    get_max_ids,
)
from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.quality.constraints import enforce_constraints
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    MODEL_TABLES,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources.export_files import (
    export_fingerprint,
    file_fingerprints,
    read_export,
)
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Draft, Warehouse


def load_export(warehouse: Warehouse, export_path: str, strict: bool = False) -> None:
    """Rebuild all six model tables from the export files at `export_path` in a single commit.

    Primary key, foreign key and not-null constraints are checked before the commit.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        export = Export(read_export(warehouse.spark, export_path), strict)
        drop_model_tables(txn)
        _append_all(txn, export, dict.fromkeys(MODEL_TABLES, 0))


def append_export(
    warehouse: Warehouse, records: DataFrame, strict: bool = False
) -> DataFrame:
    """Append an export to the stored model, assigning new ids even to names that already exist.

    New rows reference only new rows, and existing rows are not rewritten. Returns each table's row count before
    and after, with the first and last id added.
    """
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        create_model_tables(txn)
        max_ids = get_max_ids(txn, MODEL_TABLES)
        _append_all(txn, Export(offset_file_ids(txn, records), strict), max_ids)
    return table_growth_since(warehouse.snapshot(), max_ids)


def load_tables(warehouse: Warehouse, records: DataFrame, *tables: Table) -> None:
    """Rebuild only the given tables, resolving each one's foreign keys against its current parent tables."""
    with scratch_scope(warehouse.spark), warehouse.commit() as txn:
        export = Export(records)

        def rebuild_table(table: Table) -> None:
            if table in tables:
                txn.replace(
                    table.name, BUILDERS[table](export, SalesModel.from_warehouse(txn))
                )

        write_in_dependency_order(warehouse.spark, rebuild_table)


def resume_load(
    warehouse: Warehouse,
    export_path: str,
    strict: bool = False,
    before_commit: Callable[[Table], None] = lambda table: None,
) -> list[Table]:
    """Load an export with one commit per table, skipping tables committed by an earlier run.

    Intended for loads that are expensive to restart. Progress is checkpointed in the same commit as each table's
    rows, so an interruption loses only the table in progress. `before_commit` is called with each table once it
    is written and validated, and may raise to abort the run. Raises `BadExport` if the export has
    changed since the first run. Returns the tables committed by this run.
    """
    committed_runs = _get_committed_runs(warehouse, export_path)
    pending_tables = [
        table for table in MODEL_TABLES if table.name not in committed_runs
    ]
    if not pending_tables:
        return []

    run_number = max(committed_runs.values(), default=0) + 1
    with scratch_scope(warehouse.spark):
        export = Export(read_export(warehouse.spark, export_path), strict)
        fingerprint = export_fingerprint(export.records)
        if (
            committed_runs
            and warehouse.snapshot().notes[PROGRESS_NOTE].get("fingerprint")
            != fingerprint
        ):
            raise BadExport(
                f"{export_path} has changed since its load began; drop the model and load it again"
            )
        for table in pending_tables:
            with warehouse.commit() as txn:
                model = SalesModel.from_warehouse(txn)
                written_rows = txn.replace(table.name, BUILDERS[table](export, model))
                enforce_constraints(
                    {table: written_rows},
                    {parent: model.table(parent) for parent in table.parents},
                )
                if table is ORDER_DETAIL:
                    record_load(txn, export)
                committed_runs = committed_runs | {table.name: run_number}
                txn.notes[PROGRESS_NOTE] = {
                    "export": export_path,
                    "fingerprint": fingerprint,
                    "runs": committed_runs,
                }
                before_commit(table)
    return pending_tables


def _get_committed_runs(warehouse: Warehouse, export_path: str) -> dict[str, int]:
    """Map committed tables to run numbers. Raises on tables from another load, whose keys would not match."""
    snapshot = warehouse.snapshot()
    progress = snapshot.notes.get(PROGRESS_NOTE, {"export": export_path, "runs": {}})
    if progress["export"] != export_path:
        raise ValueError(
            f"{warehouse.root} holds a load of {progress['export']}, not of {export_path}"
        )
    if progress["runs"].keys() != {
        table.name for table in MODEL_TABLES if table.name in snapshot.tables
    }:
        raise ValueError(
            f"the model in {warehouse.root} is not the one this load left; drop it first"
        )
    return progress["runs"]


def offset_file_ids(txn: Draft, records: DataFrame) -> DataFrame:
    """Offset `file_id` past the ids of earlier loads, so each reject traces back to exactly one file."""
    if LOADED_FILES_TABLE not in txn.tables:
        return records
    max_file_id = txn.read(LOADED_FILES_TABLE).agg(F.max("file_id")).scalar()
    offset = records.agg(max_file_id - F.min("file_id") + 1).first()[0] or 0
    return records.withColumn("file_id", col("file_id") + max(offset, 0))


def record_load(
    txn: Draft, export: Export, fingerprints: DataFrame | None = None
) -> None:
    """Record a load's rejects, and its file fingerprints so that a later merge can skip those files.

    Pass `fingerprints` to reuse the export's `file_fingerprints` if they are already computed.
    """
    txn.append(REJECTS_TABLE, export.rejects)
    txn.append(
        LOADED_FILES_TABLE,
        file_fingerprints(export.records) if fingerprints is None else fingerprints,
    )


def quarantine(txn: Draft, export: Export) -> None:
    """Append an export's valid items and rejects to separate tables, without modifying the model."""
    purchases = export.purchases
    rejects = export.rejects
    run_concurrently(
        txn.spark,
        lambda: txn.append(ITEMS_TABLE, purchases),
        lambda: txn.append(REJECTS_TABLE, rejects),
    )


def write_in_dependency_order(
    spark: SparkSession,
    write_table: Callable[[Table], None],
    *final_steps: Callable[[], object],
) -> None:
    """Call `write_table` for each model table after its parents, running `final_steps` alongside the fact table.

    The customer branch needs only the records and the product branch only the items, so they run concurrently.
    """

    def write_sequentially(*tables: Table) -> None:
        for table in tables:
            write_table(table)

    run_concurrently(
        spark,
        lambda: write_sequentially(REGION, COUNTRY, CUSTOMER),
        lambda: write_sequentially(CATEGORY, PRODUCT),
    )
    run_concurrently(spark, lambda: write_table(ORDER_DETAIL), *final_steps)


def _append_all(txn: Draft, export: Export, max_ids: dict[Table, int]) -> None:
    appended_rows: dict[Table, DataFrame] = {}

    def append_table(table: Table) -> None:
        new_rows = BUILDERS[table](
            export, SalesModel(appended_rows.__getitem__), max_ids[table]
        )
        appended_rows[table] = txn.append(table.name, new_rows)

    write_in_dependency_order(txn.spark, append_table, lambda: record_load(txn, export))
    enforce_constraints(appended_rows)
