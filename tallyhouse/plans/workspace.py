"""Input and output helpers shared by the jobs."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import SalesModel
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.schema import EXPORT_LINES, Table
from tallyhouse.sources.export_files import records_from_lines, write_export_files
from tallyhouse.sources.scratch import scratch_path, get_shared_folder
from tallyhouse.sources.warehouse import Warehouse


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from the input folder."""
    return SalesModel.open(spark, folder).table(table)


def open_output(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at `output`, defaulting to a new one in the cluster's shared folder."""
    return Warehouse(
        spark, output or f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
    )


def create_working_copy(
    spark: SparkSession, folder: str, output: str | None, *tables: Table
) -> Warehouse:
    """Open the output warehouse and seed it with any of the given input tables it is missing.

    If `output` is None and the input is plain Parquet, the files are referenced in place. Otherwise the data is copied.
    """
    source_model = SalesModel.open(spark, folder)
    warehouse = open_output(spark, output)
    can_reference_source = (
        output is None and not Warehouse(spark, folder).snapshot().version
    )
    with warehouse.commit() as txn:
        missing_tables = [table for table in tables if table.name not in txn.tables]
        if can_reference_source:
            for table in missing_tables:
                txn.borrow(table.name, table.schema, f"{folder}/{table.name}.parquet")
        else:
            run_concurrently(
                spark,
                *(
                    partial(txn.append, table.name, source_model.table(table))
                    for table in missing_tables
                ),
            )
    return warehouse


def read_archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse records from the archived export lines in the input folder."""
    return records_from_lines(read_table(spark, folder, EXPORT_LINES))


def restore_export_files(spark: SparkSession, folder: str) -> str:
    """Restore the archived export as text files in a scratch folder and return the folder's path."""
    path = scratch_path(spark, "export")
    write_export_files(read_table(spark, folder, EXPORT_LINES), path)
    return path
