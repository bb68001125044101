"""Read and write the denormalized sales export: one header line, then one tab-separated line per customer.

Every record carries its `file_id` and `line_no`, because loads resolve conflicts by file order. A file under
a `file_id=N` directory gets that id; other files are numbered in path order. A `line_offset=N` directory
holds a continuation of a long file, with line numbers offset by N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    repeat,
    size,
    split,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.text import is_blank, strip_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import materialize

# The eleven fields of a record, in the order they appear on a line.
CUSTOMER_FIELDS = ("name", "address", "city", "country", "region")
LIST_FIELDS = (
    "products",
    "categories",
    "descriptions",
    "prices",
    "quantities",
    "dates",
)
RECORD_FIELDS = CUSTOMER_FIELDS + LIST_FIELDS
RECORD_COLUMNS = ("file_id", "line_no", "field_count", *RECORD_FIELDS)
HEADER = "\t".join(RECORD_FIELDS)

LINES_PER_PART = 200_000

_BLOCK_KEY = ("file_path", "file_block_start")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into `field_count` and the eleven fields. Quoting is unsupported; missing fields are empty."""
    fields = {
        name: coalesce(get("_fields", index), lit(""))
        for index, name in enumerate(RECORD_FIELDS)
    }
    fields["name"] = strip_start(fields["name"])
    return (
        lines.withColumn("_fields", split("line_text", "\t"))
        .withColumns({"field_count": size("_fields"), **fields})
        .drop("line_text", "_fields")
    )


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.filter((col("line_no") > 1) & ~is_blank("line_text"))


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse records from lines that already have a `file_id` and `line_no`."""
    return _split_fields(filter_record_lines(lines)).select(*RECORD_COLUMNS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read records with their `file_path` from an export file or directory tree. Files may be compressed."""
    return records_from_text(scan_text(spark.read, path))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_export`, but return each record as unparsed `line_text`."""
    return _with_line_positions(_with_read_order(scan_text(spark.read, path))).select(
        "file_id", "line_no", "line_text", "file_path"
    )


def file_fingerprints(records: DataFrame) -> DataFrame:
    """Return each file's `file_path` (if any), `record_count` and `fingerprint`, a commutative sum of line hashes."""
    path = (
        F.min("file_path")
        if "file_path" in records.columns
        else lit(None).cast("string")
    )
    line_hash = xxhash64("line_no", *RECORD_FIELDS).cast("decimal(28,0)")
    return records.groupBy("file_id").agg(
        path.alias("file_path"),
        count("*").alias("record_count"),
        F.sum(line_hash).alias("fingerprint"),
    )


def export_fingerprint(records: DataFrame) -> str:
    """Return a fingerprint of the export that changes if any record's content or position changes."""
    record_hash = xxhash64(*RECORD_COLUMNS).cast("decimal(28,0)")
    return "{} records, {}".format(*records.agg(count("*"), F.sum(record_hash)).first())


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw lines as a batch or stream, with each line's file path and block offset."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(path)
        .select(
            col("value").alias("line_text"),
            *(f"_metadata.{column}" for column in _BLOCK_KEY),
        )
    )


def records_from_text(raw_lines: DataFrame, after_file_id: int = 0) -> DataFrame:
    """Assign line numbers to the output of `scan_text` and parse it into records.

    A large file is read as parallel blocks, so no task knows its absolute line numbers. Each task numbers its
    own lines, the result is materialized as Parquet, and each block is then offset by the preceding line count.
    Files without an id in their path are numbered from `after_file_id` + 1.
    """
    return _with_line_positions(
        _split_fields(_with_read_order(raw_lines)), after_file_id
    ).select(*RECORD_COLUMNS, "file_path")


def _with_read_order(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.withColumns(
        {"_read_no": monotonically_increasing_id(), "_blank": is_blank("line_text")}
    )


def _with_line_positions(indexed_lines: DataFrame, after_file_id: int = 0) -> DataFrame:
    staged = materialize(indexed_lines)
    blocks = _with_file_ids(materialize(_compute_block_offsets(staged)), after_file_id)
    line_in_file = col("_read_no") + col("_shift")
    return (
        lookup_join(staged.filter(~col("_blank")), blocks, _BLOCK_KEY)
        .filter(line_in_file > 1)
        .withColumn("line_no", line_in_file + col("line_offset"))
    )


def _partition_value_from_path(name: str) -> Column:
    return regexp_extract("file_path", rf"/{name}=(-?[0-9]+)/", 1).try_cast("long")


def _compute_block_offsets(staged: DataFrame) -> DataFrame:
    """Return one row per block, with its path's partition values and the offset from `_read_no` to line number."""
    blocks = staged.groupBy(*_BLOCK_KEY).agg(
        F.min("_read_no").alias("_first"), count("*").alias("_lines")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    return blocks.select(
        *_BLOCK_KEY,
        _partition_value_from_path("file_id").alias("file_id"),
        zeroifnull(_partition_value_from_path("line_offset")).alias("line_offset"),
        (cumulative_lines - col("_lines") + 1 - col("_first")).alias("_shift"),
    )


def _with_file_ids(blocks: DataFrame, after_file_id: int) -> DataFrame:
    """Assign ids in path order to files without one in their path, starting after all explicit ids."""
    max_file_id, any_missing = blocks.agg(
        F.max("file_id"), bool_or(isnull("file_id"))
    ).first()
    if not any_missing:
        return blocks
    paths = blocks.filter(isnull("file_id")).select("file_path").distinct()
    numbered_paths = number_rows(
        paths, "_file_no", ["file_path"], max(max_file_id or 0, after_file_id)
    )
    return materialize(
        blocks.join(numbered_paths, "file_path", "left").withColumn(
            "file_id", nvl("file_id", "_file_no")
        )
    )


def write_export_files(
    lines: DataFrame,
    output_dir: str,
    lines_per_part: int = LINES_PER_PART,
    header: str = "",
) -> None:
    """Write numbered lines to `output_dir` in append mode, one text file per `file_id`.

    A file longer than `lines_per_part` is split into parts, so no single task writes all of a large file.
    Continuation parts and files without a first line start with `header`. Other missing lines are left
    blank to preserve each record's line number.
    """
    record_index = greatest(col("line_no") - 2, lit(0))
    partition_cols = ("file_id", "line_offset")
    prev_line_no = lag("line_no").over(
        Window.partitionBy(*partition_cols).orderBy("line_no")
    )
    gap_size = (col("line_no") - coalesce(prev_line_no, "line_offset") - 1).cast("int")
    header_prefix = when(prev_line_no.isNull() & (gap_size > 0), header).otherwise("")
    (
        lines.filter(col("line_no") >= 1)
        .withColumn("line_offset", record_index - record_index % lines_per_part)
        .withColumn(
            "line_text", concat(header_prefix, repeat(lit("\n"), gap_size), "line_text")
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(output_dir)
    )
