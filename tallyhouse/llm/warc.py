"""Indexed WARC archives that support random access without a full scan.

    <folder>/records/<name>.warc.gz    standard WARC files
    <folder>/index/                    Parquet: the file, offset, length, URL and digest of every record

Select records with any DataFrame operation on the index, and only their byte ranges are read. Writing the index
also commits the archive: each task attempt writes uniquely named files, and files from failed attempts are
never indexed. Tasks open files with `pyarrow.fs`, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    isnotnull,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_format import Record, decode, encode
from tallyhouse.llm.words import iter_chunks
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import repartition_for_fan_out
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize

FILE_BYTES = 2**28
# Reads are grouped into file splits of STRETCH_BYTES. Records at most GAP_BYTES apart are fetched in one read.
STRETCH_BYTES = 4 * 2**20
GAP_BYTES = 2**16

_HEADERS = "record_id string, record_type string, page_id long, url string, payload_digest string, refers_to string"
_INDEX = f"{_HEADERS}, file string, offset long, length long"
_RECORDS = f"{_HEADERS}, payload binary"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in Base32 (RFC 4648), the encoding used for WARC digests."""
    hex_digest = array(sha1(payload))

    def to_base32hex(digits: Column) -> Column:
        return concat(
            *(
                lpad(conv(digits.substr(start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    base32hex_digest = transform(hex_digest, to_base32hex)[0]
    return translate(
        base32hex_digest,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


class Archive:
    """An indexed WARC archive stored in a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = FileSystem(spark, folder).qualified(folder)

    def index(self) -> DataFrame:
        """Return the index, with one row per record containing its headers, `file`, `offset` and `length`."""
        return self.spark.read.schema(_INDEX).parquet(f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        revisit_from: int = 0,
        captured_at: datetime | None = None,
        level: int = 3,
    ) -> None:
        """Write one record per row (`page_id`, `url`, `html`). The archive must not already exist.

        Payloads of at least `revisit_from` bytes are deduplicated: the page with the highest id becomes the response
        record and the rest become revisit records. Null ids sort lowest, and all rows tied for the highest id become
        responses. Null html is written as an empty payload, and the header for a null id or URL is omitted. Other
        columns are ignored.
        """
        if FileSystem(self.spark, self.folder).exists(f"{self.folder}/index"):
            raise FileExistsError(f"{self.folder} already holds an archive")
        records_folder = f"{self.folder}/records"
        schema = _ddl_to_arrow_schema(_INDEX)
        warc_date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )

        def write_file(rows: Iterable[dict]) -> pa.RecordBatch:
            fs, folder = _resolve_filesystem(records_folder)
            fs.create_dir(folder)
            name = f"{uuid.uuid4().hex}.warc.gz"
            entries = []
            offset = 0
            with fs.open_output_stream(
                f"{folder}/{name}", compression=None, buffer_size=2**20
            ) as file:
                for row in rows:
                    payload_bytes = row.pop("payload_bytes")
                    length = file.write(
                        encode(record := Record(**row), payload_bytes, warc_date, level)
                    )
                    entries.append((*record[:-1], name, offset, length))
                    if (offset := offset + length) >= FILE_BYTES:
                        break
            return _to_record_batch(entries, schema)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for chunk in iter_chunks(batch["payload"])
                for row in batch[chunk].to_pylist()
            )
            for first_row in rows:
                yield write_file(chain([first_row], rows))

        _to_records(pages, revisit_from).mapInArrow(
            write_partition, _INDEX
        ).write.parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the record headers and `payload` for each index entry. Revisit records have no payload."""
        records_folder = f"{self.folder}/records"
        schema = _ddl_to_arrow_schema(_RECORDS)

        def read_split(split: pa.Table) -> pa.Table:
            fs, folder = _resolve_filesystem(records_folder)
            name, records = split["file"][0].as_py(), []
            with fs.open_input_file(f"{folder}/{name}") as file:
                for group in coalesce_ranges(
                    zip(split["offset"].to_pylist(), split["length"].to_pylist())
                ):
                    start = group[0][0]
                    content = file.read_at(sum(group[-1]) - start, start)
                    for offset, length in group:
                        try:
                            records.append(
                                decode(
                                    content[offset - start : offset - start + length]
                                )
                            )
                        except (ValueError, KeyError, zlib.error) as error:
                            raise ValueError(
                                f"damaged record at byte {offset} of {name}"
                            ) from error
            return pa.table(_to_record_batch(records, schema))

        ranges = entries.select(
            "file",
            floor(col("offset") / STRETCH_BYTES).alias("stretch"),
            "offset",
            "length",
        )
        return (
            repartition_for_fan_out(ranges, "file", "stretch")
            .groupBy("file", "stretch")
            .applyInArrow(read_split, _RECORDS)
        )

    def read_pages(self, entries: DataFrame) -> DataFrame:
        """Read `page_id`, `url` and `html` for each index entry. Each response is read once for all its revisits."""
        pages = entries.select(
            "page_id", "url", coalesce("refers_to", "record_id").alias("record_id")
        )
        responses = lookup_join(
            self.index(), pages.select("record_id").distinct(), "record_id", "left_semi"
        )
        payloads = self.read(responses.dropDuplicates(["record_id"])).select(
            "record_id", "payload"
        )
        # Force a sort-merge join: the planner estimates the payloads' size from the index and might broadcast them.
        joined_df = pages.join(payloads.hint("merge"), "record_id")
        return joined_df.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], gap_bytes: int = GAP_BYTES
) -> list[list[tuple[int, int]]]:
    """Sort (offset, length) ranges and group those at most `gap_bytes` apart, so each group needs only one read."""
    groups: list[list[tuple[int, int]]] = []
    for offset, length in sorted(ranges):
        if not groups or offset - sum(groups[-1][-1]) > gap_bytes:
            groups.append([])
        groups[-1].append((offset, length))
    return groups


def _to_records(pages: DataFrame, revisit_from: int) -> DataFrame:
    """Return the `Record` fields and `payload_bytes` for each page."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed_df = pages.select(
        col("page_id").cast("long"), make_valid_utf8("url").alias("url"), payload
    ).withColumns(
        {"sha1": unhex(sha1("payload")), "payload_bytes": octet_length("payload")}
    )
    duplicate_hashes = materialize(
        hashed_df.where(col("payload_bytes") >= revisit_from)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = isnotnull("response_id") & ~col("page_id").eqNullSafe(
        col("response_id")
    )
    return lookup_join(hashed_df, duplicate_hashes, "sha1", "left").select(
        _record_id("page_id").alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        payload_digest("payload").alias("payload_digest"),
        when(is_revisit, _record_id("response_id")).alias("refers_to"),
        when(~is_revisit, col("payload")).alias("payload"),
        "payload_bytes",
    )


def _record_id(page_id: str) -> Column:
    """Derive a name-based UUID from the page id and payload hash, so revisits reference responses without a lookup."""
    digest = md5(concat_ws(" ", col(page_id).cast("string"), F.hex("sha1")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path, which is not percent-encoded, to a PyArrow filesystem and path."""
    scheme, _, location = folder.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )
