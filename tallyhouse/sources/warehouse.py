"""A warehouse of Parquet tables with atomic commits.

A plain Parquet overwrite deletes before it writes, so a failed job leaves a partial table. Here Spark always
writes to a new directory, and a small manifest, published by a single rename, lists the directories that make
up each table:

    <root>/<table>/write=<id>/...            plain Parquet, immutable once written
    <root>/_manifests/000000000042.json      the tables as of commit 42

Readers use the latest manifest, so they never see uncommitted data. Replacing or dropping a table only
removes its directories from the manifest; the library never deletes them.

Upserts are merge-on-read: they read nothing and write only the changed rows, to a directory listed as `pending`.
Readers merge the latest change per key over the base data in `paths`. Compaction persists that merge: it removes
the changed keys from the base data and stores their latest changes as `settled`. A change whose key appears
nowhere else can move to `settled` without rewriting the base data. Pending directories also listed as `winners`
hold only the latest changes, so readers can skip deduplication.
"""

from __future__ import annotations

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    regexp_extract,
    substring,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import MAX_TASK_BYTES, fits_broadcast
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.filesystem import FileSystem, list_parquet_files
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Optional metadata columns on upserted rows: a version that orders changes to a key, and a tombstone flag.
VERSION, REMOVED = "_version", "_removed"
# A commit compacts any changed table with more directories than this, to keep manifests small and reads fast.
MAX_FOLDERS = 32

_CHANGE_NO = "_change_no"
_SMALL_FOLDER_BYTES = 16 * 2**20
_publish_lock = threading.Lock()


class MissingTable(LookupError):
    """The warehouse has no committed table with the given name."""


class CommitConflict(RuntimeError):
    """A concurrent writer changed the same table first; nothing was committed."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    nulls = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).limit(0)


class Warehouse:
    """The tables under `root`, which may be on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._version_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit, isolated from later commits."""
        return Snapshot(self, self._latest_manifest())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Open a multi-table transaction and commit it atomically, unless the block raises."""
        base = self._latest_manifest()
        txn = Draft(self, base)
        yield txn
        for name in _changed_keys(base["tables"], txn.tables) & txn.tables.keys():
            if len(_entry_folders(txn.tables[name])) > MAX_FOLDERS:
                txn.compact(name, only_if_worthwhile=True)
        self._publish(base, {"tables": txn.tables, "notes": txn.notes})

    def unused_files(self) -> DataFrame:
        """List unreferenced data files with their size and modification time, for a retention job to delete.

        Recent files may belong to an open transaction, or to a snapshot that is still being read.
        """
        referenced = [
            folder
            for entry in self.snapshot().tables.values()
            for folder in _entry_folders(entry)
        ]
        folder = regexp_extract(
            substring("path", len(self.root) + 2, 2**16), "^[^/]+/write=[^/]+", 0
        )
        return list_parquet_files(self.spark, [self.root]).filter(
            ~folder.isin("", *referenced)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _latest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._version_seen, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._version_seen = version
        if not version:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._files.read_text(self._manifest_path(version)))

    def _publish(
        self, base: dict[str, Any], proposed: dict[str, dict[str, Any]]
    ) -> None:
        if all(entries == base[section] for section, entries in proposed.items()):
            return
        with _publish_lock:
            latest = self._latest_manifest()
            manifest = {
                section: _rebase(base[section], entries, latest[section])
                for section, entries in proposed.items()
            }
            manifest["tables"] = _drop_stale_tables(manifest["tables"])
            version = manifest["version"] = latest["version"] + 1
            temp_path = f"{self.root}/_manifests/{uuid.uuid4().hex}.pending"
            self._files.write_text(temp_path, json.dumps(manifest, indent=1))
            if not self._files.rename_if_free(temp_path, self._manifest_path(version)):
                raise CommitConflict(
                    f"another writer published commit {version} of {self.root}"
                )
        changed = sorted(_changed_keys(base["tables"], proposed["tables"]))
        log.info(
            "commit %d of %s changed %s",
            version,
            self.root,
            ", ".join(changed) or "no table",
        )


def _changed_keys(before: dict[str, Any], after: dict[str, Any]) -> set[str]:
    return {name for name in before | after if before.get(name) != after.get(name)}


def _rebase(
    base: dict[str, Any], proposed: dict[str, Any], latest: dict[str, Any]
) -> dict[str, Any]:
    """Apply the diff between `base` and `proposed` to `latest`, allowing concurrent writes to other tables."""
    changed = _changed_keys(base, proposed)
    if conflicts := sorted(changed & _changed_keys(base, latest)):
        raise CommitConflict(f"another writer changed {', '.join(conflicts)} first")
    unchanged = {name: entry for name, entry in latest.items() if name not in changed}
    return unchanged | {
        name: entry for name, entry in proposed.items() if name in changed
    }


def _drop_stale_tables(tables: dict[str, dict[str, Any]]) -> dict[str, dict[str, Any]]:
    """Return `tables` without the derived tables whose sources have changed."""
    states = {name: entry.get("state") for name, entry in tables.items()}
    stale = [
        name
        for name, entry in tables.items()
        if not entry.get("sources", {}).items() <= states.items()
    ]
    if stale:
        log.warning("dropped %s, whose source has changed", ", ".join(stale))
    return {name: entry for name, entry in tables.items() if name not in stale}


def _entry_folders(
    entry: dict[str, Any], sections: Sequence[str] = ("paths", "settled", "pending")
) -> list[str]:
    return [folder for section in sections for folder in entry.get(section, ())]


def _split_by_keys(df: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Split `df` into rows that match `keys` and rows that do not. `keys` must be small enough to broadcast."""
    broadcast_keys = broadcast(
        keys.toDF(*(f"_key_{column}" for column in keys.columns))
    )
    join_condition = [
        col(column).eqNullSafe(col(f"_key_{column}")) for column in keys.columns
    ]
    return [
        df.join(broadcast_keys, join_condition, how)
        for how in ("left_semi", "left_anti")
    ]


def _deduplicate_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key."""
    return latest_per_key(
        changes,
        key,
        [column for column in (VERSION, _CHANGE_NO) if column in changes.columns],
    )


class Snapshot:
    """The tables as of one commit, plus the small JSON metadata (`notes`) that jobs commit with them."""

    def __init__(self, warehouse: Warehouse, manifest: dict[str, Any]):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.version: int = manifest["version"]
        self.tables: dict[str, dict[str, Any]] = dict(manifest["tables"])
        self.notes: dict[str, Any] = dict(manifest["notes"])

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table with its declared columns, even if it is empty.

        `predicate` is pushed down to the scans, before upserts are merged. An upsert must therefore never change
        a matching row so that it no longer matches.
        """
        return self.read_to_edit(name, predicate).select(*self._schema(name).names)

    def read_to_edit(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Like `read`, but include any `VERSION` column, which an updated row needs to replace the existing one."""
        return self.read_with_removed(name, predicate).filter(~col(REMOVED))

    def read_with_removed(
        self, name: str, predicate: Column | None = None
    ) -> DataFrame:
        """Like `read_to_edit`, but include tombstones (rows that upserts marked as `REMOVED`)."""
        entry = self._entry(name)

        def apply_filter(df: DataFrame) -> DataFrame:
            return df if predicate is None else df.filter(predicate)

        df = self._unchanged(name).withColumn(REMOVED, lit(False))
        if "key" in entry:
            df = self._latest_changes(name, apply_filter).unionByName(
                df, allowMissingColumns=True
            )
        return apply_filter(df)

    def read_from_highest_change(self, name: str, key: str) -> DataFrame:
        """Like `read_with_removed`, but the scans skip rows whose numeric `key` is below the maximum upserted key."""
        if self._entry(name).get("key") != [key]:
            return self.read_with_removed(name)
        max_key = self._changes(name, "settled", "pending").agg(F.max(key)).first()[0]
        return self.read_with_removed(
            name, None if max_key is None else col(key) >= max_key
        )

    def states(self, *names: str) -> dict[str, str | None]:
        """Return a state token for each table that changes whenever its data changes."""
        return {name: self._entry(name).get("state") for name in names}

    def shuffles_on_read(self, name: str) -> bool:
        """Return whether there are too many pending keys to broadcast, so every read shuffles the whole table."""
        return bool(self._entry(name).get("pending")) and not fits_broadcast(
            self._pending_keys(name)
        )

    def read_partitions(self, name: str, values: Iterable[object]) -> DataFrame:
        """Read rows whose first partition column is in `values`, without listing other partitions.

        Only supports append-only tables, and values that need no escaping in a path.
        """
        entry = self._entry(name)
        fs = FileSystem(self.spark, self.root)
        partitions = [f"{entry['partition_by'][0]}={value}" for value in values]
        folders = (
            f"{path}/{partition}" for path in entry["paths"] for partition in partitions
        )
        return self._scan(
            name, [folder for folder in folders if fs.exists(f"{self.root}/{folder}")]
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self.tables:
            raise MissingTable(f"no table {name} in {self.root}")
        return self.tables[name]

    def _schema(self, name: str, schema_key: str = "schema") -> StructType:
        return StructType.fromJson(self._entry(name)[schema_key])

    def _stored(self, name: str) -> DataFrame:
        """Return the base rows (those not written by an upsert), including any superseded by a pending upsert."""
        entry = self._entry(name)
        df = self._scan(name, entry["paths"])
        if entry.get("borrowed"):
            df = df.unionByName(
                self.spark.read.schema(df.schema).parquet(entry["borrowed"])
            )
        return df

    def _unchanged(self, name: str) -> DataFrame:
        """Return the base rows whose key has not been upserted."""
        entry, df = self._entry(name), self._stored(name)
        return (
            lookup_join(df, self._pending_keys(name), entry["key"], "left_anti")
            if entry.get("pending")
            else df
        )

    def _changes(self, name: str, *sections: str) -> DataFrame:
        return self._scan(
            name, _entry_folders(self._entry(name), sections), "change_schema"
        )

    def _pending_keys(self, name: str) -> DataFrame:
        return self._changes(name, "pending").select(*self._entry(name)["key"])

    def _latest_changes(
        self, name: str, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest change per key. If the pending keys can be broadcast, only their changes are shuffled."""
        entry = self._entry(name)
        changes = apply_filter(self._changes(name, "settled", "pending"))
        if not entry.get("pending") or entry["pending"] == entry.get("winners"):
            return changes
        if not entry.get("settled") or self.shuffles_on_read(name):
            return _deduplicate_changes(changes, entry["key"])
        matched, unmatched = _split_by_keys(
            apply_filter(self._changes(name, "settled")), self._pending_keys(name)
        )
        candidates = matched.unionByName(apply_filter(self._changes(name, "pending")))
        return unmatched.unionByName(_deduplicate_changes(candidates, entry["key"]))

    def _scan(
        self, name: str, folders: Sequence[str], schema_key: str = "schema"
    ) -> DataFrame:
        schema = self._schema(name, schema_key)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if self._entry(name)["partition_by"]:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            *schema.names
        )


class Draft(Snapshot):
    """An open transaction. It reads its own writes, which are invisible to other readers until it commits."""

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table if it does not exist."""
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(f"not a valid table name: {name!r}")
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": list(partition_by),
            "paths": [],
        }
        self.tables.setdefault(name, entry)

    def drop(self, *names: str) -> None:
        """Drop the given tables from the manifest, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def borrow(self, name: str, schema: StructType, path: str) -> None:
        """Create or replace a table over external Parquet data without copying it. That data must not change."""
        self.drop(name)
        self.create(name, schema)
        self._update(
            name, borrowed=FileSystem(self.spark, path).qualified(path), state=path
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return them as written. Keys must not overlap any upsert."""
        self.create(name, df.schema, partition_by)
        folder = self._write(name, df)
        self._update(name, paths=[*self._entry(name)["paths"], folder], state=folder)
        return self._scan(name, [folder])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df` and return the written rows. `df` may be derived from the old table."""
        self.drop(name)
        return self.append(name, df, partition_by)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert or update rows by `key` and return them as written.

        Keys must be unique and non-null. A row marked `REMOVED` is a tombstone. If rows have a `VERSION`, the
        highest wins regardless of arrival order; otherwise, or on a tie, the later upsert wins.
        """
        self.create(name, df.drop(VERSION, REMOVED).schema)
        entry = self._entry(name)
        if entry.get("key", list(key)) != list(key):
            raise ValueError(f"{name} has the key {entry['key']}, not {list(key)}")
        change_no = entry.get("upserts", 0) + 1
        is_removed = col(REMOVED) if REMOVED in df.columns else lit(False)
        changes = df.withColumns({REMOVED: is_removed, _CHANGE_NO: lit(change_no)})
        old_schema = self._schema(name, "change_schema" if "key" in entry else "schema")
        new_fields = [
            field
            for field in changes.schema
            if field.name in {VERSION, REMOVED, _CHANGE_NO} - set(old_schema.names)
        ]
        schema = StructType([*old_schema, *new_fields]).toNullable()
        self._update(
            name, key=list(key), upserts=change_no, change_schema=schema.jsonValue()
        )
        folder = self._write(name, changes.sortWithinPartitions(*key), "change_schema")
        self._update(name, pending=[*entry.get("pending", ()), folder], state=folder)
        return self._scan(name, [folder], "change_schema")

    def mark_derived(self, name: str, *sources: str) -> None:
        """Mark a table as up to date with `sources`. A commit that changes a source drops it unless it is re-marked."""
        self._update(name, sources=self.states(*sources))

    def settle(self, name: str) -> None:
        """Optimize a table for repeated reads if its pending upserts are too large to broadcast.

        A single shuffle of the keys finds changes that share a key with a base row or another change. Only the latest
        change for each such key stays pending, and the table is compacted only if those still cannot be broadcast.
        """
        entry = self._entry(name)
        if not entry.get("pending") or fits_broadcast(self._changes(name, "pending")):
            return
        key = entry["key"]
        changes = self._changes(name, "settled", "pending")
        # Parquet prunes row groups for literals but not for subqueries. String bounds avoid time zone conversion.
        bounds = changes.agg(
            *(agg_func(key[0]).cast("string") for agg_func in (F.min, F.max))
        ).first()
        min_key, max_key = (
            lit(bound).cast(changes.schema[key[0]].dataType) for bound in bounds
        )
        rows_in_range = self._stored(name).filter(col(key[0]).between(min_key, max_key))
        keys = rows_in_range.select(*key).union(changes.select(*key)).repartition(*key)
        duplicate_keys = materialize(
            keys.groupBy(*key)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .drop("_rows")
        )
        if fits_broadcast(duplicate_keys):
            matched, unmatched = _split_by_keys(changes, duplicate_keys)
            pending, settled = (
                self._write(name, df, "change_schema")
                for df in (_deduplicate_changes(matched, key), unmatched)
            )
            self._update(name, settled=[settled], pending=[pending], winners=[pending])
        if self.shuffles_on_read(name):
            self.compact(name)

    def compact(self, name: str, only_if_worthwhile: bool = False) -> None:
        """Merge a table's pending upserts and consolidate the small directories left by many commits.

        With `only_if_worthwhile`, upserts are merged only once they are larger than the rest of the table. This
        keeps write amplification logarithmic, regardless of how often compaction runs.
        """
        entry = self._entry(name)
        fs = FileSystem(self.spark, self.root)
        sizes = {
            folder: fs.size(f"{self.root}/{folder}") for folder in _entry_folders(entry)
        }
        pending_bytes = sum(sizes[folder] for folder in entry.get("pending", ()))
        total_bytes = sum(sizes.values()) + (
            FileSystem(self.spark, path).size(path)
            if (path := entry.get("borrowed"))
            else 0
        )
        if pending_bytes and (
            not only_if_worthwhile or 2 * pending_bytes > total_bytes
        ):
            changes = (
                self.read_with_removed(name)
                .filter(isnotnull(_CHANGE_NO))
                .orderBy(*entry["key"])
            )
            settled_folder = self._write(name, changes, "change_schema")
            base_folder = self._write(
                name, self._unchanged(name).orderBy(*entry["key"])
            )
            self._update(
                name,
                borrowed=None,
                paths=[base_folder],
                settled=[settled_folder],
                pending=[],
            )
            return

        for section, schema_key in (("paths", "schema"), ("pending", "change_schema")):
            large_folders = []
            to_merge = sorted(entry.get(section, ()), key=sizes.get)
            while to_merge and sizes[to_merge[-1]] >= max(
                _SMALL_FOLDER_BYTES, sum(map(sizes.get, to_merge[:-1]))
            ):
                large_folders.append(to_merge.pop())
            if len(to_merge) > 1:
                num_partitions = math.ceil(
                    (sum(map(sizes.get, to_merge)) + 1) / MAX_TASK_BYTES
                )
                compacted = self._write(
                    name,
                    self._scan(name, to_merge, schema_key).coalesce(num_partitions),
                    schema_key,
                )
                self._update(name, **{section: [*large_folders, compacted]})

    def _write(self, name: str, df: DataFrame, schema_key: str = "schema") -> str:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in self._schema(name, schema_key)
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{name} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        partition_by = self._entry(name)["partition_by"]
        if partition_by:
            # Use one task per output partition, splitting oversized partitions across several tasks.
            df = df.hint("rebalance", *partition_by)
        folder = f"{name}/write=w{uuid.uuid4().hex}"
        df.select(*expected_types).write.partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        return folder

    def _update(self, name: str, **updates: Any) -> None:
        self.tables[name] = self._entry(name) | updates
