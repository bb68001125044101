"""Test warehouse commits, upserts and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, isnull, lit

from tallyhouse import Warehouse
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.schema import PRODUCT
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallyhouse.sources.warehouse import REMOVED, VERSION, CommitConflict, MissingTable
from tests.support import create_df, settings, collect_sorted_rows, work_done


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key bigint, value string", rows).coalesce(1)


def uri_to_local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def test_create_makes_empty_table_with_given_schema(warehouse):
    with warehouse.commit() as txn:
        txn.create(PRODUCT.name, PRODUCT.schema)
    assert warehouse.read(PRODUCT.name).schema == PRODUCT.schema
    assert warehouse.read(PRODUCT.name).isEmpty()


def test_commits_provide_snapshot_isolation(warehouse, pairs):
    with warehouse.commit() as txn:
        txn.append("t", pairs((1, "a")))
    first_snapshot = warehouse.snapshot()
    with warehouse.commit() as txn:
        txn.replace("t", txn.read("t").withColumn("key", col("key") + 1))
        assert collect_sorted_rows(txn.read("t")) == [(2, "a")]
        assert collect_sorted_rows(warehouse.read("t")) == [(1, "a")]
    assert collect_sorted_rows(warehouse.read("t")) == [(2, "a")]
    assert collect_sorted_rows(first_snapshot.read("t")) == [(1, "a")]


def test_failed_commit_leaves_tables_unchanged(warehouse, pairs):
    with pytest.raises(ValueError, match="has the columns"), warehouse.commit() as txn:
        txn.append("t", pairs((1, "a")))
        txn.append("t", pairs((2, "b")).withColumn("key", lit("text")))
    with pytest.raises(MissingTable):
        warehouse.read("t")


@pytest.mark.parametrize("name", ["../elsewhere", "_manifests", ""])
def test_create_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="table name"), warehouse.commit() as txn:
        txn.create(name, PRODUCT.schema)


def test_concurrent_commits_conflict_only_on_same_table(warehouse, pairs):
    with warehouse.commit() as outer_txn, warehouse.commit() as inner_txn:
        outer_txn.append("one", pairs((1, "slow")))
        inner_txn.append("other", pairs((1, "quick")))
    assert sorted(warehouse.snapshot().tables) == ["one", "other"]

    with pytest.raises(
        CommitConflict, match="one"
    ), warehouse.commit() as outer_txn, warehouse.commit() as inner_txn:
        outer_txn.append("one", pairs((2, "slow")))
        inner_txn.append("one", pairs((2, "quick")))
    assert collect_sorted_rows(warehouse.read("one")) == [(1, "slow"), (2, "quick")]


def test_upsert_writes_only_changed_rows_without_scanning_table(
    spark, warehouse, pairs
):
    with warehouse.commit() as txn:
        base_files = txn.append(
            "t", pairs((1, "a"), (2, "b"), (3, "c"), (4, "d"))
        ).inputFiles()
    with work_done(spark) as metrics, warehouse.commit() as txn:
        txn.upsert(
            "t",
            pairs((2, "new"), (3, ""), (5, "e")).withColumn(REMOVED, col("key") == 3),
            ["key"],
        )
    assert (metrics["read"], metrics["written"]) == (0, 3)
    assert warehouse.unused_files().isEmpty()

    for _ in range(2):
        assert collect_sorted_rows(warehouse.read("t")) == [
            (1, "a"),
            (2, "new"),
            (4, "d"),
            (5, "e"),
        ]
        with warehouse.commit() as txn:
            txn.compact("t")
    assert f"file:{uri_to_local_path(base_files[0])}" in [
        row.path for row in warehouse.unused_files().collect()
    ]
    with work_done(spark) as metrics:
        warehouse.read("t").collect()
    assert (metrics["jobs"], metrics["shuffled"]) == (1, 0)


def test_upsert_keeps_highest_version_regardless_of_order_or_compaction(
    warehouse, pairs
):
    def upsert(version, *rows):
        metadata_cols = {VERSION: lit(version), REMOVED: isnull("value")}
        txn.upsert("t", pairs(*rows).withColumns(metadata_cols), ["key"])

    with warehouse.commit() as txn:
        txn.upsert("t", pairs((1, "unversioned"), (3, "unversioned")), ["key"])
        upsert(7, (1, "newer"), (2, None))
        txn.compact("t")
        upsert(6, (1, "older"), (2, "older"), (3, "older"))
        assert collect_sorted_rows(txn.read("t")) == [(1, "newer"), (3, "older")]
        txn.upsert(
            "t", txn.read_to_edit("t").withColumn("value", lit("edited")), ["key"]
        )
        with pytest.raises(ValueError, match="has the key"):
            txn.upsert("t", pairs((1, "a")), ["value"])
    assert collect_sorted_rows(warehouse.read("t")) == [(1, "edited"), (3, "edited")]


def test_compaction_merges_small_upserts_without_rewriting_large_table(
    spark, warehouse, pairs
):
    with warehouse.commit() as txn:
        txn.append(
            "t", spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
        )
        for key in range(3):
            txn.upsert("t", pairs((key, "new")), ["key"])
        with work_done(spark) as metrics:
            txn.compact("t", only_if_worthwhile=True)
    assert (
        metrics["written"] == 3
        and len(warehouse.snapshot().tables["t"]["pending"]) == 1
    )
    assert warehouse.read("t").filter("value = 'new'").count() == 3


@pytest.mark.parametrize(("first_changed", "rewritten"), [(19_990, False), (0, True)])
def test_read_after_settle_avoids_full_shuffle(
    spark, warehouse, first_changed, rewritten
):
    def make_df(start, end, value):
        return spark.range(start, end, numPartitions=2).select(
            col("id").alias("key"), lit(value).alias("value")
        )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), warehouse.commit() as txn:
        base_files = txn.append("t", make_df(0, 20_000, "old")).inputFiles()
        metadata_cols = {VERSION: lit(2), REMOVED: col("key") % 5 == 0}
        txn.upsert(
            "t",
            make_df(first_changed, 50_000, "new").withColumns(metadata_cols),
            ["key"],
        )
        txn.upsert(
            "t", make_df(49_990, 50_005, "late").withColumn(VERSION, lit(1)), ["key"]
        )
        assert txn.shuffles_on_read("t")
        txn.settle("t")
        txn.upsert(
            "t", make_df(30_000, 30_010, "late").withColumn(VERSION, lit(1)), ["key"]
        )
        with work_done(spark) as metrics:
            actual = collect_sorted_rows(txn.read("t"))
    expected = [(key, "old") for key in range(first_changed)]
    expected += [(key, "new") for key in range(first_changed, 50_000) if key % 5]
    assert actual == expected + [(key, "late") for key in range(50_000, 50_005)]
    assert metrics["shuffled"] < 100
    assert set(base_files).isdisjoint(warehouse.read("t").inputFiles()) == rewritten


def test_settle_deduplicates_pending_changes_at_write_time(spark, warehouse, pairs):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), warehouse.commit() as txn:
        txn.append(
            "t", pairs((None, "old"), (-1, "old"), (-1, "old"), (1, "old"), (1, "old"))
        )
        txn.upsert(
            "t", spark.range(20_000).selectExpr("id AS key", "'new' AS value"), ["key"]
        )
        txn.upsert("t", pairs((2, "newer")), ["key"])
        txn.settle("t")
        with work_done(spark) as metrics:
            actual = collect_sorted_rows(txn.read("t").filter("key IS NULL OR key < 3"))
    assert actual == [
        (-1, "old"),
        (-1, "old"),
        (0, "new"),
        (1, "new"),
        (2, "newer"),
        (None, "old"),
    ]
    assert metrics["shuffled"] == 0


def test_derived_table_is_dropped_when_source_changes_without_refresh(warehouse, pairs):
    with warehouse.commit() as txn:
        for name in ("source", "source", "summary"):
            txn.append(name, pairs((1, "a")))
        txn.mark_derived("summary", "source")
    with warehouse.commit() as txn:
        txn.compact("source")
    assert "summary" in warehouse.snapshot().tables
    with warehouse.commit() as txn:
        txn.append("source", pairs((2, "b")))
    assert "summary" not in warehouse.snapshot().tables


def test_commit_cost_is_independent_of_history_length(spark, warehouse, monkeypatch):
    exists_calls = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: exists_calls.append(path) or original_exists(fs, path),
    )
    call_counts = []
    for commit_number in range(60):
        exists_calls.clear()
        with warehouse.commit() as txn:
            txn.notes["number"] = commit_number
        call_counts.append(len(exists_calls))
    assert call_counts[-1] == call_counts[2]
    assert Warehouse(spark, warehouse.root).snapshot().notes == {"number": 59}


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_upsert_into_external_table_does_not_modify_source(
    spark, warehouse, pairs, tmp_path, partition_by
):
    source_path = str(tmp_path / "source")
    pairs((1, "a"), (2, "b")).write.partitionBy(*partition_by).parquet(source_path)
    with warehouse.commit() as txn:
        txn.borrow("t", pairs().schema, source_path)
        txn.upsert("t", pairs((2, "new")), ["key"])
    assert collect_sorted_rows(warehouse.read("t")) == [(1, "a"), (2, "new")]
    assert collect_sorted_rows(spark.read.parquet(source_path)) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(("partition_by", "files"), [([], 1), (["value"], 2)])
def test_compaction_preserves_rows_and_reduces_file_count(
    warehouse, pairs, partition_by, files
):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "b")]
    with warehouse.commit() as txn:
        for row in rows:
            txn.append("t", pairs(row), partition_by)
        txn.compact("t")
    assert collect_sorted_rows(warehouse.read("t")) == rows
    assert len(warehouse.read("t").inputFiles()) == files


def test_warehouse_is_readable_after_moving_root(spark, warehouse, pairs, tmp_path):
    with warehouse.commit() as txn:
        txn.append("t", pairs((1, "a")))
        txn.append("t", pairs((2, "b")))
        txn.upsert("t", pairs((2, "new")), ["key"])
    new_root = uri_to_local_path(warehouse.root).rename(tmp_path / "moved")
    assert collect_sorted_rows(Warehouse(spark, str(new_root)).read("t")) == [
        (1, "a"),
        (2, "new"),
    ]


def test_scratch_scope_cleans_up_only_its_own_files_in_shared_folder(spark, pairs):
    unscoped_df = materialize(pairs((1, "a")))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: uri_to_local_path(materialize(unscoped_df).inputFiles()[0])
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            uri_to_local_path(get_shared_folder(spark))
        )
    assert not scoped_file.exists()
    assert collect_sorted_rows(unscoped_df) == [(1, "a")]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://cluster"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
