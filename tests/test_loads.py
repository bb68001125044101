"""Tests for the export load modes. All records, including the malformed ones, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse import Warehouse
from tallyhouse.loading import builders, load
from tallyhouse.loading.export import REJECTS_TABLE, BadExport, Export
from tallyhouse.loading.merge import merge_export
from tallyhouse.loading.stored_model import (
    LOADED_FILES_TABLE,
    create_model_tables,
    drop_model_tables,
)
from tallyhouse.quality.constraints import ConstraintViolation
from tallyhouse.schema import CATEGORY, MODEL_TABLES, REGION
from tallyhouse.sources.export_files import read_export
from tallyhouse.sources.scratch import get_shared_folder
from tallyhouse.sources.warehouse import MissingTable
from tests.small_export import (
    RECORDS,
    EXPECTED_TABLES,
    format_rows,
    create_records_df,
    read_formatted_tables,
    write_export,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    create_df,
    create_sales_model,
    settings,
    collect_sorted_rows,
)

LATER_RECORDS = [
    "Kai|6 Old Rd|Gao|Mali|Sahel|Tea;Figs;Figs|Drinks;Fruit;Fruit|Warm;Raw;Dried|9;2;1|1;2;3"
    "|20220101;20220102;20220103",
    "Zoe Park|7 New St|Nice|France|South|Figs;Jam|Fruit;Spreads|Ripe;Sweet|1.5;oops|4;5|20220104;20220105",
    "Kai |8 New Rd|Gao|Mali|West|Tea|Drinks|Warm|9|6|20220106",
]


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.commit() as transaction:
        for table in MODEL_TABLES:
            raw_df = create_df(
                spark, "line string", [(line,) for line in EXPECTED_TABLES[table.name]]
            )
            parsed_df = raw_df.selectExpr(
                f"from_csv(line, '{table.schema.toDDL()}', map('sep', '|')) AS row"
            )
            transaction.replace(table.name, parsed_df.select("row.*").coalesce(1))
    return warehouse


def test_multi_partition_load_replaces_model_and_tracks_loaded_file(
    spark, filled, tmp_path
):
    malformed_record = RECORDS[3].replace("Rice", "Rice;Oats")
    path = write_export(
        tmp_path / "sales.tsv", [*RECORDS[:3], malformed_record, RECORDS[4]]
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        load.load_export(filled, path)
    assert read_formatted_tables(filled) == EXPECTED_TABLES
    assert collect_sorted_rows(filled.read(REJECTS_TABLE)) == [
        (1, 5, 2, "Oats", "missing_element", None)
    ]
    assert merge_export(filled, read_export(spark, path)).isEmpty()


def test_strict_load_reports_first_invalid_value_and_writes_nothing(
    warehouse, tmp_path
):
    records = [
        RECORDS[0].replace("20200111", "20200230"),
        RECORDS[1].replace("4.25", "abc"),
    ]
    with pytest.raises(
        BadExport, match="bad_date in file 1, line 2, item 2: '20200230'"
    ):
        load.load_export(
            warehouse, write_export(tmp_path / "sales.tsv", records), strict=True
        )
    assert not Path(warehouse.root.removeprefix("file:")).exists()


def test_load_commits_nothing_on_constraint_violation(filled, tmp_path, monkeypatch):
    def build_duplicate_regions(*args):
        regions_df = builders.build_regions(*args)
        return regions_df.union(regions_df)

    monkeypatch.setitem(builders.BUILDERS, REGION, build_duplicate_regions)
    with pytest.raises(ConstraintViolation, match="region_id 1 is repeated"):
        load.load_export(filled, write_export(tmp_path / "sales.tsv", LATER_RECORDS))
    assert read_formatted_tables(filled) == EXPECTED_TABLES


def test_interrupted_load_resumes_without_rewriting_committed_tables(
    spark, warehouse, tmp_path
):
    def interrupt_at_categories(table):
        if table is CATEGORY:
            raise InterruptedError

    path = write_export(tmp_path / "sales.tsv", RECORDS)
    with pytest.raises(InterruptedError):
        load.resume_load(warehouse, path, before_commit=interrupt_at_categories)
    committed_tables = warehouse.snapshot().tables
    assert list(committed_tables) == ["dim_region", "dim_country", "dim_customer"]
    assert all("dim_category" in row.path for row in warehouse.unused_files().collect())
    assert not warehouse.unused_files().isEmpty()
    with pytest.raises(MissingTable):
        warehouse.read(CATEGORY.name)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    with pytest.raises(ValueError, match="holds a load of"):
        load.resume_load(reopened_warehouse, "another.tsv")
    assert load.resume_load(reopened_warehouse, path) == list(MODEL_TABLES[3:])
    assert load.resume_load(reopened_warehouse, path) == []
    assert committed_tables.items() <= reopened_warehouse.snapshot().tables.items()
    assert read_formatted_tables(reopened_warehouse) == EXPECTED_TABLES


def test_resume_load_rejects_changed_export(warehouse, tmp_path):
    def interrupt_at_countries(table):
        if table is not REGION:
            raise InterruptedError

    write_export(tmp_path / "export" / "jan.tsv", RECORDS)
    with pytest.raises(InterruptedError):
        load.resume_load(
            warehouse, str(tmp_path / "export"), before_commit=interrupt_at_countries
        )
    write_export(tmp_path / "export" / "feb.tsv", LATER_RECORDS)
    with pytest.raises(BadExport, match="has changed"):
        load.resume_load(warehouse, str(tmp_path / "export"))
    assert list(warehouse.snapshot().tables) == [REGION.name]


def test_rejects_trace_to_source_file_and_load_cleans_up_scratch_data(
    spark, warehouse, tmp_path
):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.rglob("*"))
    load.load_export(
        warehouse,
        write_export(tmp_path / "jan.tsv", [RECORDS[1].replace("4.25", "abc")]),
    )
    assert set(scratch_dir.rglob("*")) <= paths_before

    merge_export(
        warehouse,
        read_export(spark, write_export(tmp_path / "feb.tsv", LATER_RECORDS[1:])),
    )
    rejects = (
        warehouse.read(REJECTS_TABLE)
        .join(warehouse.read(LOADED_FILES_TABLE), "file_id")
        .collect()
    )
    assert {(row.bad_value, Path(row.file_path).name) for row in rejects} == {
        ("abc", "jan.tsv"),
        ("oops", "feb.tsv"),
    }


def test_resume_load_rejects_warehouse_with_another_model(filled, tmp_path):
    with pytest.raises(ValueError, match="drop it first"):
        load.resume_load(filled, write_export(tmp_path / "sales.tsv", LATER_RECORDS))
    assert read_formatted_tables(filled) == EXPECTED_TABLES


def get_added_rows(warehouse: Warehouse) -> dict[str, list[str]]:
    tables = read_formatted_tables(warehouse)
    assert {
        name: rows[: len(EXPECTED_TABLES[name])] for name, rows in tables.items()
    } == EXPECTED_TABLES
    return {name: rows[len(EXPECTED_TABLES[name]) :] for name, rows in tables.items()}


def test_appended_rows_reference_only_keys_from_same_batch(spark, filled):
    load.append_export(filled, create_records_df(spark, LATER_RECORDS))
    assert get_added_rows(filled) == {
        "dim_region": ["3|Sahel", "4|South", "5|West"],
        "dim_country": ["5|France|4", "6|Mali|3"],
        "dim_customer": [
            "6|Kai||6 Old Rd|Gao|6",
            "7|Kai||8 New Rd|Gao|6",
            "8|Zoe|Park|7 New St|Nice|5",
        ],
        "dim_category": ["4|Drinks|Warm", "5|Fruit|Ripe"],
        "dim_product": [
            "4|Figs|1.00|5",
            "5|Figs|1.50|5",
            "6|Figs|2.00|5",
            "7|Tea|9.00|4",
        ],
        "order_detail": [
            "12|7|7|2022-01-01|1",
            "13|7|6|2022-01-02|2",
            "14|7|6|2022-01-03|3",
            "15|7|7|2022-01-06|6",
            "16|8|6|2022-01-04|4",
        ],
    }


def test_merge_inserts_new_names_and_skips_already_loaded_files(spark, filled):
    assert merge_export(filled, create_records_df(spark, LATER_RECORDS)).count() == 5
    assert (
        merge_export(filled, create_records_df(spark, [], LATER_RECORDS)).count() == 0
    )
    assert filled.read(REJECTS_TABLE).count() == 1
    assert get_added_rows(filled) == {
        "dim_region": ["3|Sahel"],
        "dim_country": ["5|Mali|3"],
        "dim_customer": ["6|Kai||8 New Rd|Gao|5"],
        "dim_category": ["4|Fruit|Ripe"],
        "dim_product": ["4|Figs|1.50|4"],
        "order_detail": [
            "12|5|4|2022-01-04|4",
            "13|6|3|2022-01-01|1",
            "14|6|4|2022-01-02|2",
            "15|6|4|2022-01-03|3",
            "16|6|3|2022-01-06|6",
        ],
    }


def test_drops_rows_with_unknown_region_or_country(spark):
    export = Export(
        create_records_df(spark, [*RECORDS[:4], RECORDS[4].replace("South", "West")])
    )
    model = create_sales_model(
        spark, dim_region=[(2, "West")], dim_country=[(9, "France", 2)]
    )
    assert (
        format_rows(collect_sorted_rows(builders.build_countries(export, model)))
        == EXPECTED_TABLES["dim_country"][:3]
    )
    assert format_rows(
        collect_sorted_rows(builders.build_customers(export, model))
    ) == ["1|Zoe|Park|1 Elm St|Lyon|9"]


@pytest.mark.parametrize(
    ("build", "stored", "message"),
    [
        (builders.build_products, {}, "unknown category 'Grains'"),
        (
            builders.build_order_lines,
            {"dim_product": [(1, "Rice", 1, 1)]},
            "unknown customer 'Omar Diaz'",
        ),
        (
            builders.build_order_lines,
            {"dim_customer": [(1, "Omar", "Diaz", "", "", 1)]},
            "unknown product 'Rice'",
        ),
    ],
)
def test_required_lookup_raises_with_unmatched_name(spark, build, stored, message):
    with pytest.raises(SparkRuntimeException, match=message):
        build(
            Export(create_records_df(spark, RECORDS[3:4])),
            create_sales_model(spark, **stored),
        ).collect()


def test_creates_only_missing_tables_and_drops_all_model_tables(filled):
    with filled.commit() as transaction:
        transaction.drop(REGION.name)
        assert create_model_tables(transaction) == [REGION]
    assert read_formatted_tables(filled) == EXPECTED_TABLES | {REGION.name: []}
    with filled.commit() as transaction:
        drop_model_tables(transaction)
    assert filled.snapshot().tables == {}
