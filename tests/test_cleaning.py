"""Tests for export cleaning, using synthetic records with known data quality issues."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import Warehouse, cli
from tallyhouse.loading.export import Export
from tallyhouse.quality.cleaning import (
    CLEANED_TABLE,
    REMOVALS_TABLE,
    REPLACEMENTS_TABLE,
)
from tallyhouse.schema import EXPORT_LINES, PRODUCT
from tallyhouse.sources.export_files import (
    HEADER,
    read_export,
    read_export_lines,
    write_export_files,
)
from tests.small_export import write_export
from tests.support import create_df, collect_sorted_rows

ZOE_RECORD = " Zoe Park|1 Elm St|Lyon|France|West| Tea ;Jam;Tea|D;S;D|Hot;;Hot|2.5;?;2.5|1;2;x|20200101;20200111;20200121|more"
JANUARY_RECORDS = [
    ZOE_RECORD,
    "Ana Berg|3 Fir Ln|Nice|FRANCE |South|Rice;Tea|G;D|Dry;Hot|10.25|1;1;7|20200229;20200229",
    "",
    "Omar Diaz|4 Bay Av|Metz|france|East|Salt;Gold|G;G|Dry;Dry|free;|3;1|20210115;20210115",
]
FEBRUARY_RECORDS = [
    ZOE_RECORD,
    "Mei Lin|5 Hill Ct|Caen|France|South|Rice|G|Dry|10.25|1|20201231",
]
PRODUCTS = [
    (1, "Jam", Decimal("3.00"), 1),
    (2, "Jam", Decimal("4.20"), 1),
    (3, "Gold", Decimal(10**12), 1),
]


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cleaning")
    write_export(root / "dirty" / "01.tsv", JANUARY_RECORDS)
    write_export(root / "dirty" / "02.tsv", FEBRUARY_RECORDS)
    warehouse = Warehouse(spark, str(root / "warehouse"))
    with warehouse.commit() as transaction:
        transaction.append(PRODUCT.name, create_df(spark, PRODUCT.schema, PRODUCTS))
    assert (
        cli.main(
            ["clean", str(root / "dirty"), warehouse.root, "--to", str(root / "clean")]
        )
        == 0
    )
    return warehouse, str(root / "clean")


def read_part_files(folder: str | Path) -> list[list[str]]:
    return [
        path.read_text().splitlines() for path in sorted(Path(folder).rglob("part-*"))
    ]


def test_cleaned_records_keep_original_file_and_line_numbers(cleaned):
    zoe, ana, mei = (
        line.replace("|", "\t")
        for line in (
            "Zoe Park|1 Elm St|Lyon|France|South|Tea;Jam|D;S|Hot;|2.5;4.20|1;2|20200101;20200111",
            "Ana Berg|3 Fir Ln|Nice|France|South|Rice;Tea|G;D|Dry;Hot|10.25;2.50|1;1|20200229;20200229",
            FEBRUARY_RECORDS[1],
        )
    )
    warehouse, folder = cleaned
    assert read_part_files(folder) == [[HEADER, zoe, ana], [HEADER, "", mei]]
    assert collect_sorted_rows(warehouse.read(CLEANED_TABLE)) == [
        (1, 2, zoe, 2, 1),
        (1, 3, ana, 2, 1),
        (2, 3, mei, 1, 0),
    ]
    assert (
        Export(read_export(warehouse.spark, folder), strict=True).purchases.count() == 5
    )


def test_all_removals_are_recorded(cleaned):
    removals_df = (
        cleaned[0]
        .read(REMOVALS_TABLE)
        .select("file_id", "line_no", "item_no", "reason", "original")
    )
    assert collect_sorted_rows(removals_df) == [
        (1, 2, 3, "bad_quantity", None),
        (1, 5, 1, "bad_price", None),
        (1, 5, 2, "bad_price", None),
        (1, 5, None, "no_items", None),
        (2, 2, None, "repeated_record", (1, 2)),
    ]


def test_all_replacements_are_recorded(cleaned):
    assert collect_sorted_rows(cleaned[0].read(REPLACEMENTS_TABLE)) == [
        (1, 2, 2, "price", "?", "4.20"),
        (1, 2, None, "region", "West", "South"),
        (1, 3, 2, "price", None, "2.50"),
        (1, 3, None, "country", "FRANCE ", "France"),
    ]


def test_cleaning_is_idempotent(cleaned, warehouse):
    assert cli.main(["clean", cleaned[1], warehouse.root]) == 0
    expected_without_imputation = [
        (*row[:-1], 0) for row in collect_sorted_rows(cleaned[0].read(CLEANED_TABLE))
    ]
    assert (
        collect_sorted_rows(warehouse.read(CLEANED_TABLE))
        == expected_without_imputation
    )
    assert (
        warehouse.read(REMOVALS_TABLE).isEmpty()
        and warehouse.read(REPLACEMENTS_TABLE).isEmpty()
    )


def test_rejects_existing_output_folder(warehouse, tmp_path):
    input_path = write_export(tmp_path / "dirty" / "01.tsv", JANUARY_RECORDS)
    assert (
        cli.main(["clean", input_path, warehouse.root, "--to", str(tmp_path / "dirty")])
        == 1
    )
    assert not warehouse.snapshot().version


def test_writes_header_to_each_part_file(spark, tmp_path):
    lines = [(7, 2, " a"), (7, 3, "b\t"), (7, 5, "c")]
    write_export_files(
        create_df(spark, EXPORT_LINES.schema, lines),
        str(tmp_path),
        lines_per_part=2,
        header="head",
    )
    assert read_part_files(tmp_path) == [["head", " a", "b\t"], ["head", "", "c"]]
    assert (
        collect_sorted_rows(read_export_lines(spark, str(tmp_path)).drop("file_path"))
        == lines
    )
