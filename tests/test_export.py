"""Tests for reading export files and parsing their items. All records, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.functions.parsing import parse_date, parse_price, parse_quantity
from tallyhouse.functions.text import (
    WHITE_SPACE,
    normalize_text,
    extract_first_name,
    to_stored_full_name,
    extract_last_name,
    strip,
)
from tallyhouse.loading.export import bad_items, good_items, parse_items
from tallyhouse.schema import EXPORT_LINES
from tallyhouse.sources.export_files import (
    read_export,
    records_from_lines,
    write_export_files,
)
from tests.awkward import generate_edge_case_tables
from tests.small_export import create_records_df, write_export
from tests.support import create_df, collect_rows, settings, collect_sorted_rows

PARSER_CASES = {
    parse_price: {
        "3.5": Decimal("3.50"),
        "+007": Decimal(7),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal(1),
        "999999999999.995": Decimal(10**12),
        **dict.fromkeys(
            ["", "1.", ".5", "1e3", "4,50", "$3", "１", "1234567890123", "NaN", "1\n"]
        ),
    },
    parse_quantity: {
        "-999999999": -999_999_999,
        "+0": 0,
        **dict.fromkeys(["", "2.5", "1234567890", "٣", "1L"]),
    },
    parse_date: {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "15821010": date(1582, 10, 10),
        **dict.fromkeys(
            ["", "20230229", "202011", "00000101", "20201301", "2020-1-1", "202001011"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsing_is_strict_regardless_of_ansi_mode(spark, parse, ansi):
    text_df = create_df(spark, "text string", [(text,) for text in PARSER_CASES[parse]])
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(collect_rows(text_df.select("text", parse("text"))))
            == PARSER_CASES[parse]
        )


def test_strip_and_normalize_recognize_exactly_unicode_whitespace(spark):
    non_whitespace = "\x1f\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
    text_df = create_df(
        spark,
        "text string",
        [(f"{WHITE_SPACE}É{WHITE_SPACE}ΟΔΟΣ{WHITE_SPACE}",), (non_whitespace,)],
    )
    assert collect_rows(text_df.select(strip("text"), normalize_text("text"))) == [
        (f"É{WHITE_SPACE}ΟΔΟΣ", "é οδος"),
        (non_whitespace, non_whitespace),
    ]


def test_names_split_on_first_space(spark):
    names_df = create_df(
        spark, "name string", [("Ana van  Dijk ",), ("Kai",), ("Kai ",), ("",)]
    )
    assert collect_rows(
        names_df.select(
            extract_first_name("name"),
            extract_last_name("name"),
            to_stored_full_name("name"),
        )
    ) == [
        ("Ana", "van  Dijk ", "Ana van  Dijk "),
        ("Kai", "", "Kai "),
        ("Kai", "", "Kai "),
        ("", "", " "),
    ]


def test_fields_stay_aligned_in_malformed_records(spark):
    records_df = create_records_df(
        spark, ['|"1 Elm|| Peru', " \t ", " Kai |a|b|c|d|e|f|g|h|i|j|surplus"]
    )
    assert collect_sorted_rows(records_df) == [
        (1, 2, 4, "", '"1 Elm', "", " Peru", *[""] * 7),
        (1, 4, 12, "Kai ", *"abcdefghij"),
    ]


def test_invalid_items_report_first_validation_error(spark):
    record = "Kai|||||A; B ;C;D;E|c;c;c;c;c;surplus|d;d;d;d|1;x;1;1;x|1;y;2.5;1;1|20200101;z;z;202011;20200101"
    items_df = parse_items(create_records_df(spark, [record, "Cut short"]))
    assert collect_sorted_rows(good_items(items_df)) == [
        (1, 2, 1, "Kai", "A", "c", "d", Decimal(1), 1, date(2020, 1, 1))
    ]
    assert collect_sorted_rows(bad_items(items_df)) == [
        (1, 2, 2, "B", "bad_price", "x"),
        (1, 2, 3, "C", "bad_quantity", "2.5"),
        (1, 2, 4, "D", "bad_date", "202011"),
        (1, 2, 5, "E", "missing_element", None),
        (1, 3, 1, "", "bad_price", ""),
    ]


def test_long_record_is_not_truncated(spark):
    num_items = 100_000
    list_fields = (
        ";".join([element] * num_items)
        for element in ("Tea", "Drinks", "Hot", "2.50", "1", "20200101")
    )
    assert (
        good_items(
            parse_items(create_records_df(spark, ["Kai|||||" + "|".join(list_fields)]))
        ).count()
        == num_items
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    path = write_export(
        tmp_path / "big.tsv",
        [
            f"{line_no}|{'x' * (line_no % 700)}" if line_no % 9 else ""
            for line_no in range(2, 400)
        ],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert spark.read.text(path).rdd.getNumPartitions() > 20
        actual = collect_sorted_rows(
            read_export(spark, path).select("file_id", "line_no", "name")
        )
    assert actual == [
        (1, line_no, str(line_no)) for line_no in range(2, 400) if line_no % 9
    ]


def test_file_ids_come_from_partition_folder_or_path_order(spark, tmp_path):
    write_export(tmp_path / "file_id=7" / "z.tsv", ["Stated"])
    (tmp_path / "a.tsv").write_bytes(b"header\r\nWindows\r\n")
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(b"\n\nZipped"))
    actual = collect_sorted_rows(
        read_export(spark, str(tmp_path)).select("file_id", "line_no", "name")
    )
    assert actual == [(7, 2, "Stated"), (8, 2, "Windows"), (9, 3, "Zipped")]


def test_archived_lines_round_trip_through_part_files(spark, tmp_path):
    lines_df = create_df(
        spark, EXPORT_LINES.schema, generate_edge_case_tables()["export_lines"]
    )
    write_export_files(lines_df, str(tmp_path), lines_per_part=10)
    assert len(list(tmp_path.glob("file_id=2/*/*.txt"))) == 4
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path)).drop("file_path")
    ) == collect_sorted_rows(records_from_lines(lines_df))
