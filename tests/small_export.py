"""A synthetic five-customer export and the tables expected after loading it."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import EXPORT_LINES, MODEL_TABLES
from tallyhouse.sources.export_files import records_from_lines
from tallyhouse.sources.warehouse import Warehouse
from tests.support import create_df, collect_sorted_rows

HEADER = "Name|Address|City|Country|Region|Products|Categories|Descriptions|Prices|Quantities|Dates"
RECORDS = [
    "Zoe Park|1 Elm St|Lyon|France|West|Tea;Jam;Tea|Drinks;Spreads;Drinks|Hot;Sweet;Hot|2.50;4.25;2.50|1;2;3"
    "|20200101;20200111;20200121",
    "Ana van Dijk|2 Oak Rd|Delft|Netherlands|West|Jam;Rice|Spreads;Grains|Sweet;Dry|4.25;10.25|2;1|20200331;20200401",
    "Ana Berg|3 Fir Ln|Ghent|Belgium|West|Tea;Tea|Drinks;Drinks|Hot;Hot|2.50;2.50|1;1|20200229;20200229",
    "Omar Diaz|4 Bay Av|Lima|Peru|South|Rice|Grains|Dry|10.25|3|20210115",
    "Mei Lin|5 Hill Ct|Cusco|Peru|South|Rice;Tea;Jam|Grains;Drinks;Spreads|Dry;Hot;Sweet|10.25;2.50;4.25|1;2;4"
    "|20201231;20200701;20210101",
]
EXPECTED_TABLES = {
    "dim_region": ["1|South", "2|West"],
    "dim_country": ["1|Belgium|2", "2|France|2", "3|Netherlands|2", "4|Peru|1"],
    "dim_customer": [
        "1|Ana|van Dijk|2 Oak Rd|Delft|3",
        "2|Ana|Berg|3 Fir Ln|Ghent|1",
        "3|Mei|Lin|5 Hill Ct|Cusco|4",
        "4|Omar|Diaz|4 Bay Av|Lima|4",
        "5|Zoe|Park|1 Elm St|Lyon|2",
    ],
    "dim_category": ["1|Drinks|Hot", "2|Grains|Dry", "3|Spreads|Sweet"],
    "dim_product": ["1|Jam|4.25|3", "2|Rice|10.25|2", "3|Tea|2.50|1"],
    "order_detail": [
        "1|1|1|2020-03-31|2",
        "2|1|2|2020-04-01|1",
        "3|2|3|2020-02-29|1",
        "4|2|3|2020-02-29|1",
        "5|3|2|2020-12-31|1",
        "6|3|3|2020-07-01|2",
        "7|3|1|2021-01-01|4",
        "8|4|2|2021-01-15|3",
        "9|5|3|2020-01-01|1",
        "10|5|1|2020-01-11|2",
        "11|5|3|2020-01-21|3",
    ],
}


def write_export(path: Path, records: list[str]) -> str:
    """Write pipe-delimited records as a tab-delimited export file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [HEADER, *records]).replace("|", "\t"),
        encoding="utf-8",
    )
    return str(path)


def create_records_df(spark: SparkSession, *files: list[str]) -> DataFrame:
    """Create a DataFrame of export records in memory, from one list of pipe-delimited records per file."""
    lines = [
        (file_id, line_no, line.replace("|", "\t"))
        for file_id, records in enumerate(files, start=1)
        for line_no, line in enumerate([HEADER, *records], start=1)
    ]
    return records_from_lines(create_df(spark, EXPORT_LINES.schema, lines))


def format_rows(rows: list[tuple]) -> list[str]:
    """Format rows as pipe-delimited strings, as in `EXPECTED_TABLES`."""
    return ["|".join(map(str, row)) for row in rows]


def read_formatted_tables(warehouse: Warehouse) -> dict[str, list[str]]:
    """Read the warehouse's model tables in the format of `EXPECTED_TABLES`."""
    return {
        table.name: format_rows(collect_sorted_rows(warehouse.read(table.name)))
        for table in MODEL_TABLES
    }
