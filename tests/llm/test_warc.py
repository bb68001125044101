"""Round-trip tests for WARC archives. The pages are synthetic, and one archive is deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import warc
from tallyhouse.llm.warc import Archive, coalesce_ranges
from tests.llm.corpus import add_conflicting_columns
from tests.support import CLUSTER_LIKE_CONF, create_df, settings, collect_sorted_rows

PAGES = [
    *(
        (
            page_id,
            f"http://a.example/{page_id}",
            "<p>the same</p>" if page_id % 3 == 0 else f"<p>{page_id} é</p>",
        )
        for page_id in range(30)
    ),
    (30, None, None),
    (31, "", ""),
    (32, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0🙂"),
    (33, "http://a.example/long", "<p>long</p>" * 500_000),
    (34, "http://a.example/twice", "twice"),
    (34, "http://a.example/twice", "twice"),
    (None, "http://a.example/", "twice"),
]


def create_archive(spark, folder: Path, pages: list[tuple], **options) -> Archive:
    archive = Archive(spark, str(folder))
    archive.write(
        add_conflicting_columns(
            create_df(spark, "page_id long, url string, html string", pages)
        ),
        **options,
    )
    return archive


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archives") / "100% web"


@pytest.fixture(scope="module")
def archive(spark, folder):
    with settings(spark, CLUSTER_LIKE_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "FILE_BYTES", 2000)
        return create_archive(spark, folder, PAGES)


def test_round_trip_preserves_all_pages(archive):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert collect_sorted_rows(
        archive.read_pages(archive.index())
    ) == collect_sorted_rows(expected)


def test_revisit_record_resolves_to_response_payload(archive):
    selected_df = archive.index().filter("url = 'http://a.example/3'")
    assert collect_sorted_rows(
        archive.read(selected_df).select("record_type", "payload")
    ) == [("revisit", None)]
    assert collect_sorted_rows(archive.read_pages(selected_df)) == [PAGES[3]]


def test_payload_deduplication_keeps_highest_page_id_as_response(archive):
    entries = archive.index().collect()
    page_id_by_record_id = {entry.record_id: entry.page_id for entry in entries}
    revisits = {
        entry.page_id: page_id_by_record_id[entry.refers_to]
        for entry in entries
        if entry.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(0, 27, 3), 27) | {30: 31, None: 34}
    digests = {
        page_id: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        for page_id, _, html in PAGES
    }
    assert {entry.page_id: entry.payload_digest for entry in entries} == digests


def test_files_can_be_read_sequentially_without_index(archive, folder):
    files = list(folder.glob("records/*.warc.gz"))
    num_records = 0
    for content in (gzip.decompress(file.read_bytes()) for file in files):
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\nWARC-Type: re")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            content = rest[length + 4 :]
            num_records = num_records + 1
    assert num_records == len(PAGES) and len(files) > 3


def test_write_fails_if_archive_exists(spark, archive, folder):
    with pytest.raises(FileExistsError):
        create_archive(spark, folder, PAGES)


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages = [
        (1, "http://a.example/\r\nWARC-Type: revisit", "same"),
        (2, "http://a.example/", "same"),
    ]
    archive = create_archive(spark, tmp_path, pages, revisit_from=5)
    assert collect_sorted_rows(
        archive.read(archive.index()).select("page_id", "record_type", "url")
    ) == [
        (1, "response", "http://a.example/%0D%0AWARC-Type:%20revisit"),
        (2, "response", "http://a.example/"),
    ]


def test_corrupt_record_reports_location_and_does_not_affect_other_records(
    spark, tmp_path
):
    archive = create_archive(spark, tmp_path, PAGES[:12])
    entry = archive.index().filter("page_id = 5").first()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + 30)
        file.write(b"damage")
    assert archive.read(archive.index().filter("page_id != 5")).count() == 11
    with pytest.raises(
        PythonException, match=f"damaged record at byte {entry.offset} of {entry.file}"
    ):
        archive.read(archive.index()).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [(500, 10), (0, 10), (10, 5), (25, 5), (0, 10), (41, 1)]
    assert coalesce_ranges(ranges, gap_bytes=10) == [
        [(0, 10), (0, 10), (10, 5), (25, 5)],
        [(41, 1)],
        [(500, 10)],
    ]
