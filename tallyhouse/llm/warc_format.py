"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records, one gzip member per record."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A single page capture. A revisit has no payload; its `refers_to` is the original response's `record_id`."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def encode(
    record: Record, payload_length: int, warc_date: str, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member. Spaces and control characters in its URL are percent-encoded."""
    block = _HTTP_HEAD % payload_length + _BLANK_LINE + (record.payload or b"")
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": record.url
        and _INVALID_URI_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", record.url),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": record.refers_to and _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": record.refers_to,
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def decode(gzip_member: bytes) -> Record:
    """Parse a record from a gzip member. Raises if the gzip checksum or the content length does not match."""
    header_bytes, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    version, *lines = header_bytes.decode().split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["content-length"]) :] != _BLANK_LINE
    ):
        raise ValueError("not one whole WARC record")
    return Record(
        record_id=headers["warc-record-id"],
        record_type=headers["warc-type"],
        page_id=int(headers["page-id"]) if "page-id" in headers else None,
        url=headers.get("warc-target-uri"),
        payload_digest=headers.get("warc-payload-digest", "").removeprefix("sha1:"),
        refers_to=headers.get("warc-refers-to"),
        payload=(
            None
            if headers["warc-type"] == "revisit"
            else body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
        ),
    )
