"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from claimyard.llm.warc.zip_ranges import (
    GZIP_WINDOW,
    CorruptArchiveError,
    decompress_blocks,
)

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names."""

    warc_headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str]
    payload: bytes


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a start line, headers and body in the message format shared by WARC and HTTP."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding ``Content-Length`` to the given headers."""
    return format_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    head, _, body = data.partition(_BLANK_LINE)
    start_line, *lines = _HEADER_FOLD.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def parse_record(data: bytes) -> Record:
    """Parse a plain or gzipped record. The payload is the raw HTTP body, or the block if not HTTP."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(decompress_blocks([data], GZIP_WINDOW))
    version, headers, body = _parse_message(data)
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise CorruptArchiveError("not a WARC record")
    if len(body) < int(length):
        raise CorruptArchiveError("the record is shorter than its Content-Length")
    block = body[: int(length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, {}, block)
    start_line, http_headers, payload = _parse_message(block)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", start_line)
    return Record(
        headers, int(status_match[1]) if status_match else None, http_headers, payload
    )
