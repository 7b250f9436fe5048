"""Write pages as WARC records in ZIP packages, deduplicating their payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    when,
)

from claimyard.llm.support.batches import iter_chunks
from claimyard.llm.support.columns import encode_utf8
from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import materialise
from claimyard.llm.warc.reading import MANIFEST, find_packages
from claimyard.llm.warc.records import format_record, format_message
from claimyard.llm.warc.zip_ranges import resolve_path
from claimyard.sources.files import Folder

NO_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARC_NAME = "data.warc.gz"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"[a-z][a-z0-9+.-]*://(?:www\.)?([^/?#]*)([^#]*)")
_WRITE_BUFFER_BYTES = 1 << 20


def _record_id(page_id_column: str) -> Column:
    return concat(lit("<urn:page:"), concat_ws(":", "digest", page_id_column), lit(">"))


def page_id_of(record_id: str | Column) -> Column:
    """Extract the page ID from a record ID generated by :func:`write_packages`; null for other IDs."""
    page_id = regexp_extract(record_id, r"^<urn:page:[0-9a-f]{64}:(-?[0-9]+)>$", 1)
    return page_id.try_cast("bigint")


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record ID. Revisits get a ``refers_to`` ID and an empty payload."""
    pages_df = pages_df.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    originals_df = materialise(
        pages_df.groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
        .filter("count > 1")
    )
    joined_df = salted_join(
        pages_df,
        originals_df,
        ["digest"],
        spread_by=["page_id"],
        sizes=originals_df,
        keep_unmatched=True,
    )
    is_revisit = (col("page_id") > col("original")) & (col("size") >= min_revisit_bytes)
    return joined_df.select(
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        coalesce("url", lit(NO_URL)).alias("url"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        "digest",
        "size",
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to a SURT index key, with host labels reversed: ``com,example)/a``."""
    parts = _HOST_AND_REST.match(url.lower())
    return (
        f"{','.join(parts[1].split('.')[::-1])}){parts[2] or '/'}"
        if parts
        else url or "-"
    )


def _encode_record(
    page: tuple, captured_at: datetime
) -> tuple[bytes, dict[str, object]]:
    """Encode a planned record as one gzip member and return it with its index entry fields."""
    payload, url, record_id, refers_to, digest, size = page
    url = _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        headers |= {"WARC-Refers-To": refers_to, "WARC-Profile": _REVISIT_PROFILE}
    http_headers = {"Content-Type": "text/html; charset=utf-8", "Content-Length": size}
    record = format_record(
        headers, format_message("HTTP/1.1 200 OK", http_headers, payload)
    )
    mime = "warc/revisit" if refers_to else "text/html"
    entry = {"url": url, "mime": mime, "status": 200, "digest": f"sha256:{digest}"}
    return gzip.compress(record, compresslevel=3, mtime=0), entry


def _write_package(
    path: str, pages: Iterator[tuple], captured_at: datetime, target_bytes: int
) -> None:
    """Write one package, consuming ``pages`` until its WARC data reaches ``target_bytes``."""
    index_lines = []
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record, entry = _encode_record(page, captured_at)
            entry |= {"offset": offset, "length": len(record), "filename": _WARC_NAME}
            index_lines.append(
                f"{_to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            )
            yield record
            offset += len(record)
            if offset >= target_bytes:
                return

    def write_member(
        package: zipfile.ZipFile, name: str, blocks: Iterable[bytes]
    ) -> dict[str, object]:
        digest, size = hashlib.sha256(), 0
        with package.open(name, "w", force_zip64=True) as member:
            for block in blocks:
                digest.update(block)
                size += member.write(block)
        basename = name.rpartition("/")[2]
        checksum = f"sha256:{digest.hexdigest()}"
        return {"name": basename, "path": name, "hash": checksum, "bytes": size}

    filesystem, fs_path = resolve_path(path)
    with (
        filesystem.open_output_stream(fs_path, None, _WRITE_BUFFER_BYTES) as stream,
        zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package,
    ):
        resources = [
            write_member(package, f"archive/{_WARC_NAME}", iter_records()),
            write_member(
                package, "indexes/index.cdxj", map(str.encode, sorted(index_lines))
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def write_packages(
    pages_df: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 128 << 20,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder and return the package paths.

    Each row becomes one record whose payload is the UTF-8 encoded HTML, or empty if it is null.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest ID is
    written as a response and the rest as revisits of it. Rows that tie for that ID or have a null
    ID are also responses. A null URL is written as ``NO_URL``; spaces and control characters in
    URLs are percent-encoded. Other columns are ignored.

    Each task attempt writes to unique file names, and Spark commits only the names from successful
    attempts to a manifest. Partial files left by a lost executor are therefore never read.
    """
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    root_uri = Folder(pages_df.sparkSession, folder).uri

    def write_partition(batches):
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(*batch.columns)
            for row in zip(*chunk)
        )
        for first_row in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            _write_package(
                f"{root_uri}/{name}",
                chain([first_row], rows),
                captured_at,
                package_bytes,
            )
            yield pa.record_batch({"name": [name]})

    payloads_df = pages_df.select(
        "page_id", "url", encode_utf8("html").alias("payload")
    )
    manifest_df = _plan_records(payloads_df, min_revisit_bytes).mapInArrow(
        write_partition, "name string"
    )
    manifest_df.write.parquet(f"{root_uri}/{MANIFEST}")
    return find_packages(pages_df.sparkSession, root_uri)
