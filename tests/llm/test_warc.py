"""Tests for web archive writes and range reads. All pages and corrupt data are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from claimyard.llm import warc
from claimyard.llm.warc import zip_ranges
from claimyard.llm.warc.records import format_record
from tests.llm.corpora import make_documents, prose, with_colliding_columns

_HUNDRED_BYTES = "é" * 50
_RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00PK\x05\x06"


def _make_pages(spark, rows: list[tuple]):
    return make_documents(spark, rows).selectExpr(
        "doc_id AS page_id", "text AS html", "lang AS url"
    )


def _write_third_party_package(
    path: Path, warc_compress_type: int = zipfile.ZIP_STORED
) -> None:
    """Write a package with plain and gzipped WARCs, deflated and gzipped indexes, and one truncated record."""
    with zipfile.ZipFile(path, "w") as package:
        package.comment = (
            b"PK\x05\x06 is not where the directory ends, whatever it looks like"
        )
        package.writestr("pages/größe.txt", "filler " * 50, zipfile.ZIP_DEFLATED)
        for name, encode in [("a.warc", bytes), ("b.warc.gz", gzip.compress)]:
            data, index = b"", ""
            for i in range(3):
                url = f"http://example.org/{name}/{i}"
                headers = {"WARC-Type": "resource", "WARC-Target-URI": url}
                record = encode(format_record(headers, url.encode()))
                record = record[:-20] if (name, i) == ("b.warc.gz", 1) else record
                entry = {
                    "url": url,
                    "offset": str(len(data)),
                    "length": str(len(record)),
                }
                index += (
                    f"key 20200101000000 {json.dumps(entry | {'filename': name})}\n"
                )
                data += record
            package.writestr(f"archive/{name}", data, warc_compress_type)
            if encode is bytes:
                package.writestr("indexes/a.cdxj", index, zipfile.ZIP_DEFLATED)
            else:
                gzip_members = [
                    gzip.compress(chunk.encode()) for chunk in (index[:90], index[90:])
                ]
                package.writestr("indexes/b.cdx.gz", b"".join(gzip_members))


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    large_payload = prose(1, 1000) * 900
    rows = [
        (4, _HUNDRED_BYTES, "http://example.org/a b\r\nX: y"),
        (-2, _HUNDRED_BYTES, None),
    ]
    rows += [(-2, _HUNDRED_BYTES), (None, _HUNDRED_BYTES), (5, "x" * 99), (6, "x" * 99)]
    rows += [
        (7, None),
        (8, "", ""),
        (9, _RECORD_LIKE_PAYLOAD),
        (10, large_payload),
        (11, large_payload),
    ]
    pages_df = with_colliding_columns(_make_pages(spark, rows), "digest", "payload")
    output_dir = tmp_path / "a b%20c"
    assert warc.write_packages(pages_df, str(output_dir), package_bytes=600).count() > 3

    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    (output_dir / "left-by-a-lost-task.wacz").write_bytes(b"PK\x03\x04")

    records_df = warc.read_records(
        warc.read_index(warc.find_packages(spark, str(output_dir)))
    )
    id_columns = [warc.page_id_of("record_id"), warc.page_id_of("refers_to")]
    revisits = (
        records_df.filter("record_type = 'revisit'")
        .select(*id_columns, "url", "payload")
        .collect()
    )
    assert sorted(map(tuple, revisits)) == [
        (4, -2, "http://example.org/a%20b%0D%0AX:%20y", b""),
        (11, 10, "about:blank", b""),
    ]
    resolved_rows = (
        warc.resolve_revisits(records_df).select(id_columns[0], "payload").collect()
    )
    expected = [(row[0], (row[1] or "").encode()) for row in rows]
    assert sorted(map(tuple, resolved_rows), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("zip64", [False, True])
def test_range_reads_support_third_party_packages(spark, tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    _write_third_party_package(tmp_path / "crawl 1.wacz")
    assert (b"PK\x06\x06" in (tmp_path / "crawl 1.wacz").read_bytes()) == zip64

    index_df = warc.read_index(warc.find_packages(spark, str(tmp_path)))
    records = warc.read_records(index_df).collect()
    assert [row.error for row in records if row.error] == ["compressed data ends early"]
    assert [row.payload.decode() == row.url for row in records if not row.error] == [
        True
    ] * 5
    (record,) = warc.read_records(index_df.filter("url LIKE '%gz/2'")).collect()
    assert record.payload == b"http://example.org/b.warc.gz/2"


def test_reads_zip_members_at_offsets_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as stream:
        stream.seek(5 << 30)
        with zipfile.ZipFile(stream, "w") as package:
            package.writestr("far", "away")
    with zip_ranges.open_file(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_ranges.iter_members(file)
        assert member == ("far", zip_ranges.STORED, 4, 5 << 30)
        assert list(zip_ranges.iter_member_blocks(file, member)) == [b"away"]


@pytest.mark.parametrize("fault", ["no ZIP directory", "compressed by ZIP"])
def test_unreadable_package_raises_error_with_filename(spark, tmp_path, fault):
    path = tmp_path / "broken.zip"
    _write_third_party_package(path, zipfile.ZIP_DEFLATED)
    if fault == "no ZIP directory":
        path.write_bytes(path.read_bytes()[:-200])
    with pytest.raises(PythonException, match=f"broken.zip.*{fault}"):
        warc.read_index(warc.find_packages(spark, str(tmp_path))).collect()
