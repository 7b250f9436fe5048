"""Tests for reading landing files. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import random

import pyarrow.parquet as pq
import pytest

from claimyard.operators.quality import check_file_layout
from claimyard.plans.loads import load_raw_claims
from claimyard.schemas import CLAIM_FIELDS
from claimyard.sources import landing, tables
from tests.compare import assert_same_rows, get_query_plan, collect_sorted_rows

_HEADER = ",".join(CLAIM_FIELDS)


def _reference_split(line: str, backslash_escapes: bool) -> list[str] | None:
    """Parse a CSV line character by character, returning None if it is invalid for the dialect."""
    padding = " " if backslash_escapes else ""
    fields, rest = [], line + ","
    while rest:
        rest = rest.lstrip(padding)
        value = ""
        last_escape_end = 0
        quoted = rest.startswith('"')
        rest = rest[quoted:]
        while rest:
            if (
                rest.startswith("\\")
                if backslash_escapes
                else quoted and rest.startswith('""')
            ):
                value, rest = value + rest[1], rest[2:]
                last_escape_end = len(value)
            elif rest[0] == '"' or (rest[0] == "," and not quoted):
                break
            else:
                value, rest = value + rest[0], rest[1:]
        rest = rest[quoted:].lstrip(padding)
        if not rest.startswith(","):
            return None
        fields.append(
            value
            if quoted
            else value[:last_escape_end] + value[last_escape_end:].rstrip(padding)
        )
        rest = rest[1:]
    return fields


@pytest.mark.parametrize(
    ("dialect", "backslashes"),
    [(landing.CLAIMS_LAYOUT, False), (landing.REGISTRY_LAYOUT, True)],
)
def test_parsed_and_malformed_lines_match_reference_parser(spark, dialect, backslashes):
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", ",", "\\", " ", "a", "é", "NULL", "\r"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(20_000)}
    lines = spark.createDataFrame(
        [(t, t) for t in texts], "file_name string, line_text string"
    )
    layout = landing.CsvLayout(("x", "y", "z"), dialect.quoting)

    fields_by_line = {text: _reference_split(text, backslashes) for text in texts}
    expected = {
        text: tuple(None if field in landing.NULL_TOKENS else field for field in fields)
        for text, fields in fields_by_line.items()
        if fields and len(fields) == 3
    }
    assert len(expected) > 500
    assert {
        row[3]: row[:3] for row in landing.parse_records(lines, layout).collect()
    } == expected
    malformed = landing.get_malformed_lines(lines, layout).collect()
    assert {row.line_text for row in malformed} == texts - set(expected)


def test_long_field_with_many_escapes_is_not_truncated(spark):
    line = '"' + 'ab""' * 100_000 + '"' + "," * 6
    lines = spark.createDataFrame([("f", line)], "file_name string, line_text string")
    assert (
        landing.parse_records(lines, landing.CLAIMS_LAYOUT).first()[0]
        == 'ab"' * 100_000
    )


def test_skips_exactly_one_header_per_file(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    body = [f'{number},"open,\\,#,\0' for number in range(500)] + [_HEADER, "a\rb"]
    (tmp_path / "later").mkdir()
    (tmp_path / "a b+c%20.csv").write_bytes(
        "\r\n".join([_HEADER, "", *body, "  "]).encode()
    )
    (tmp_path / "later" / "d.csv.gz").write_bytes(
        gzip.compress("\n".join(["x", *body]).encode())
    )
    (tmp_path / "empty.csv").write_bytes(b"")

    expected = [(name, line) for name in ("a b+c%20.csv", "d.csv.gz") for line in body]
    assert_same_rows(
        collect_sorted_rows(landing.read_landing(spark, tmp_path)), expected
    )
    assert landing.read_landing(spark, tmp_path, "*.gz").count() == len(body)


def test_raw_load_does_not_silently_drop_lines(spark, warehouse, tmp_path):
    files = {
        "blank first.csv": ["", "1,2,A,2025-01,1,2,3", "\t", "   ", "\x01"],
        "_late.csv": [_HEADER, "1,2,B,2025-01,1,2,3"],
        ".dot.csv.gz": [_HEADER, "1,2,C,2025-01,1,2,3"],
        "sub/_more/plain.csv": ["", "1,2,D,2025-01,1,2,3"],
        "_month=1.csv": [_HEADER, "1,2,E,2025-01,1,2,3"],
        "_SUCCESS": ["a marker", "and no delivery"],
    }
    landing_dir = tmp_path / "landed"
    (landing_dir / "sub" / "_more").mkdir(parents=True)
    for name, lines in files.items():
        data = "\n".join(lines).encode()
        (landing_dir / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )

    raw = load_raw_claims(spark, str(landing_dir), warehouse.root)
    file_names = [name.rpartition("/")[2] for name in files]
    assert collect_sorted_rows(raw.select("hcpcs_code", "source_file_name")) == list(
        zip("ABCDE", file_names)
    )
    quarantined = warehouse.read(tables.QUARANTINE).select("raw_row_content")
    assert collect_sorted_rows(quarantined) == [
        (r'{"line_text":"\t"}',),
        (r'{"line_text":"\u0001"}',),
    ]

    batch = landing.LandingBatch.read(spark, str(landing_dir), landing.CLAIMS_LAYOUT)
    assert "Scan text" not in get_query_plan(batch.records) + get_query_plan(
        batch.malformed
    )
    (landing_dir / "next.csv._COPYING_").write_text(_HEADER)
    with pytest.raises(FileNotFoundError, match="still arriving: next.csv"):
        load_raw_claims(spark, str(landing_dir), warehouse.root)


def test_layout_check_flags_invalid_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1024)
    files = {
        "good.csv": [_HEADER.upper(), *["1,2,J1100,2025-01,1,2,3.50"] * 300],
        "swapped.csv": [
            ",".join(reversed(CLAIM_FIELDS)),
            "x,2,2025-01,J1100,1,2,$3",
            "1,2",
            "",
        ],
        "bare.csv": [_HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    assert collect_sorted_rows(
        check_file_layout(landing.read_landing_with_headers(spark, tmp_path))
    ) == [
        ("bare.csv", True, 0, 0, 0, 0, 0),
        ("good.csv", True, 300, 0, 0, 0, 0),
        ("swapped.csv", False, 1, 1, 1, 1, 1),
    ]


@pytest.mark.parametrize(
    "table", [tables.CLAIMS_RAW, tables.NPI_UPDATES, tables.HCPCS_RAW]
)
def test_declared_columns_match_parquet_schema(data_root, table):
    assert pq.read_schema(data_root / "sf0.001" / table.file_name).names == list(
        table.columns
    )
