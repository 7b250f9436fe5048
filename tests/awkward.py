"""Copy a dataset and append synthetic edge-case rows that the generated data does not cover."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimyard.schemas import CLAIM_FIELDS
from claimyard.sources import tables
from tests.builders import (
    ANN,
    BOB,
    CLINIC,
    REGISTRY,
    STRANGER,
    make_arrow_table,
    claim,
    code,
    provider,
    review,
)

_MONTHS = (
    "0001-01",
    "1500-03",
    "2017-12",
    "2031-07",
    "0000-01",
    "2018-1",
    "2018-01\n",
    " 2018-01",
)
_NUMBERS = (
    "",
    " ",
    "-0.5",
    ".5",
    "5.",
    "1e3",
    "\t7\n",
    "\x017",
    "٣",
    "1_000",
    "1" * 39,
    "0",
    None,
)
_IDENTIFIERS = (
    *(
        None,
        "",
        "   ",
        "20",
        "1e5",
        "-5",
        "123456789012",
        "é123456789",
        "1234567890",
        "123456789",
    ),
    *(
        "2147483647",
        "1999999984",
        "4251546810",
        "a000000001",
        "M000000001",
        f"{ANN}\n",
        STRANGER,
    ),
)
_CODES = (
    None,
    "",
    "  ",
    " j1100 ",
    "J1100\n",
    "é1234",
    "0001F",
    "0001U",
    "0001X",
    "A0",
    "T",
)
_BOUNDARY_AMOUNTS = (
    100_000_000,
    100_000_001,
    1_000_000_000,
    1_000_000_001,
    7_469_333_333_259,
    -4_444_440,
)
_PEER_NPIS = [f"10000001{i:02d}" for i in range(12)]

_CLAIMS = [
    *(claim(month=month) for month in _MONTHS),
    *(
        claim(month="2018-05", patients=value, lines=value, paid=value)
        for value in _NUMBERS
    ),
    *(claim(billing=npi, month="2018-06") for npi in _IDENTIFIERS),
    *(
        claim(servicing=npi, month="2018-06", paid=2_000_000_000)
        for npi in _IDENTIFIERS
    ),
    *(claim(billing=npi, servicing=npi, lines=None) for npi in _IDENTIFIERS),
    *(claim(code=hcpcs_code, month="2018-07") for hcpcs_code in _CODES),
    *(
        claim(month=month, paid=paid)
        for month in ("2018-08", "2019-08")
        for paid in _BOUNDARY_AMOUNTS
    ),
    *(
        claim(billing=npi, servicing=npi, code="S0001", paid=90_000_000)
        for npi in _PEER_NPIS
    ),
    claim(billing=CLINIC, servicing=CLINIC, code="V0001", paid=None, patients=None),
    claim(billing="1000000004", code="L0001", paid=50),
    claim(billing="1000000004", code="E0001", paid=-50, lines="0"),
    claim(billing='say "hi"\\\x1f😀', file="odd name.csv"),
    claim(
        month="2024-10",
        received=datetime(2024, 11, 30, 23, 59, 59, tzinfo=timezone.utc),
    ),
    claim(month="2024-10", received=datetime(2024, 12, 1, tzinfo=timezone.utc)),
    claim(*[None] * len(CLAIM_FIELDS)),
    *(
        claim("1000000005", "1000000005", "Z0001", f"2020-0{month}")
        for month in range(1, 9)
    ),
]

_REGISTRY = [
    *REGISTRY,
    *(
        provider(npi, healthcare_provider_taxonomy_code_1="207Q00000X")
        for npi in _PEER_NPIS
    ),
    provider("1000000004", kind="9", state="Zelwick, Ohio"),
    provider(None, "NO", "NUMBER O'DAY"),
    provider("20", " 12 ", ".., ", "00ACME, LLC", " 2 ", "OH, 00000", "0000-01-01"),
    provider("1000000005", None, None, None, None, npi_deactivation_date="2/1/2020"),
    provider("1000000005", None, None, None, None, npi_reactivation_date="20200430"),
    provider("1000000005", None, None, None, None, npi_deactivation_date="2020-06-30"),
    provider("1000000006", "#1", "\u200bLEE JR., MD", kind=None, updated="2/30/2020"),
    provider("1000000007", replacement_npi="1000000008"),
    provider("1000000008", replacement_npi="1000000007"),
    provider("1000000009", replacement_npi="1000000008"),
    provider("1000000010", replacement_npi=" 20"),
    provider("1000000011", replacement_npi="1000000011"),
    provider("1000000012", replacement_npi=STRANGER),
]


def _make_line_rows(file_name: str, *lines: str, first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first)
    ]


_RECORD = f"{ANN},{BOB},J1100,2025-01,1,2,3"

_EDGE_CASE_ROWS = {
    tables.CLAIMS_RAW: _CLAIMS,
    tables.CLAIMS_RESTATED: [
        claim(month="2018-02", paid=10**9),
        claim(month="2026-01"),
    ],
    tables.NPI_RAW: _REGISTRY,
    tables.NPI_UPDATES: [
        provider(ANN, state="WA", updated="2025-01-01"),
        provider(BOB, "STALE", updated="1999-01-01"),
        provider(STRANGER),
        provider(None, "NEW", updated="2025-01-01"),
    ],
    tables.HCPCS_RAW: [
        *(code("J1100"), code(" j1100", None), code("  ", ""), code("V0001", None)),
        code("Z0001") | {"term_dt": "20200301"},
    ],
    tables.QUARANTINE_REVIEWS: [
        review(-1, "hcpcs_code", "", "Correctable", "J1100"),
        review(-2, "hcpcs_code", "", "Irrecoverable", None),
        review(-3, "claim_from_month", "2018-1", "Source Error", "2018-01"),
        review(-4, "billing_provider_npi_num", "", "Correctable", None),
        review(-5, "billing_provider_npi_num", None, "Correctable", ANN),
    ],
    tables.CLAIMS_CSV: [
        *_make_line_rows(
            "blank first.csv",
            "",
            _RECORD,
            "   ",
            "\t",
            ",,,,,,",
            f'{_RECORD}"',
            "a" * 50_000,
        ),
        *_make_line_rows("no+first%line.csv.gz", _RECORD, _RECORD, first=2),
        *_make_line_rows("empty.csv", ""),
        *_make_line_rows("_late.csv.gz", "header", _RECORD),
        *_make_line_rows("_hidden: é.bz2", "header", f"{_RECORD}\r"),
    ],
    tables.NPI_CSV: _make_line_rows(
        "odd.csv", "header", r' 7 ,1,,,A\,B\ ," x ",N\ULL' + "," * 323
    ),
    tables.HCPCS_CSV: _make_line_rows(
        "odd.csv", "header", 'zz1,,,"""",null' + "," * 43
    ),
}


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> str:
    """Copy the source tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for table, rows in _EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(table, rows)
        original = pq.read_table(source_dir / table.file_name).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([original, edge_cases]), target_dir / table.file_name
        )
    return str(target_dir)
