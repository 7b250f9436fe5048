"""Builders for small raw rows and tables. All providers, claims and data errors are synthetic."""

from __future__ import annotations

import gzip
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import providers, staging
from claimyard.plans.layers import fact_rows
from claimyard.sources import tables
from claimyard.sources.tables import Table

ANN = "1000000001"
BOB = "1000000002"
CLINIC = "1000000003"
STRANGER = "1000000099"
RECEIVED_AT = datetime(2025, 1, 10, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def claim(
    billing: str | None = ANN,
    servicing: str | None = BOB,
    code: str | None = "J1100",
    month: str | None = "2019-03",
    patients: str | None = "12",
    lines: str | None = "20",
    paid: object = "100.00",
    file: str = "claims.csv",
    received: datetime = RECEIVED_AT,
) -> dict:
    """Build a raw claim row."""
    amount = None if paid is None else str(paid)
    values = (billing, servicing, code, month, patients, lines, amount, file, received)
    return dict(zip(tables.CLAIMS_RAW.columns, values))


def provider(
    npi: str | None,
    first: str | None = "ANN",
    last: str | None = "ORLEY",
    org: str | None = None,
    kind: str | None = "1",
    state: str | None = "CA",
    updated: str | None = "01/01/2020",
    **more: object,
) -> dict:
    """Build a raw provider registry row."""
    return {
        "npi": npi,
        "entity_type_code": kind,
        "provider_first_name": first,
        "provider_last_name_legal_name": last,
        "provider_organization_name_legal_business_name": org,
        "provider_business_practice_location_address_state_name": state,
        "last_update_date": updated,
        "source_file_name": "week.csv",
        "received_at": RECEIVED_AT,
        **more,
    }


def code(
    hcpc: str | None,
    description: str | None = "Injection",
    effective_date: str = "20200101",
) -> dict:
    """Build a raw HCPCS code row."""
    return {
        "hcpc": hcpc,
        "long_description": description,
        "act_eff_dt": effective_date,
        "action_cd": "N",
    }


def review(
    review_id: int,
    column: str,
    invalid_value: str | None,
    decision: str,
    corrected_value: str | None,
) -> dict:
    """Build a quarantine review row; a higher ID is treated as more recent."""
    values = (review_id, column, invalid_value, decision, corrected_value, RECEIVED_AT)
    return dict(zip(tables.QUARANTINE_REVIEWS.columns, values))


REGISTRY = [
    provider(ANN),
    provider(BOB, "BOB", state="Texas"),
    provider(CLINIC, None, None, "ORLEY CLINIC", "2", "NY"),
]


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with a source table's schema; missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` with a source table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_claims_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Convert raw claims to the typed fact rows that the reports read."""
    return fact_rows(staging.cast_claims(make_df(spark, tables.CLAIMS_RAW, rows)))


def make_provider_dimension(
    spark: SparkSession, rows: Iterable[dict] = tuple(REGISTRY)
) -> DataFrame:
    """Build the provider dimension from raw registry rows."""
    return providers.build_dimension(
        providers.clean_providers(make_df(spark, tables.NPI_RAW, rows))
    )


def write_sources(
    data_dir: Path, claims: Iterable[dict], registry: Iterable[dict] = tuple(REGISTRY)
) -> str:
    """Write ``claims``, ``registry`` and one HCPCS code to ``data_dir`` as Parquet source tables."""
    rows_by_table = {
        tables.CLAIMS_RAW: claims,
        tables.NPI_RAW: registry,
        tables.HCPCS_RAW: [code("J1100")],
    }
    data_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), data_dir / table.file_name)
    return str(data_dir)


def write_landing_files(
    landing_dir: Path,
    table: tables.Table,
    num_fields: int,
    rows: list[dict],
    *extra_lines: str,
) -> str:
    """Write the first ``num_fields`` fields of ``rows``, plus ``extra_lines``, across two CSV files."""
    fields = list(table.columns)[:num_fields]
    lines = [",".join(row.get(field) or "" for field in fields) for row in rows]
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(
        "\n".join(["header", *lines[:1], *extra_lines])
    )
    (landing_dir / "rest.csv.gz").write_bytes(
        gzip.compress("\n".join(["header", *lines[1:]]).encode())
    )
    return str(landing_dir)
