"""Test that an incrementally updated warehouse matches a full rebuild."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimyard.plans import loads, refresh, repair
from claimyard.queries.catalog import QUERIES
from claimyard.queries.definitions import render_definition
from claimyard.sources import tables
from claimyard.sources.warehouse import Warehouse
from claimyard.streaming.claims import ingest_claims
from tests import builders
from tests.builders import ANN, BOB, CLINIC, claim, make_df, write_landing_files, review
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.stops import stop_when_writing

_VALID_CLAIMS = [
    claim(CLINIC, month="2018-01"),
    claim("1000000077", month="2018-02", paid=10**9),
    claim(month="2021-03", paid=50),
    claim(month="2021-03", servicing="A000000001"),
    claim(BOB, CLINIC, month="2022-01", paid=70),
]
_INVALID_MONTH_CLAIM = claim(month="03-2021", paid=9)
_REVIEWS = [review(1, "claim_from_month", "03-2021", "Correctable", "2021-03")]
_DOWNSTREAM_TABLES = (
    tables.CLAIMS_TYPED,
    tables.SPENDING_FACT,
    tables.HCPCS_MONTHLY,
    tables.PROVIDER_MASTER,
    tables.PROVIDER_ROLE_PERCENTILES,
    tables.LEGACY_SERVICING_DIMENSION,
    tables.INVALID_NPI_TREND,
)


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> str:
    source_dir = builders.write_sources(
        tmp_path_factory.mktemp("sources"), [*_VALID_CLAIMS, _INVALID_MONTH_CLAIM]
    )
    root = str(tmp_path_factory.mktemp("built"))
    refresh.refresh_warehouse(spark, source_dir, root)
    refresh.refresh_monthly_tables(spark, root)
    return root


@pytest.fixture
def built(original, warehouse) -> Warehouse:
    shutil.copytree(original, warehouse.root)
    return warehouse


def _assert_matches_full_rebuild(warehouse: Warehouse, *sources: list[dict]) -> None:
    source_dir = builders.write_sources(
        Path(warehouse.root).with_name("afresh"), *sources
    )
    for table in _DOWNSTREAM_TABLES:
        assert warehouse.is_current(table), table.name
        assert_matches_sql(
            warehouse.read(table), render_definition(table.name), source_dir
        )


def _list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).glob("*.parquet/**/*.parquet"))


def _get_changed_months(warehouse: Warehouse, files_before: set[Path]) -> set[str]:
    changed_dirs = {
        file.parent.name for file in files_before ^ _list_parquet_files(warehouse)
    }
    return {name[-10:-3] for name in changed_dirs if name.startswith("claim_month=")}


def test_hcpcs_update_propagates_to_fact_table(spark, built, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "codes", tables.HCPCS_RAW, 48, [builders.code("T1019")]
    )
    changes_df = loads.update_codes(spark, landing_dir, built.root)
    actual = collect_sorted_rows(
        changes_df.select("hcpcs_code", "change_type", "fact_rows", "total_paid")
    )
    assert actual == [("J1100", "REMOVED", 4, 320), ("T1019", "ADDED", 0, None)]
    for table in (tables.SPENDING_FACT, tables.HCPCS_MONTHLY):
        assert (
            collect_sorted_rows(built.read(table).select("hcpcs_description"))
            == [(None,)] * 4
        )

    files_before = _list_parquet_files(built)
    assert loads.update_codes(spark, landing_dir, built.root).isEmpty()
    assert not _get_changed_months(built, files_before)


def test_correction_after_strict_load_is_not_double_counted(spark, built, tmp_path):
    rows = [claim(paid=1), claim("NPI7", paid=2), _INVALID_MONTH_CLAIM]
    loads.load_claims(
        spark,
        write_landing_files(tmp_path / "all", tables.CLAIMS_RAW, 7, rows),
        built.root,
    )
    reviews = [
        *_REVIEWS,
        review(2, "billing_provider_npi_num", "NPI7", "Correctable", ANN),
    ]
    repair.reprocess_quarantine(
        spark, built.root, make_df(spark, tables.QUARANTINE_REVIEWS, reviews)
    )
    repair.rebuild_months(spark, built.root)
    assert collect_sorted_rows(
        built.read(tables.SPENDING_FACT).select("total_paid")
    ) == [(1,), (2,), (9,)]
    assert collect_sorted_rows(
        QUERIES["monthly_totals"](spark, built.root)[["total_paid"]]
    ) == [(3,), (9,)]


@pytest.mark.parametrize("table", [tables.SPENDING_FACT, tables.CLAIMS_RAW])
def test_report_fails_on_partially_written_layer(spark, built, table):
    with stop_when_writing(built, table):
        built.replace(table, built.read(table).limit(0))
    with pytest.raises(FileNotFoundError, match=table.name):
        QUERIES["monthly_totals"](spark, built.root)
