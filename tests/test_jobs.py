"""Tests for warehouse job idempotency and recovery from interrupted runs."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from claimyard.cli import main
from claimyard.operators import codes
from claimyard.operators.fact import MONTHLY_SUMMARIES, Enricher
from claimyard.plans import refresh, registry, repair, steps
from claimyard.plans.layers import Layers, fact_rows
from claimyard.plans.lineage import Load
from claimyard.queries.catalog import QUERIES
from claimyard.queries.definitions import render_definition
from claimyard.sources import tables
from claimyard.sources.warehouse import Warehouse
from tests import builders
from tests.builders import (
    ANN,
    BOB,
    CLINIC,
    REGISTRY,
    STRANGER,
    claim,
    make_df,
    provider,
    review,
)
from tests.compare import assert_same_result, collect_sorted_rows
from tests.stops import stop_when_writing

_CLAIMS = [
    claim(month="2018-01", paid=100),
    claim(month="2018-01", paid=100_000_000),
    claim(month="2018-01", paid=250_000_000),
    claim(month="2018-01", paid=None, code=None),
    claim(month="2018-02", paid=7_469_333_333_259),
    claim(month="2019-01", paid=5_000_000_000),
    claim(month="2019-02", billing=CLINIC, servicing=STRANGER),
    claim(month="2019-02", billing=CLINIC, servicing=STRANGER),
    claim(month="2019-13"),
]


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    return builders.write_sources(tmp_path_factory.mktemp("sources"), _CLAIMS)


@pytest.fixture(scope="module")
def corrupt_original(spark, sources, tmp_path_factory) -> str:
    layers = Layers(spark, sources)
    original = Warehouse(spark, tmp_path_factory.mktemp("corrupt"))
    enricher = Enricher(
        original.replace(tables.PROVIDER_DIMENSION, layers.providers),
        original.replace(tables.HCPCS_DIMENSION, layers.codes),
    )
    claims = codes.with_service_category(
        original.replace(tables.CLAIMS_TYPED, layers.typed)
    )
    steps.store_enriched(original, tables.SPENDING_FACT, claims, enricher)
    refresh.refresh_monthly_tables(spark, original.root)
    return original.root


@pytest.fixture
def corrupt(corrupt_original, warehouse) -> Warehouse:
    """Return a warehouse copy whose tables still contain the corrupt paid amounts."""
    shutil.copytree(corrupt_original, warehouse.root)
    return warehouse


def _collect_amounts(warehouse: Warehouse, table: tables.Table) -> dict[str, list]:
    amounts_df = warehouse.read(table).selectExpr(
        "date_format(claim_month, 'yyyy-MM')", "total_paid"
    )
    amounts_by_month = {}
    for month, paid in amounts_df.orderBy("total_paid").collect():
        amounts_by_month.setdefault(month, []).append(paid)
    return amounts_by_month


def _list_partition_files(warehouse: Warehouse, month_glob: str) -> set[Path]:
    return set(
        Path(warehouse.root).glob(f"*.parquet/claim_month={month_glob}/*.parquet")
    )


def _assert_monthly_tables_match_fact(warehouse: Warehouse) -> None:
    fact = warehouse.read(tables.SPENDING_FACT)
    for table, summarize in MONTHLY_SUMMARIES.items():
        assert_same_result(
            warehouse.read(table), summarize(fact).select(*table.columns)
        )


@pytest.mark.parametrize(
    "stopped_at", [None, tables.SPENDING_FACT, tables.HCPCS_MONTHLY]
)
def test_repair_purges_only_the_incident_year(spark, corrupt, stopped_at):
    other_year_files = _list_partition_files(corrupt, "2019-*")
    if stopped_at:
        with stop_when_writing(corrupt, stopped_at):
            repair.repair_incident(spark, corrupt.root)
    else:
        repair.repair_incident(spark, corrupt.root)
    remaining_findings = repair.repair_incident(spark, corrupt.root)

    unchanged = {"2019-01": [5_000_000_000], "2019-02": [100, 100]}
    january = [None, 100, 100_000_000]
    assert _collect_amounts(corrupt, tables.SPENDING_FACT) == unchanged | {
        "2018-01": january
    }
    assert _collect_amounts(corrupt, tables.CLAIMS_TYPED) == unchanged | {
        "2018-01": [*january, 250_000_000]
    }
    assert _list_partition_files(corrupt, "2019-*") == other_year_files
    _assert_monthly_tables_match_fact(corrupt)
    tables_over_cap = {
        row["table_name"] for row in remaining_findings if row["over_cap"]
    }
    assert tables_over_cap == {"provider_monthly", "hcpcs_monthly"}


def test_verification_reads_the_stored_tables(spark, corrupt):
    def collect_findings() -> dict[str, tuple]:
        rows = (
            QUERIES["repair_verification"](spark, corrupt.root)
            .filter("stored")
            .collect()
        )
        return {row.table_name: (row.trillions, row.repeating_digits) for row in rows}

    layers = Layers(spark, corrupt.root)
    clean_fact = Enricher(layers.providers, layers.codes)(fact_rows(layers.typed))
    corrupt.replace(tables.SPENDING_FACT, clean_fact)
    no_findings = dict.fromkeys(
        ["claims_typed", "provider_monthly", "hcpcs_monthly"], (0, 0)
    )
    assert collect_findings() == dict.fromkeys(no_findings, (1, 1)) | {
        "spending_fact": (0, 0)
    }
    repair.repair_incident(spark, corrupt.root)
    assert collect_findings() == no_findings | {"spending_fact": (0, 0)}


def test_repair_also_purges_the_staging_table(spark, corrupt):
    steps.store_stage(corrupt, make_df(spark, tables.CLAIMS_RAW, _CLAIMS), Load())
    repair.repair_incident(spark, corrupt.root)
    assert _collect_amounts(corrupt, tables.CLAIMS_STAGE) == {
        "2018-01": [100, 100_000_000, 250_000_000],
        "2019-01": [5_000_000_000],
        "2019-02": [100, 100],
    }


def test_repair_fails_on_partially_written_monthly_table(spark, corrupt):
    with stop_when_writing(corrupt, tables.HCPCS_MONTHLY):
        refresh.refresh_monthly_tables(spark, corrupt.root)
    with pytest.raises(FileNotFoundError, match="hcpcs_monthly"):
        repair.repair_incident(spark, corrupt.root)


def test_reload_overwrites_adds_and_clears_month_partitions(spark, corrupt):
    rows = [
        claim(month="2018-01", paid=10**9),
        claim(month="2019-01", paid=1),
        claim(month="2019-01", paid=1),
        claim(month="2020-05", paid=2),
        claim(month="05-2020"),
    ]
    restated = make_df(spark, tables.CLAIMS_RAW, rows)
    untouched_files = _list_partition_files(corrupt, "*-02-01")
    with stop_when_writing(corrupt, tables.SPENDING_FACT):
        repair.reload_months(spark, corrupt.root, restated)
    for _ in range(2):
        months = repair.reload_months(spark, corrupt.root, restated)
        assert months == ["2018-01-01", "2019-01-01", "2020-05-01"]
        assert _collect_amounts(corrupt, tables.SPENDING_FACT) == {
            "2018-02": [7_469_333_333_259],
            "2019-01": [1, 1],
            "2019-02": [100, 100],
            "2020-05": [2],
        }
    assert _list_partition_files(corrupt, "*-02-01") == untouched_files
    assert "05-2020" in corrupt.read(tables.QUARANTINE).first().raw_row_content
    _assert_monthly_tables_match_fact(corrupt)


def test_partial_staging_data_does_not_overwrite_fact_partitions(spark, corrupt):
    rows = [claim(month=month, paid=7) for month in ("2018-01", "2019-02", "2019-03")]
    steps.store_stage(corrupt, make_df(spark, tables.CLAIMS_RAW, rows), Load())
    files_before = _list_partition_files(corrupt, "*")
    main(["rebuild", corrupt.root, "2019-01", "2019-03"])
    assert _list_partition_files(corrupt, "*") == files_before


_WEEKLY_UPDATES = (
    [provider(CLINIC, None, None, "ORLEY CARE", "2", None, "2/1/2025"), provider(None)],
    [
        provider(STRANGER, "SAM"),
        provider(ANN, "STALE", updated="1999-01-01"),
        REGISTRY[1],
    ],
)


@pytest.mark.parametrize("weeks", [_WEEKLY_UPDATES, _WEEKLY_UPDATES[::-1]])
def test_upserts_in_any_order_match_full_rebuild(spark, corrupt, weeks):
    first_batch, second_batch = (make_df(spark, tables.NPI_RAW, week) for week in weeks)
    with stop_when_writing(corrupt, tables.PROVIDER_DIMENSION):
        registry.upsert_providers(spark, corrupt.root, first_batch)
    registry.upsert_providers(spark, corrupt.root, first_batch)
    registry.upsert_providers(spark, corrupt.root, second_batch)

    assert registry.upsert_providers(spark, corrupt.root, first_batch).isEmpty()
    rebuilt = builders.make_provider_dimension(spark, [*REGISTRY, *weeks[0], *weeks[1]])
    assert_same_result(corrupt.read(tables.PROVIDER_DIMENSION), rebuilt)


def test_fact_refresh_matches_rebuild_with_updated_providers(spark, corrupt):
    untouched_files = _list_partition_files(corrupt, "2018-*")
    updates = make_df(spark, tables.NPI_RAW, [*_WEEKLY_UPDATES[0], *_WEEKLY_UPDATES[1]])
    registry.upsert_providers(spark, corrupt.root, updates)
    assert collect_sorted_rows(
        registry.refresh_fact_providers(spark, corrupt.root)
    ) == [
        ("Billing", CLINIC, "NY", "Organization", "ORLEY CLINIC")
        + (None, "Organization", "ORLEY CARE", 2),
        ("Servicing", STRANGER, None, None, None, "CA", "Individual", "SAM ORLEY", 2),
    ]
    assert registry.refresh_fact_providers(spark, corrupt.root).isEmpty()

    layers = Layers(spark, corrupt.root)
    rebuilt = Enricher(layers.providers, layers.codes)(
        codes.with_service_category(layers.typed)
    )
    assert_same_result(layers.fact, rebuilt)
    assert _list_partition_files(corrupt, "2018-*") == untouched_files
    _assert_monthly_tables_match_fact(corrupt)


def test_analytics_refresh_reflects_provider_upserts(spark, corrupt):
    def refresh_and_get_provider_status() -> tuple[list, bool]:
        refresh.refresh_analytics(spark, corrupt.root)
        ranked_npis = collect_sorted_rows(
            corrupt.read(tables.PROVIDER_ROLE_PERCENTILES).select("npi")
        )
        return (
            collect_sorted_rows(corrupt.read(tables.UNKNOWN_PROVIDERS)),
            (STRANGER,) in ranked_npis,
        )

    assert refresh_and_get_provider_status() == ([(STRANGER, "INVALID_NPI")], False)
    updates = make_df(spark, tables.NPI_RAW, [provider(STRANGER)])
    registry.upsert_providers(spark, corrupt.root, updates)
    assert refresh_and_get_provider_status() == ([], True)


@pytest.mark.parametrize("stopped_at", [tables.CLAIMS_STAGE, tables.QUARANTINE])
def test_corrected_rows_are_staged_exactly_once(spark, warehouse, stopped_at):
    invalid_rows = [claim(month="03-2019")] * 2 + [
        claim(billing="NPI7"),
        claim(month="03-2019", code=""),
    ]
    raw = make_df(spark, tables.CLAIMS_RAW, [claim(), *invalid_rows])
    steps.append_rejected(warehouse, raw, Load())
    load = Load()
    steps.store_stage(warehouse, raw, load)
    steps.append_rejected(warehouse, raw, load)
    decisions = [
        review(1, "claim_from_month", "03-2019", "Irrecoverable", None),
        review(2, "claim_from_month", "03-2019", "Correctable", "2019-03"),
        review(3, "claim_from_month", "2019-03", "Correctable", "chained"),
        review(4, "billing_provider_npi_num", "NPI7", "Source Error", "7"),
    ]
    reviews = make_df(spark, tables.QUARANTINE_REVIEWS, decisions)

    with stop_when_writing(warehouse, stopped_at):
        repair.reprocess_quarantine(spark, warehouse.root, reviews)
    outcomes = repair.reprocess_quarantine(spark, warehouse.root, reviews)

    assert collect_sorted_rows(outcomes.select("outcome")) == [
        ("ESCALATED",),
        ("RETAINED",),
    ]
    staged = warehouse.read(tables.CLAIMS_STAGE).select(*tables.CLAIM_COLUMNS)
    assert (
        collect_sorted_rows(staged)
        == [(ANN, BOB, "J1100", date(2019, 3, 1), 12, 20, 100)] * 3
    )
    assert warehouse.read_partition(tables.QUARANTINE, load.id).count() == 2
    assert warehouse.read(tables.QUARANTINE).count() == 2 + len(invalid_rows)


def test_quality_gate_passes_valid_rows_unchanged_and_supports_waivers(
    spark, warehouse
):
    valid_rows = [
        claim(code=" j1100", month="UNDATED", paid="N/A"),
        claim(servicing=None),
    ]
    raw = make_df(
        spark,
        tables.CLAIMS_RAW,
        [*valid_rows, claim(billing="7", code="X", paid=333_333_333)],
    )
    code_list = spark.sql("SELECT 'J1100' AS hcpcs_code")
    passed, failed = steps.run_quality_gate(
        warehouse, raw, code_list, waived=["NULL_ID"]
    )

    assert_same_result(passed, make_df(spark, tables.CLAIMS_RAW, valid_rows))
    assert (
        failed.first().failed_rules
        == "BAD_ID,UNKNOWN_CODE,PAID_OVER_CAP,REPEATED_DIGITS"
    )
    with pytest.raises(ValueError, match="NO_SUCH_RULE"):
        steps.run_quality_gate(warehouse, raw, code_list, waived=["NO_SUCH_RULE"])
