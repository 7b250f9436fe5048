"""Test dashboard reports against hand-calculated results for seven synthetic claims."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest

from claimyard.operators import spending
from claimyard.operators.fact import Selection
from claimyard.queries.catalog import QUERIES
from tests.builders import (
    ANN,
    BOB,
    CLINIC,
    STRANGER,
    claim,
    make_claims_df,
    provider,
    write_sources,
)
from tests.compare import assert_same_rows, collect_sorted_rows

_FAMILY_MEDICINE_TAXONOMY = "207Q00000X"
_REGISTRY = [
    provider(ANN, healthcare_provider_taxonomy_code_1=_FAMILY_MEDICINE_TAXONOMY),
    provider(
        BOB,
        "BOB",
        state="TX",
        healthcare_provider_taxonomy_code_1=_FAMILY_MEDICINE_TAXONOMY,
    ),
    provider(CLINIC, None, None, "ORLEY CLINIC", "2", "NY"),
]
# Each claim has 12 patients and 20 claim lines. Only J1100 is in the HCPCS reference table.
_CLAIMS = [
    claim(ANN, BOB, "J1100", "2019-12", paid=100),
    claim(ANN, BOB, "J1100", "2019-12", paid=200),
    claim(ANN, "A000000001", "T1019", "2020-01", paid=100),
    claim(BOB, STRANGER, "J1100", "2020-01", paid=600),
    claim(CLINIC, CLINIC, "J1100", "2020-12", paid=-60),
    claim(STRANGER, STRANGER, None, "2020-12", paid=30),
    claim(STRANGER, None, None, "2020-01", paid=None),
]
_DECEMBER = date(2019, 12, 1)
_JANUARY = date(2020, 1, 1)
_LATEST = date(2020, 12, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    source_dir = write_sources(tmp_path_factory.mktemp("example"), _CLAIMS, _REGISTRY)
    return lambda name, *options: QUERIES[name](spark, source_dir, *options)


def test_overview_kpis(report):
    cube = {row[:4]: row[4:] for row in report("overview_kpis").collect()}
    assert cube["Billing", "ALL", "ALL", "ALL"] == (970, 140, 84, 3, 3, 970 / 3)
    assert cube["Billing", "2020", "CA", "ALL"] == (100, 20, 12, 1, 1, 100)
    assert cube["Servicing", "ALL", "ALL", "RX"] == (840, 80, 48, 2, 1, 840)
    assert cube["Servicing", "2020", "UNKNOWN", "ALL"] == (730, 80, 48, 0, 3, 730 / 3)
    assert ("Billing", "2019", "TX", "ALL") not in cube


def test_integrity_scorecard_and_score(report):
    scorecard = (7, 3, 2, 2, 1, 3 / 7, 2 / 7, 2 / 7, 1)
    assert_same_rows(collect_sorted_rows(report("integrity_scorecard")), [scorecard])
    assert_same_rows(
        collect_sorted_rows(report("integrity_score")),
        [(3 / 7, 0.0, 0.0, 1 / 7, 600 / 7)],
    )


def test_invalid_npi_trend(report):
    daily_counts = {row[0]: row[1:] for row in report("invalid_npi_trend").collect()}
    assert (min(daily_counts), max(daily_counts), len(daily_counts)) == (
        _DECEMBER,
        _LATEST,
        367,
    )
    assert {d: n for d, n in daily_counts.items() if any(n)} == {
        _JANUARY: (1, 1, 2),
        _LATEST: (1, 1, 2),
    }


def test_invalid_rate_anomalies(report):
    mean, stddev = 7 / 18, sqrt(39) / 18
    expected = [
        (_DECEMBER, 2, 0, 0.0, None, mean, stddev, -7 / sqrt(39), False),
        (_JANUARY, 3, 2, 2 / 3, None, mean, stddev, 5 / sqrt(39), False),
        (_LATEST, 2, 1, 0.5, 1, mean, stddev, 2 / sqrt(39), False),
    ]
    assert_same_rows(collect_sorted_rows(report("invalid_rate_anomalies")), expected)


def test_provider_profile(report):
    ann = ("ANN ORLEY", "Individual", _FAMILY_MEDICINE_TAXONOMY, "CA", "VALID")
    bob = ("BOB ORLEY", "Individual", _FAMILY_MEDICINE_TAXONOMY, "TX", "VALID")
    clinic = (
        "ORLEY CLINIC",
        "Organization",
        None,
        "NY",
        "VALID",
        -60,
        20,
        12,
        1,
        12.0,
        -3.0,
    )
    expected = [
        ("Billing", ANN, *ann, 400, 60, 36, 2, 18.0, 400 / 60, 0.0, "Low Risk"),
        ("Billing", BOB, *bob, 600, 20, 12, 1, 12.0, 30.0, 1.0, "High Risk"),
        ("Servicing", BOB, *bob, 300, 40, 24, 1, 24.0, 7.5, 0.0, "Low Risk"),
        *((role, CLINIC, *clinic, None, None) for role in ("Billing", "Servicing")),
    ]
    assert_same_rows(collect_sorted_rows(report("provider_profile")), expected)


def test_top_provider_drillthrough(report):
    rows_by_key = {
        row[:2]: row for row in report("top_provider_drillthrough").collect()
    }
    top_code = ("J1100", "Injection")
    assert {key: (row.paid_rank, *row[13:]) for key, row in rows_by_key.items()} == {
        ("Billing", BOB): (1, "High Risk", *top_code, 600, False, False, False),
        ("Billing", ANN): (2, "Low Risk", *top_code, 300, False, False, False),
        ("Servicing", BOB): (1, "Low Risk", *top_code, 300, False, False, False),
        ("Billing", CLINIC): (1, None, *top_code, -60, True, False, False),
        ("Servicing", CLINIC): (1, None, *top_code, -60, True, False, False),
    }


def test_top_offenders(report):
    assert collect_sorted_rows(report("top_offenders")) == [(1, STRANGER, 2, 2, 2)]


def test_paid_running_totals(report):
    totals = {row[:2]: row[2:] for row in report("paid_running_totals").collect()}
    assert len(totals) == 13 + 12 + 1 + 12
    assert totals[ANN, _DECEMBER] == (300, 300, 300)
    assert totals[ANN, _JANUARY] == (100, 400, 100)
    assert totals[ANN, date(2020, 11, 1)] == (0, 400, 100)
    assert totals[ANN, _LATEST] == (0, 100, 100)
    assert totals[STRANGER, _JANUARY] == (0, 0, 0)


def test_taxonomy_mix_deviation(report):
    # Drugs account for 90% of the specialty's payments, 75% of Ann's and 100% of Bob's.
    expected = [
        (ANN, _FAMILY_MEDICINE_TAXONOMY, 400, 2, 0.15),
        (BOB, _FAMILY_MEDICINE_TAXONOMY, 600, 2, 0.1),
    ]
    assert_same_rows(collect_sorted_rows(report("taxonomy_mix_deviation")), expected)


def test_paid_per_claim_outliers(report):
    stddev = sqrt((4**2 + 18.5**2 + 14.5**2) / 2)
    expected = [
        ("J1100", ANN, 7.5, 3, 11.5, -4 / stddev, False),
        ("J1100", BOB, 30.0, 3, 11.5, 18.5 / stddev, False),
        ("J1100", CLINIC, -3.0, 3, 11.5, -14.5 / stddev, False),
        ("T1019", ANN, 5.0, 1, 5.0, None, False),
    ]
    assert_same_rows(collect_sorted_rows(report("paid_per_claim_outliers")), expected)


def test_constraint_violations(report):
    assert {row[0]: row[1:] for row in report("constraint_violations").collect()} == {
        "pk_provider": (3, 0),
        "pk_hcpcs": (1, 0),
        "fk_billing": (7, 2),
        "fk_servicing": (7, 3),
        "fk_hcpcs": (7, 1),
        "fact_grain": (7, 2),
    }


def test_trend_keeps_last_selected_month_when_later_data_exists(report):
    for selection in (Selection(last_month=_JANUARY), Selection(states=["CA", "TX"])):
        trend_df = report("full_month_trend", selection).select(
            "claim_month", "total_paid"
        )
        assert dict(trend_df.collect()) == {_DECEMBER: 300, _JANUARY: 700}


def test_reports_apply_selection_filters_consistently(report):
    texas_servicing = Selection("Servicing", first_month=_DECEMBER, states=["TX"])
    for name in ("hcpcs_detail", "top_code_families", "category_mix", "top_providers"):
        assert {row.total_paid for row in report(name, texas_servicing).collect()} == {
            300
        }


@pytest.mark.parametrize("ansi", [True, False])
def test_count_totals_saturate_at_max_bigint_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    max_bigint = 2**63 - 1
    rows = [
        claim(lines=str(max_bigint)),
        claim(lines="1"),
        claim(servicing=CLINIC, lines="1"),
    ]
    rows.append(claim(STRANGER, None, lines=str(max_bigint - 1)))
    totals_df = spending.compute_role_totals(make_claims_df(spark, rows)).select(
        "npi", "total_claims"
    )
    assert dict(totals_df.collect()) == {
        ANN: max_bigint,
        BOB: max_bigint,
        CLINIC: 1,
        STRANGER: max_bigint - 1,
    }
