"""Tests for reports on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from claimyard.operators import (
    fact,
    incident,
    integrity,
    peers,
    profiles,
    spending,
    staging,
    trends,
)
from claimyard.operators.calendar import build_date_dimension
from claimyard.operators.fact import Enricher, Selection
from claimyard.sources import tables
from tests.builders import (
    ANN,
    BOB,
    CLINIC,
    STRANGER,
    claim,
    make_claims_df,
    make_provider_dimension,
    make_df,
    provider,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def test_calendar_weekdays_start_on_sunday_and_weeks_are_iso(spark):
    days = {row.date_key: row for row in build_date_dimension(spark).collect()}
    assert len(days) == 3652
    assert days[date(2024, 1, 7)].day_of_week == 1
    assert days[date(2021, 1, 1)].week_of_year == 53
    labels = (
        "202103",
        "2021-03",
        "2021-03-05",
        "Mar 2021",
        "March",
        "Friday",
        "2021-Q1",
    )
    assert days[date(2021, 3, 5)][7:] == labels


def test_percentiles_ignore_reversals_and_rank_ties_equally(spark):
    totals = {ANN: 10, BOB: 20, CLINIC: 20, STRANGER: 30}
    rows = [
        claim(npi, None, paid=paid) for npi, paid in [*totals.items(), (STRANGER, -40)]
    ]
    summary = peers.build_role_summary(
        make_claims_df(spark, rows),
        make_provider_dimension(spark, map(provider, totals)),
    )
    ranks = peers.compute_role_percentiles(summary).drop(
        "provider_role", "entity_type_code"
    )
    tied = (20, 1 / 3, 1 / 3)
    expected = [
        (ANN, 10, 1.0, 0.0),
        (BOB, *tied),
        (CLINIC, *tied),
        (STRANGER, 30, 0.0, 1.0),
    ]
    assert_same_rows(collect_sorted_rows(ranks), expected)


def test_missing_month_counts_as_zero(spark):
    claims = make_claims_df(
        spark, [claim(month="2020-01", paid=100), claim(month="2020-03", paid=70)]
    )
    changes = trends.compute_period_changes(claims, "hcpcs_code").orderBy("claim_month")
    assert [row.paid_mom for row in changes.collect()] == [100, -100, 70]


@pytest.mark.parametrize(
    ("counts", "last_status"),
    [
        ([100] * 19 + [1000], "SPIKE"),
        ([100] * 19 + [1], "DROP"),
        ([5], "NORMAL"),
        ([5] * 12, "NORMAL"),
        # With mean 10 and standard deviation 1, the last month is exactly on the threshold.
        ([9] * 6 + [11] * 3 + [10] * 9 + [13], "NORMAL"),
    ],
)
def test_only_months_beyond_three_standard_deviations_are_anomalies(
    spark, counts, last_status
):
    monthly = spark.createDataFrame(
        list(enumerate(counts)), "step int, rows bigint"
    ).selectExpr(
        "add_months(DATE '2020-01-01', step) AS claim_month",
        "rows AS servicing_unknown_rows",
    )
    statuses = [
        row.anomaly_status
        for row in sorted(integrity.detect_count_anomalies(monthly).collect())
    ]
    assert statuses == ["NORMAL"] * (len(counts) - 1) + [last_status]


@pytest.mark.parametrize(("threshold", "verdict"), [(2, "Complete"), (3, "Incomplete")])
def test_latest_month_is_complete_when_row_count_meets_threshold(
    spark, threshold, verdict
):
    claims = make_claims_df(
        spark, [claim(month="2020-01")] * 5 + [claim(month="2020-02")] * 2
    )
    actual = collect_sorted_rows(
        trends.check_latest_month_completeness(claims, threshold)
    )
    assert actual == [(date(2020, 2, 1), 2, f"Latest Month {verdict}")]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), {ANN: 3, CLINIC: 4, None: 8}),
        (Selection("Servicing", states=["TX"]), {BOB: 11}),
        (Selection(npis=[ANN], categories=["OP"]), {ANN: 2}),
        (
            Selection(first_month=date(2020, 1, 1), last_month=date(2020, 1, 1)),
            {CLINIC: 4},
        ),
        (Selection(states=[]), {}),
    ],
)
def test_filters_select_same_rows_before_and_after_enrichment(
    spark, selection, expected
):
    rows = [
        claim(paid=1),
        claim(code="T1019", paid=2),
        claim(CLINIC, STRANGER, month="2020-01", paid=4),
        claim(None, paid=8),
    ]
    claims = make_claims_df(spark, rows)
    providers = make_provider_dimension(spark)
    filtered_fact = fact.filter_fact(Enricher(providers)(claims), selection)
    for totals in (
        spending.compute_selected_provider_totals(claims, providers, selection),
        spending.compute_totals(filtered_fact, "npi"),
    ):
        assert dict(totals.select("npi", "total_paid").collect()) == expected


def test_search_terms_are_matched_literally_and_deduplicated(spark):
    search_terms = ["orley c", "orley c", BOB, "A_N", "%", "' OR true --"]
    matches = profiles.search(make_provider_dimension(spark), search_terms).select(
        "search_text", "npi"
    )
    assert_same_rows(collect_sorted_rows(matches), [("orley c", CLINIC), (BOB, BOB)])
    assert profiles.search(make_provider_dimension(spark), []).isEmpty()


def test_incident_checks_work_for_any_year(spark):
    amounts = (5, 200_000_000, 6_549_333_333_268)
    claims = make_claims_df(
        spark, [claim(month="2021-06", paid=paid) for paid in amounts]
    )
    flagged_rows = incident.filter_by_symptom(claims, "over_100m", 2021).collect()
    assert [row.total_paid for row in flagged_rows] == [6_549_333_333_268, 200_000_000]
    assert incident.diagnose(claims).isEmpty()
    assert incident.diagnose(incident.purge(claims, 2021), 2021).isEmpty()


def test_cast_claims_preserves_cents_with_paid_scale(spark):
    raw = make_df(spark, tables.CLAIMS_RAW, [claim(paid="12.505"), claim(paid="1e-2")])
    typed = staging.cast_claims(raw, paid_scale=2)
    assert collect_sorted_rows(typed.select("total_paid")) == [
        (Decimal("0.01"),),
        (Decimal("12.51"),),
    ]


@pytest.mark.parametrize(("active_only", "expected"), [(False, 50.0), (True, 100.0)])
def test_providers_without_claims_are_counted_unless_active_only(
    spark, active_only, expected
):
    claims = make_claims_df(spark, [claim()])
    providers = make_provider_dimension(spark)
    measures = spending.compute_per_provider_measures(
        claims, providers, "provider_type", active_only
    )
    paid_by_type = dict(measures.select("provider_type", "paid_per_provider").collect())
    assert paid_by_type == {"Individual": expected, "Organization": None}
