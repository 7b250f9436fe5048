"""Tests for estimates, forecasts and clustering against exact results and invariants."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest

from claimyard.operators import estimates, forecast, segments
from claimyard.queries.catalog import QUERIES
from claimyard.queries.definitions import render_definition
from tests.builders import claim, make_claims_df
from tests.compare import connect


def _query_exact_result(
    name: str, data_dir: str, query: str = "FROM result"
) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(
            f"WITH result AS ({render_definition(name)}) {query}"
        ).fetchall()


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    claims = spark.range(400_000).selectExpr(
        "add_months(DATE '2020-01-01', int(id % 3)) AS claim_month",
        "'RX' AS service_category",
        "string(id % 100000) AS billing_provider_npi",
        "string(NULL) AS servicing_provider_npi",
        "'' AS hcpcs_code",
    )
    for row in estimates.estimate_distinct_counts(claims).collect():
        assert row[3:] == (pytest.approx(100_000, rel=0.05), 0, 1)


def _month_at_offset(offset: int) -> date:
    """Return the first day of the month `offset` months after May 2019."""
    years, month = divmod(offset + 4, 12)
    return date(2019 + years, month + 1, 1)


def _collect_forecasts(
    spark, series: dict[str, dict[int, object]], latest_offset: int
) -> dict[tuple, tuple]:
    rows = [
        claim(code=code, month=f"{_month_at_offset(offset):%Y-%m}", paid=paid)
        for code, amounts in (series | {"": {0: 1}, "LATE": {latest_offset: 1}}).items()
        for offset, paid in amounts.items()
    ]
    return {
        row[:2]: row[2:]
        for row in forecast.forecast_spend(make_claims_df(spark, rows)).collect()
    }


def test_forecast_matches_least_squares_fit(spark):
    rng, num_months = random.Random(17), 31
    series = {
        "DENSE": {offset: rng.randint(-500, 9000) for offset in range(num_months)},
        "SPARSE": {3: 800, 29: 50},
        "FADING": {offset: 3000 - 100 * offset for offset in range(num_months)},
        "UNPAID": {5: None},
    }
    design_matrix = np.array(
        [[offset, *np.eye(12)[offset % 12]] for offset in range(num_months + 12)]
    )
    expected = {}
    for code, amounts in series.items():
        paid = np.array(
            [amounts.get(offset) or 0 for offset in range(num_months)], dtype=float
        )
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix[:num_months], paid, rcond=None)[0]
        )
        rmse = math.sqrt(np.mean((paid - fitted[:num_months]) ** 2))
        for offset in range(num_months, num_months + 12):
            prediction = fitted[offset] if fitted[offset] >= 0.01 else 0
            expected[code, _month_at_offset(offset)] = pytest.approx(
                (prediction, rmse), abs=1e-6
            )
    assert _collect_forecasts(spark, series, num_months) == expected


def test_forecast_predicts_a_held_out_year(spark):
    rng = random.Random(19)
    observed = [
        round(
            50_000
            + 400 * offset
            + 9000 * math.sin(offset * math.pi / 6)
            + rng.gauss(0, 500)
        )
        for offset in range(60)
    ]
    forecasts = _collect_forecasts(spark, {"J1100": dict(enumerate(observed[:48]))}, 48)
    predicted = [
        forecasts["J1100", _month_at_offset(offset)][0] for offset in range(48, 60)
    ]
    assert predicted == pytest.approx(observed[48:], rel=0.03)


def test_forecast_needs_two_full_years(spark):
    assert _collect_forecasts(spark, {"J1100": {0: 5}}, 23) == {}
    assert len(_collect_forecasts(spark, {"J1100": {0: 5}}, 24)) == 12


@pytest.mark.parametrize("distinct", [0, 1, 3, 8])
def test_clustering_separates_a_few_similar_service_mixes(spark, distinct):
    mix_by_npi = {f"{i:010d}": min(i, distinct - 1) for i in range(20 * distinct)}
    rows = [
        claim(billing=npi, code=code, paid=paid)
        for npi, mix in mix_by_npi.items()
        for code, paid in (("J1100", 100_000), ("E0001", 1 + mix))
    ]
    assignments = segments.cluster_by_service_mix(make_claims_df(spark, rows)).collect()
    assert {row.segment for row in assignments} == set(range(distinct))
    assert len({(mix_by_npi[row.npi], row.segment) for row in assignments}) == distinct
