"""Tests for distributed ranks and quantiles against in-memory reference results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimyard.operators import ranking
from tests.compare import assert_same_rows, collect_sorted_rows


def _make_groups() -> dict[str, list[int]]:
    rng = random.Random(5)
    heavy_tailed = [
        rng.choice((-1, 1)) * int(rng.lognormvariate(8, 5)) for _ in range(600)
    ]
    clustered = [2**60 + rng.randint(0, 50) for _ in range(100)]
    return {
        "mixed": [*heavy_tailed, *clustered, *[0] * 350],
        "single": [4],
        "equal": [9, 9, 9],
    }


@pytest.fixture
def values(spark):
    rows = [(name, value) for name, group in _make_groups().items() for value in group]
    return spark.createDataFrame(rows, "name string, value bigint")


def test_rank_counts_match_number_of_smaller_and_greater_values(values):
    expected = [
        (
            name,
            value,
            sum(v < value for v in group),
            sum(v > value for v in group),
            len(group),
        )
        for name, group in _make_groups().items()
        for value in group
    ]
    assert_same_rows(
        collect_sorted_rows(ranking.with_rank_counts(values, ["name"], "value")),
        expected,
    )


def test_quantiles_interpolate_and_skip_nulls(spark, values):
    levels = {"least": 0.0, "median": 0.5, "p83": 0.83, "most": 1.0}
    with_nulls = values.union(spark.sql("VALUES ('single', NULL), ('void', NULL)"))
    expected = [
        (name, *map(float, np.quantile(group, list(levels.values()))))
        for name, group in _make_groups().items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            ranking.exact_quantiles(with_nulls, ["name"], "value", levels)
        ),
        expected,
    )


def test_top_per_group_optionally_includes_ties(values):
    tied = values.filter("name = 'equal'")
    assert ranking.top_per_group(tied, ["name"], ["value"], 2, "n").count() == 2
    assert (
        ranking.top_per_group(tied, ["name"], ["value"], 2, "n", with_ties=True).count()
        == 3
    )
