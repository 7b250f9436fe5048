"""Tests comparing each catalog query with its reference SQL definition."""

from __future__ import annotations

import pytest

from claimyard.queries.catalog import QUERIES
from claimyard.queries.definitions import render_definition
from tests.builders import write_sources
from tests.compare import assert_matches_sql

_QUERIES_WITHOUT_EXACT_RESULTS = {
    "claims_quarantine",
    "quarantine_history",
    "approx_distinct_counts",
    "approx_peer_quantiles",
    "provider_mix_segments",
}


def test_quarantine_entries_match_sql_and_share_one_load_timestamp(spark, data_dir):
    entries = QUERIES["claims_quarantine"](spark, data_dir)
    assert entries.select("load_timestamp").distinct().count() == 1
    assert_matches_sql(
        entries.drop("load_timestamp"),
        render_definition("quarantine_entries"),
        data_dir,
    )


def test_quarantine_history_matches_sql_and_has_increasing_load_timestamps(
    spark, data_dir
):
    history = QUERIES["quarantine_history"](spark, data_dir)
    load_timestamps = history.select("load_timestamp", "load_no").distinct().collect()
    assert [load_no for _, load_no in sorted(load_timestamps)] == [1, 2, 3, 4]
    assert_matches_sql(
        history.drop("load_timestamp"), render_definition("logged_loads"), data_dir
    )


def test_query_rejects_input_dir_as_output_dir(spark, data_dir):
    with pytest.raises(ValueError, match="folder that it reads"):
        QUERIES["hcpcs_dimension"](spark, data_dir, output_dir=f"file:{data_dir}/")
