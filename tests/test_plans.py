"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from claimyard.operators.lookup import BROADCAST_LIMIT_SETTING
from claimyard.plans import refresh
from claimyard.plans.layers import Layers
from claimyard.queries.catalog import QUERIES
from claimyard.queries.definitions import render_definition
from claimyard.queries.spending import LARGE_STATES_SELECTION
from claimyard.sources import tables
from tests.builders import make_arrow_table, claim, provider, review, write_sources
from tests.compare import get_query_plan, collect_sorted_rows

_JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "name",
    [
        "approx_peer_quantiles",
        "constraint_violations",
        "file_layout_check",
        "incident_diagnosis",
        "layer_reconciliation",
        "monthly_spend_by_category_state",
        "overview_kpis",
        "provider_names_sanitized",
        "provider_search",
        "role_paid_summary",
        "star_view",
        "top_offenders",
    ],
)
def test_plan_uses_only_equi_joins_and_jit_compilable_code(
    spark, configure, data_dir, name
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.codegen.hugeMethodLimit", 65535)
    result = QUERIES[name](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", get_query_plan(result)
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(result, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < _JIT_METHOD_SIZE_LIMIT


def test_scans_prune_unused_columns(spark, data_dir):
    plan = get_query_plan(QUERIES["top_unmatched_ids"](spark, data_dir))
    column_counts = [
        schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(column_counts) == [2, 5]


def test_year_filter_is_pushed_down(spark, data_dir, warehouse):
    query = QUERIES["suspicious_providers"]
    assert "StringStartsWith(claim_from_month,2018-)" in get_query_plan(
        query(spark, data_dir)
    )
    warehouse.replace(tables.CLAIMS_TYPED, Layers(spark, data_dir).typed_of_year(2018))
    assert re.search(
        "PartitionFilters: .*2018-01-01", get_query_plan(query(spark, warehouse.root))
    )


@pytest.mark.parametrize(
    "name", ["top_providers", "top_codes_per_provider", "state_distribution"]
)
def test_top_n_and_deduplication_apply_group_limit_before_shuffle(
    spark, data_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert plan.count(", Partial\n") == plan.count(", Final\n") > 0


@pytest.mark.parametrize(
    "name", ["top_unmatched_ids", "top_offenders", "percentile_report"]
)
def test_global_top_n_avoids_single_partition_sort(spark, data_dir, name):
    assert "TakeOrderedAndProject" in get_query_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize("name", ["sliced_overview", "hcpcs_detail", "category_trend"])
def test_selection_month_range_is_pushed_down(spark, configure, data_dir, name):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_query_plan(QUERIES[name](spark, data_dir, LARGE_STATES_SELECTION))
    assert "GreaterThanOrEqual(claim_from_month,2021-01)" in plan
    assert "LessThanOrEqual(claim_from_month,2023-12)" in plan


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every write and checkpoint, the library's ways to trigger execution."""
    plans, dataframe_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_query_plan(df)) or action(df)

    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(with_plan_capture(dataframe_class.write.fget)),
    )
    monkeypatch.setattr(
        dataframe_class, "checkpoint", with_plan_capture(dataframe_class.checkpoint)
    )
    return plans


@pytest.fixture
def sources(tmp_path) -> str:
    claims = [
        claim(month=month) for month in ("2018-03", "2018-03", "2019-03", "03-2019")
    ]
    return write_sources(
        tmp_path / "sources", [*claims, claim(code="T1019"), claim(code=None)]
    )


def test_monthly_tables_share_one_shuffle_and_preserve_per_month_descriptions(
    spark, sources, warehouse, executed_plans
):
    description_expr = "if(hcpcs_code = 'J1100', string(year(claim_month)), 'Care')"
    fact = Layers(spark, sources).fact.withColumn(
        "hcpcs_description", expr(description_expr)
    )
    warehouse.replace(tables.SPENDING_FACT, fact)
    executed_plans.clear()
    refresh.refresh_monthly_tables(spark, warehouse.root)

    shuffles = re.findall(r"(\w+)partitioning\(claim_month", "\n".join(executed_plans))
    assert set(shuffles) == {"range"}
    totals = warehouse.read(tables.HCPCS_MONTHLY).select(
        "hcpcs_description", "total_paid"
    )
    assert collect_sorted_rows(totals) == [("2018", 200), ("2019", 100), ("Care", 100)]


def test_analytics_refresh_avoids_shuffle_at_provider_month_grain(
    spark, sources, executed_plans
):
    refresh.refresh_analytics(spark, sources)
    provider_month_shuffle = r"\) Exchange\nInput (?=.*claim_month).*provider_npi"
    assert not re.search(provider_month_shuffle, "\n".join(executed_plans))


def _assert_descriptions_joined_after_sort(plans: list[str], builds: int) -> None:
    enrichment_plans = [
        plan for plan in plans if "Join" in plan and "billing_provider_name" in plan
    ]
    sort_inputs = re.findall(
        r"\) Sort\nInput (.*total_paid.*)", "\n".join(enrichment_plans)
    )
    assert len(enrichment_plans) == builds <= len(sort_inputs)
    assert not [columns for columns in sort_inputs if "description" in columns]


def test_month_rebuild_sorts_before_joining_descriptions(
    spark, sources, executed_plans
):
    reviews = [review(1, "claim_from_month", "03-2019", "Correctable", "2019-03")]
    table = tables.QUARANTINE_REVIEWS
    pq.write_table(make_arrow_table(table, reviews), table.path(sources))
    QUERIES["fact_rebuild_after_reprocess"](spark, sources)
    _assert_descriptions_joined_after_sort(executed_plans, builds=2)


def test_full_refresh_sorts_before_joining_descriptions(spark, sources, executed_plans):
    QUERIES["warehouse_full_refresh"](spark, sources)
    _assert_descriptions_joined_after_sort(executed_plans, builds=1)


def test_month_reload_sorts_before_joining_descriptions(spark, sources, executed_plans):
    table = tables.CLAIMS_RESTATED
    pq.write_table(
        make_arrow_table(table, [claim(paid=1), claim(paid=2)]), table.path(sources)
    )
    QUERIES["claims_period_reload"](spark, sources)
    _assert_descriptions_joined_after_sort(executed_plans, builds=2)


@pytest.mark.parametrize("limit", [10_000, 10**9])
def test_fact_build_sorts_before_joining_descriptions_regardless_of_broadcast_limit(
    spark, configure, tmp_path, executed_plans, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    claims = [claim(str(n * 7 % 500), str(n % 500)) for n in range(1000)]
    source_dir = write_sources(tmp_path, claims, [provider(str(n)) for n in range(500)])
    (file,) = QUERIES["spending_fact"](spark, source_dir).inputFiles()
    _assert_descriptions_joined_after_sort(executed_plans, builds=1)
    billing_npis = pq.read_table(file)["billing_provider_npi"].to_pylist()
    assert billing_npis == [f"{n // 2:010d}" for n in range(1000)]


def _read_billing_npis_per_file(warehouse_dir: str) -> list[list[str]]:
    files = Path(tables.SPENDING_FACT.path(warehouse_dir)).glob("*/*.parquet")
    return sorted(
        pq.read_table(file)["billing_provider_npi"].to_pylist() for file in files
    )


def _assert_files_sorted_and_balanced(
    warehouse_dir: str, row_count: int, rows_per_task: int
) -> None:
    npis_per_file = _read_billing_npis_per_file(warehouse_dir)
    billing_npis = [npi for file_npis in npis_per_file for npi in file_npis]
    assert len(billing_npis) == row_count and billing_npis == sorted(billing_npis)
    assert max(map(len, npis_per_file)) < 1.5 * rows_per_task
