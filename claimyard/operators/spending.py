"""Spending measures by category, state, code and selection.

``claims`` are typed rows with a ``service_category``, such as the stored fact table. Reports that
need provider attributes aggregate by provider before joining, which keeps the join small and
avoids skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from claimyard.concurrency import run_concurrently
from claimyard.functions.measures import (
    PAID_PER_CLAIM,
    TOTALS,
    safe_divide,
    sum_measure,
)
from claimyard.functions.places import is_contiguous_state
from claimyard.functions.sql import to_aliased_columns, over
from claimyard.operators.codes import with_code_family, with_description
from claimyard.operators.fact import PROVIDER_ATTRIBUTES, Enricher, Selection
from claimyard.operators.ranking import top_per_group
from claimyard.operators.roles import (
    ID_COLUMNS,
    MEASURES,
    ROLES,
    unpivot_roles,
    condense,
    condense_payments,
    role_column,
)
from claimyard.sources.scratch import checkpoint_as_table

ALL = "ALL"

_UNKNOWN_STATE = "UNKNOWN"
_REPORTED_CATEGORIES = ("OP", "RX", "OTHER")
_YEAR = "year(claim_month) AS year"


def compute_totals(claims: DataFrame, *keys: str, **extra_aggs: str) -> DataFrame:
    """Sum paid amount, claims and patients by ``keys``, plus any extra ``name=sql`` aggregates."""
    return claims.groupBy(*keys).agg(*to_aliased_columns(**TOTALS, **extra_aggs))


def compute_core_measures(claims: DataFrame, *keys: str) -> DataFrame:
    """Compute the three totals and the paid amount per claim, grouped by ``keys``."""
    return compute_totals(claims, *keys).selectExpr(
        "*", f"{PAID_PER_CLAIM} AS paid_per_claim"
    )


def with_billing_state(aggregated: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``billing_provider_state`` to a table pre-aggregated to few rows per billing provider."""
    states = providers.select(
        *to_aliased_columns(
            billing_provider_npi="npi", billing_provider_state="provider_state_us"
        )
    )
    return aggregated.join(states, "billing_provider_npi", "left")


def aggregate_by_biller_with_state(
    claims: DataFrame, providers: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate claims by ``keys`` and billing provider, then add the provider's state."""
    return with_billing_state(
        condense(claims, *keys, "billing_provider_npi"), providers
    )


def compute_category_measures(claims: DataFrame, *keys: str) -> DataFrame:
    """Pivot claim counts and paid amounts by service category, grouped by ``keys``."""
    agg_exprs = {
        f"{category.lower()}_{name}": sum_measure(
            measure, where=f"service_category = '{category}'"
        )
        for name, measure in (("claims", "total_claim_lines"), ("paid", "total_paid"))
        for category in _REPORTED_CATEGORIES
    }
    return (
        condense(claims, *keys, "service_category")
        .groupBy(*keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )


def count_by_category(claims: DataFrame) -> DataFrame:
    """Count the rows in each service category."""
    return claims.groupBy("service_category").agg(
        *to_aliased_columns(fact_rows="count(*)")
    )


def with_paid_share(totals: DataFrame, *partition_by: str) -> DataFrame:
    """Add each row's ``paid_share`` of its group; expects one row per group and category."""
    share_expr = safe_divide("total_paid", f"sum(total_paid) {over(partition_by)}")
    return totals.selectExpr("*", f"{share_expr} AS paid_share")


def category_mix(
    claims: DataFrame, category_col: str = "service_category"
) -> DataFrame:
    """Compute row count, totals, paid per claim and share of annual spend by year and category."""
    totals = compute_totals(
        claims.selectExpr("*", _YEAR), "year", category_col, fact_rows="count(*)"
    )
    per_claim_expr = f"{PAID_PER_CLAIM} AS paid_per_claim"
    measures = totals.selectExpr(
        "year", category_col, "fact_rows", *TOTALS, per_claim_expr
    )
    return with_paid_share(measures, "year")


def compute_code_measures(claims: DataFrame, *keys: str) -> DataFrame:
    """Compute distinct codes billed and paid amount per code by ``keys``; null counts as a code."""
    agg_exprs = to_aliased_columns(
        total_paid="sum(total_paid)",
        distinct_codes="count(*)",
        paid_per_code=safe_divide("sum(total_paid)", "count(*)"),
    )
    return condense(claims, *keys, "hcpcs_code").groupBy(*keys).agg(*agg_exprs)


def build_code_detail(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the description, family and core measures for each billed code."""
    enriched = with_code_family(
        with_description(compute_core_measures(claims, "hcpcs_code"), codes)
    )
    return enriched.select(
        "hcpcs_code", "description", "code_family", *TOTALS, "paid_per_claim"
    )


def top_code_families(claims: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` code families by paid amount for each year; ties share a rank."""
    per_code = condense(claims.selectExpr("*", _YEAR), "year", "hcpcs_code")
    per_family = condense(with_code_family(per_code), "year", "code_family")
    paid_totals = per_family.select("year", "code_family", "total_paid").filter(
        "total_paid IS NOT NULL"
    )
    return top_per_group(
        paid_totals, ["year"], ["total_paid DESC"], n, "paid_rank", with_ties=True
    )


def compute_per_provider_measures(
    claims: DataFrame,
    providers: DataFrame,
    group_col: str = "provider_state_us",
    active_only: bool = False,
) -> DataFrame:
    """Compute provider counts, totals and per-provider averages, grouped by a provider attribute.

    The denominator is all registered providers, or with ``active_only``, those that billed claims.
    """
    denominator = "active_providers" if active_only else "distinct_providers"
    billing_totals = condense(claims, "billing_provider_npi").selectExpr(
        "billing_provider_npi AS npi", *MEASURES, "true AS active"
    )
    count_exprs = {
        "distinct_providers": "count(*)",
        "active_providers": "count(active)",
    }
    avg_exprs = {
        f"{total.removeprefix('total_')}_per_provider": safe_divide(total, denominator)
        for total in TOTALS
    }
    totals = compute_totals(
        providers.select("npi", group_col).join(billing_totals, "npi", "left"),
        group_col,
        **count_exprs,
    )
    return totals.select(
        group_col, *count_exprs, *TOTALS, *to_aliased_columns(**avg_exprs)
    )


def compute_contiguous_state_spend(
    claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Sum the paid amount by role and provider state for the 48 contiguous states."""
    states = providers.selectExpr("npi", "provider_state_us AS state")
    return (
        compute_role_totals(claims)
        .join(states.filter(is_contiguous_state("state")), "npi")
        .groupBy("provider_role", "state")
        .agg(*to_aliased_columns(total_paid="sum(total_paid)"))
    )


def compute_role_totals(claims: DataFrame, payments_only: bool = False) -> DataFrame:
    """Compute the three totals by role and non-null NPI.

    Rows are pre-aggregated by provider pair, so unpivoting the roles only doubles the aggregates.
    """
    pair_totals = (condense_payments if payments_only else condense)(
        claims, *ID_COLUMNS
    )
    return compute_totals(unpivot_roles(pair_totals, *MEASURES), "provider_role", "npi")


def compute_selected_provider_totals(
    claims: DataFrame, providers: DataFrame, selection: Selection
) -> DataFrame:
    """Compute totals for each provider that matches a dashboard selection."""
    filtered = selection.before_enrichment(claims)
    per_npi = compute_totals(
        filtered.withColumnRenamed(role_column(selection.role), "npi"), "npi"
    )
    attributes = {
        f"provider_{name}": source for name, source in PROVIDER_ATTRIBUTES.items()
    }
    enriched = per_npi.join(
        providers.select("npi", *to_aliased_columns(**attributes)), "npi", "left"
    )
    return selection.after_enrichment(enriched).select("npi", *attributes, *TOTALS)


def aggregate_partial_cube(
    rows: DataFrame,
    fixed_keys: Sequence[str],
    cube_keys: Sequence[str],
    **agg_exprs: str,
) -> DataFrame:
    """Aggregate by ``fixed_keys`` and every subset of ``cube_keys``; rolled-up keys are set to ALL.

    The ``cube_keys`` columns must be non-null strings.
    """
    subsets = [
        list(keys)
        for size in range(len(cube_keys) + 1)
        for keys in combinations(cube_keys, size)
    ]
    grouped = rows.groupingSets(
        [[*fixed_keys, *keys] for keys in subsets], *fixed_keys, *cube_keys
    )
    return grouped.agg(*to_aliased_columns(**agg_exprs)).fillna(ALL, list(cube_keys))


def _build_spend_cube(enriched: DataFrame) -> DataFrame:
    state_exprs = {
        role: f"coalesce({role_column(role, 'state')}, '{_UNKNOWN_STATE}')"
        for role in ROLES
    }
    keys = ["year", "service_category", "hcpcs_code"]
    per_code = condense(
        enriched.select("*", *to_aliased_columns(**state_exprs)), *keys, *ROLES
    )
    per_code = per_code.unpivot(
        [*keys, *MEASURES], list(ROLES), "provider_role", "state"
    )
    per_code = aggregate_partial_cube(
        per_code,
        ["provider_role", "service_category", "hcpcs_code"],
        ["year", "state"],
        **TOTALS,
    )
    agg_exprs = {name: sum_measure(name) for name in TOTALS} | {
        "distinct_codes": "count(*)"
    }
    return aggregate_partial_cube(
        per_code, ["provider_role", "year", "state"], ["service_category"], **agg_exprs
    )


def _build_provider_cube(claims: DataFrame, providers: DataFrame) -> DataFrame:
    dimensions = ["year", "service_category"]
    states = providers.selectExpr(
        "npi", f"coalesce(provider_state_us, '{_UNKNOWN_STATE}') AS state"
    )
    active = unpivot_roles(claims, *dimensions).distinct().join(states, "npi")
    active = aggregate_partial_cube(
        active, ["provider_role", "state", "npi"], dimensions, parts="count(*)"
    )
    return aggregate_partial_cube(
        active, ["provider_role", *dimensions], ["state"], active_providers="count(*)"
    )


def build_overview_cube(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts by role, year, state and category.

    A plain cube with two distinct counts would replicate each claim 48 times. Because each code has
    one category and each provider one state, distinct code counts are additive across categories
    and distinct provider counts across states. The remaining dimensions are expanded on
    pre-aggregated rows.
    """
    keys = ["provider_role", "year", "state", "service_category"]
    with_year = claims.selectExpr("*", "string(year(claim_month)) AS year")
    aggregated = condense(
        with_year, "year", "service_category", "hcpcs_code", *ID_COLUMNS
    )
    pair_totals, enricher = run_concurrently(
        claims.sparkSession,
        lambda: checkpoint_as_table(aggregated),
        lambda: Enricher(providers, attributes=["state"]),
    )
    provider_cube = _build_provider_cube(pair_totals, enricher.providers.rows)
    return (
        _build_spend_cube(enricher(pair_totals))
        .join(provider_cube, keys, "left")
        .selectExpr(
            *keys,
            *TOTALS,
            "coalesce(active_providers, 0) AS active_providers",
            "distinct_codes",
            f"{safe_divide('total_paid', 'distinct_codes')} AS paid_per_code",
        )
    )
