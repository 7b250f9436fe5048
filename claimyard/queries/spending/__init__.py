"""Spending queries by month, category, state and procedure code."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.sql import literal
from claimyard.operators import dashboard, estimates, quality, spending
from claimyard.operators.fact import DEFAULT_SELECTION, Selection
from claimyard.operators.roles import SERVICING
from claimyard.plans.layers import Layers

# Outpatient and pharmacy services provided in the four largest states from 2021 to 2023.
LARGE_STATES_SELECTION = Selection(
    role=SERVICING,
    first_month=date(2021, 1, 1),
    last_month=date(2023, 12, 1),
    states=("CA", "FL", "NY", "TX"),
    categories=("OP", "RX"),
)
DASHBOARD_SELECTIONS = {"default": DEFAULT_SELECTION, "focus": LARGE_STATES_SELECTION}


def monthly_spend_by_category_state(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Aggregate monthly spending by service category and billing state.

    Billing providers that are unregistered or have no known state are grouped under a null state,
    so totals reconcile with the fact table.
    """
    layers = Layers(spark, data_dir)
    group_cols = ("claim_month", "service_category")
    biller_totals = spending.aggregate_by_biller_with_state(
        layers.claims_in(selection), layers.providers, *group_cols
    )
    return spending.compute_core_measures(
        biller_totals, *group_cols, "billing_provider_state"
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overview KPIs for every combination of the role, year, state and category slicers.

    Unset slicers are labeled ALL and missing states UNKNOWN. Every combination is precomputed
    because distinct counts are non-additive and cannot be rolled up in a dashboard.
    """
    layers = Layers(spark, data_dir)
    return spending.build_overview_cube(layers.claims, layers.providers)


def sliced_overview(
    spark: SparkSession, data_dir: str, selection: Selection = LARGE_STATES_SELECTION
) -> DataFrame:
    """Return per-provider totals for one dashboard selection.

    The selection's role determines which provider's identifier, state, type and name are used.
    """
    layers = Layers(spark, data_dir)
    # Filtering by state is cheaper after aggregation, since the totals join to providers anyway.
    claims = layers.claims_in(replace(selection, states=None))
    return spending.compute_selected_provider_totals(
        claims, layers.providers, selection
    )


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = DASHBOARD_SELECTIONS,
) -> DataFrame:
    """Build the code matrix, category mix, top-N and trend panels for each named selection.

    The trend excludes the latest month across all claims; selections ending earlier are unaffected.
    """
    layers, panel_dfs = Layers(spark, data_dir), []
    for name, selection in selections.items():
        panels = dashboard.build_panels(
            layers.claims_in(selection),
            selection.role,
            layers.providers,
            layers.codes,
            layers.latest_month,
        )
        panel_dfs.append(panels.selectExpr(f"{literal(name)} AS selection", "*"))
    return quality.union_all(panel_dfs)


def category_measures(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly claim counts and paid amounts, pivoted by the three service categories.

    A category with no values in a month is null, not 0.
    """
    return spending.compute_category_measures(
        Layers(spark, data_dir).claims_in(selection), "claim_month"
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by service category."""
    return spending.count_by_category(Layers(spark, data_dir).claims)


def category_mix(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return totals, cost per claim and share of spending by service category and year."""
    return spending.category_mix(Layers(spark, data_dir).claims_in(selection))


def per_provider_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered provider counts and per-provider paid amount, claims and patients by state.

    The denominator includes providers with no claims. Claims are attributed to their billing
    provider and excluded if that provider is unregistered.
    """
    layers = Layers(spark, data_dir)
    return spending.compute_per_provider_measures(layers.claims, layers.providers)


def per_code_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct billed code count and paid amount per code for each month."""
    return spending.compute_code_measures(Layers(spark, data_dir).claims, "claim_month")


def continental_state_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by provider state and role for a map of the 48 contiguous states."""
    layers = Layers(spark, data_dir)
    return spending.compute_contiguous_state_spend(layers.claims, layers.providers)


def hcpcs_detail(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the description, family, totals and cost per claim of each billed procedure code.

    Missing and unlisted codes are included, so totals reconcile with the fact table.
    """
    layers = Layers(spark, data_dir)
    return spending.build_code_detail(layers.claims_in(selection), layers.codes)


def top_code_families(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top ten procedure code families by paid amount for each year.

    Ties share a rank, so a year may have more than ten rows.
    """
    return spending.top_code_families(Layers(spark, data_dir).claims_in(selection))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider and code counts per month, per year and overall.

    Each period has a row per service category plus an ALL rollup. Row counts are exact.
    """
    return estimates.estimate_distinct_counts(Layers(spark, data_dir).claims)


def approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of paid amount per claim for each code.

    Used as price benchmarks. Rows with an amount and claim lines are weighted equally.
    """
    return estimates.estimate_price_quantiles(Layers(spark, data_dir).claims)
