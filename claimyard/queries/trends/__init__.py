"""Spending trend queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import spending, trends
from claimyard.operators.calendar import filter_to_calendar_range
from claimyard.operators.fact import DEFAULT_SELECTION, Selection
from claimyard.plans.layers import Layers


def _apply_selection(
    layers: Layers, selection: Selection
) -> tuple[DataFrame, date | None]:
    """Return the selected claims and the month to exclude (None if it can be derived from them)."""
    return layers.claims_in(selection), (
        None if selection == DEFAULT_SELECTION else layers.latest_month
    )


def monthly_totals(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the core measures for every month, including the latest."""
    return spending.compute_core_measures(
        Layers(spark, data_dir).claims_in(selection), "claim_month"
    )


def full_month_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly totals for full months, flagging the lowest and peak months.

    The latest month is always excluded because late-arriving claims leave its totals understated.
    """
    return trends.full_month_trend(
        *_apply_selection(Layers(spark, data_dir), selection)
    )


def latest_month_completeness(
    spark: SparkSession, data_dir: str, threshold: int = trends.COMPLETE_MONTH_ROWS
) -> DataFrame:
    """Check whether the latest month has enough rows to be considered complete."""
    return trends.check_latest_month_completeness(
        Layers(spark, data_dir).claims, threshold
    )


def calendar_rollup(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Roll up totals by year, quarter and month, with a grand total."""
    return trends.compute_calendar_rollup(Layers(spark, data_dir).claims_in(selection))


def category_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return payments and cost per claim by service category and code family for full months."""
    return trends.category_trend(*_apply_selection(Layers(spark, data_dir), selection))


def provider_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly totals by provider and role for full months.

    Unregistered identifiers are included. Months with no rows for a provider are not gap-filled.
    """
    return trends.compute_provider_trend(
        *_apply_selection(Layers(spark, data_dir), selection)
    )


def paid_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year payment changes by billing state.

    Every state has a row for every month, zero-filled where nothing was paid. Changes are
    dollar differences; only ``paid_yoy_ratio`` is a ratio.
    """
    layers = Layers(spark, data_dir)
    claims = filter_to_calendar_range(layers.claims)
    biller_totals = spending.aggregate_by_biller_with_state(
        claims, layers.providers, "claim_month"
    )
    return trends.compute_period_changes(biller_totals, "billing_provider_state")


def paid_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month and year-to-date payments by billing provider and month.

    Each provider's series is gap-filled from its first month to the latest month across all claims.
    """
    claims = filter_to_calendar_range(Layers(spark, data_dir).claims)
    return trends.compute_running_totals(claims, "billing_provider_npi")
