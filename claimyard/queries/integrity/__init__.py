"""Data quality queries for the provider IDs on claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import identifiers, integrity, lapses, profiles
from claimyard.plans.layers import Layers
from claimyard.queries.workspace import new_warehouse
from claimyard.sources import tables


def invalid_npi_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily time series of invalid billing and servicing ID counts.

    Every day from the first to the last claim month has a row, so charts need no gap filling.
    Legacy servicing IDs are not counted as invalid.
    """
    trend_df = integrity.compute_daily_trend(Layers(spark, data_dir).monthly_integrity)
    return new_warehouse(spark, data_dir, output_dir).replace(
        tables.INVALID_NPI_TREND, trend_df
    )


def invalid_npi_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly counts of unregistered servicing IDs, flagging spikes and drops.

    A month is flagged if it is more than three standard deviations from the mean. Legacy IDs are
    included in the counts, and months with a count of zero are excluded.
    """
    anomalies_df = integrity.detect_count_anomalies(
        Layers(spark, data_dir).monthly_integrity
    )
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return warehouse.replace(tables.INVALID_NPI_ANOMALIES, anomalies_df)


def invalid_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly invalid ID rate with its z-score and year-over-year change.

    Unlike a count, the rate does not grow with claim volume. Months at or beyond three standard
    deviations are flagged.
    """
    return integrity.detect_rate_anomalies(Layers(spark, data_dir).monthly_integrity)


def integrity_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key ID quality metrics as a single row.

    A row that is invalid in both roles counts once in ``invalid_rows``.
    """
    return integrity.build_scorecard(Layers(spark, data_dir).checked_claims)


def integrity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an ID quality score from 0 to 100 with its four component ratios.

    The components are equally weighted: invalid rows, the gap between the billing and servicing
    rates, flagged months, and rows with a malformed ID.
    """
    return integrity.compute_quality_score(Layers(spark, data_dir).monthly_integrity)


def quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid ID counts and rates by billing provider, service category and state.

    Each of the three breakdowns covers all rows, with nulls in their own group.
    """
    layers = Layers(spark, data_dir)
    return integrity.build_quality_breakdown(layers.checked_claims, layers.providers)


def top_unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent billing IDs that are not in the registry.

    Missing IDs are ranked as a single group.
    """
    layers = Layers(spark, data_dir)
    return identifiers.top_unmatched_ids(layers.typed, layers.registered)


def unmatched_id_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down billing IDs with no registry match into six root causes.

    The causes distinguish upstream errors, such as placeholders and integer overflow, from
    plausible NPIs that are simply absent from the registry.
    """
    layers = Layers(spark, data_dir)
    return identifiers.count_unmatched_by_cause(layers.typed, layers.registered)


def invalid_id_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct unregistered IDs by category."""
    layers = Layers(spark, data_dir)
    unknown_df = identifiers.unknown_providers(layers.typed, layers.registered)
    return identifiers.count_invalid_ids_by_category(unknown_df)


def legacy_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy servicing ID's most common category and state, and its rank by volume.

    These IDs have no registry entry, so their attributes are inferred from their claims. The state
    comes from their most frequent billing providers.
    """
    layers = Layers(spark, data_dir)
    return identifiers.build_legacy_registry(layers.claims, layers.providers)


def top_legacy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten legacy servicing IDs with the most claims."""
    return identifiers.get_top_legacy_ids(
        identifiers.build_legacy_dimension(Layers(spark, data_dir).claims)
    )


def provider_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four data quality flags per provider ID and role.

    The flags indicate whether the provider is unregistered, lacks a specialty, lacks a state, or
    has billed a code that matches no code family.
    """
    layers = Layers(spark, data_dir)
    return profiles.compute_quality_flags(layers.claims, layers.providers)


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 billing providers with the most rows that have a data quality issue.

    If a provider is unregistered or lacks a specialty or state, all of its rows count; otherwise
    only rows with an invalid code do. Providers with only one issue are excluded.
    """
    layers = Layers(spark, data_dir)
    return profiles.top_offenders(layers.claims, layers.providers)


def deactivated_provider_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose billing or servicing NPI was deactivated for the entire claim month.

    A claim appears once per affected role, with the dates of the deactivation period.
    """
    layers = Layers(spark, data_dir)
    statuses_df = layers.source(tables.NPI_RAW.only(*lapses.STATUS_COLUMNS))
    return lapses.find_deactivated_provider_claims(layers.claims, statuses_df)


def terminated_code_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims in months after their procedure code was terminated, with the time elapsed."""
    layers = Layers(spark, data_dir)
    return lapses.find_terminated_code_claims(layers.claims, layers.codes)
