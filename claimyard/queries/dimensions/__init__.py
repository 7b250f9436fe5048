"""Queries for the provider, code and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import calendar, codes, identifiers, providers
from claimyard.plans import steps
from claimyard.plans.layers import Layers
from claimyard.queries.workspace import new_warehouse
from claimyard.sources import tables

_STATE_VIEW_COLUMNS = ("npi", "practice_state", "mailing_state", *tables.STATE_COLUMNS)


def hcpcs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six cleaned columns for every version of every procedure code."""
    return Layers(spark, data_dir).clean_codes


def hcpcs_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each procedure code.

    Code comparison ignores case and leading or trailing spaces. Terminated codes are retained
    because older claims still reference them.
    """
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return warehouse.replace(tables.HCPCS_DIMENSION, Layers(spark, data_dir).codes)


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting family of every billed procedure code.

    The family is derived from the code format alone, so unlisted codes also have one.
    """
    return codes.get_billed_code_families(Layers(spark, data_dir).typed)


def provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's cleaned names, display name and missing-name flag.

    The display name is the person's full name, falling back to the organization name and then a
    placeholder, so that every provider can be shown in a report.
    """
    return providers.clean_names(Layers(spark, data_dir).raw_registry)


def provider_names_sanitized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned registry names with invisible characters, periods and site numbers removed.

    This form is intended for matching and search. The dimension uses less aggressive cleaning.
    """
    return providers.sanitize_names(Layers(spark, data_dir).raw_registry)


def primary_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's primary specialty, selected from 15 slots by the primary switch.

    The dimension always uses the first slot; this shows where the registry flags a different one.
    """
    return providers.get_primary_taxonomy(Layers(spark, data_dir).raw_registry)


def provider_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 22 cleaned columns of every registry row that identifies a provider.

    All versions of a provider are retained. Rows without a name or an entity type, which is how
    deactivated NPIs appear in the source, are dropped.
    """
    clean_df = Layers(spark, data_dir).clean_providers
    stored_df = new_warehouse(spark, data_dir, output_dir).replace(
        tables.PROVIDER_CLEAN, clean_df
    )
    steps.report_row_count(tables.PROVIDER_CLEAN.name, stored_df)
    return stored_df


def provider_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest cleaned version of each provider.

    A provider ID on a claim is considered registered if it matches an ``npi`` in this table. Rows
    without an NPI are deduplicated to a single row that matches no claim.
    """
    clean_df = Layers(spark, data_dir).clean_providers
    stored_df = steps.store_provider_dimension(
        new_warehouse(spark, data_dir, output_dir), clean_df
    )
    counts_df = stored_df.selectExpr(
        "count(*) AS total_rows", "count(DISTINCT npi) AS distinct_npis"
    )
    steps.report_metrics(tables.PROVIDER_DIMENSION.name, counts_df)
    return stored_df.drop(*tables.STATE_COLUMNS)


def provider_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the provider dimension and return each provider's source state values and state codes.

    A value is mapped only if the entire string is a postal abbreviation or a state name. The
    provider's state comes from the practice address, falling back to the mailing address.
    """
    clean_df = Layers(spark, data_dir).clean_providers
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return steps.store_provider_dimension(warehouse, clean_df).select(
        *_STATE_VIEW_COLUMNS
    )


def provider_states_extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's state codes, including those extracted from free text and aliases.

    Values are split on commas and the last token that names a state is used, as in ``Zelwick,
    Ohio``.
    """
    latest_df = providers.get_latest_providers(Layers(spark, data_dir).clean_providers)
    return providers.with_states(latest_df, extract=True).select(*_STATE_VIEW_COLUMNS)


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers per standardized state and flag the contiguous states."""
    counts_df = providers.state_distribution(Layers(spark, data_dir).providers)
    return providers.with_contiguous_flag(counts_df)


def unknown_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing and servicing IDs on claims that are missing from the registry."""
    layers = Layers(spark, data_dir)
    return identifiers.unknown_providers(layers.typed, layers.registered)


def provider_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the registered providers plus every unregistered provider ID found on claims.

    The added rows are flagged INVALID_NPI and have no other attributes. This lets a reporting tool
    join claims to providers without dropping rows.
    """
    layers = Layers(spark, data_dir)
    unknown_df = identifiers.unknown_providers(layers.typed, layers.registered)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return steps.store_provider_master(warehouse, layers.providers, unknown_df)


def legacy_servicing_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify, count and write the servicing IDs that are not ten-digit NPIs.

    States assign these IDs to agencies and other providers that have no NPI.
    ``claim_volume`` is the number of rows with a non-null claim line count, not the sum of lines.
    """
    legacy_df = identifiers.build_legacy_dimension(Layers(spark, data_dir).claims)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return warehouse.replace(tables.LEGACY_SERVICING_DIMENSION, legacy_df)


def date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date and service category dimensions and return each date with its claim count.

    Claims have a monthly grain and join to the first day of their month, so other days show 0.
    """
    dates_df = steps.store_calendar(new_warehouse(spark, data_dir, output_dir))
    return calendar.with_claim_row_count(dates_df, Layers(spark, data_dir).raw_claims)
