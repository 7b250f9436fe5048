"""Find and classify provider IDs that appear in claims but not in the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.identifiers import (
    classify_invalid_id,
    is_npi_shaped,
    classify_legacy_id,
    unmatched_cause,
)
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.lookup import Lookup
from claimyard.operators.ranking import top_rows, with_rank_counts
from claimyard.operators.roles import unpivot_roles
from claimyard.sources.tables import PROVIDER_MASTER

INVALID_NPI = "INVALID_NPI"

_VOLUME_EXPR = "count(total_claim_lines)"


def unknown_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the distinct billing and servicing IDs missing from the provider dimension."""
    referenced_ids = unpivot_roles(claims).select("npi").distinct()
    unknown_ids = referenced_ids.join(providers.select("npi"), "npi", "left_anti")
    return unknown_ids.selectExpr("npi", f"'{INVALID_NPI}' AS data_quality_flag")


def provider_master(providers: DataFrame, unknown_providers: DataFrame) -> DataFrame:
    """Union registered and unknown providers so that every claim joins to a provider row."""
    registered = providers.selectExpr(*PROVIDER_MASTER.columns)
    return registered.unionByName(unknown_providers, allowMissingColumns=True)


def count_invalid_ids_by_category(unknown_providers: DataFrame) -> DataFrame:
    """Count unknown provider IDs by category."""
    by_category = unknown_providers.groupBy(
        *to_aliased_columns(category=classify_invalid_id("npi"))
    )
    return by_category.agg(*to_aliased_columns(distinct_ids="count(*)"))


def _find_unmatched_billers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return billing IDs without a registry match, including null, with their ``row_count``."""
    counts = claims.groupBy("billing_provider_npi").agg(
        *to_aliased_columns(row_count="count(*)")
    )
    registered = providers.selectExpr("npi AS billing_provider_npi")
    return counts.join(registered, "billing_provider_npi", "left_anti")


def top_unmatched_ids(
    claims: DataFrame, providers: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most frequent billing IDs without a registry match."""
    order_by = ["row_count DESC", "billing_provider_npi NULLS LAST"]
    return top_rows(_find_unmatched_billers(claims, providers), order_by, n)


def count_unmatched_by_cause(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Count rows and distinct billing IDs without a registry match, grouped by cause."""
    return (
        _find_unmatched_billers(claims, providers)
        .groupBy(*to_aliased_columns(cause=unmatched_cause("billing_provider_npi")))
        .agg(
            *to_aliased_columns(
                row_count="sum(row_count)", distinct_ids="count(billing_provider_npi)"
            )
        )
    )


def _filter_legacy_claims(claims: DataFrame) -> DataFrame:
    legacy_claims = claims.filter(f"NOT {is_npi_shaped('servicing_provider_npi')}")
    return legacy_claims.withColumnRenamed("servicing_provider_npi", "legacy_id")


def _aggregate_by_legacy_id(
    df: DataFrame, volume: str = _VOLUME_EXPR, **extra_aggs: str
) -> DataFrame:
    base_aggs = {
        "provider_category": classify_legacy_id("legacy_id"),
        "claim_volume": volume,
    }
    return df.groupBy("legacy_id").agg(*to_aliased_columns(**base_aggs, **extra_aggs))


def build_legacy_dimension(claims: DataFrame, volume: str = _VOLUME_EXPR) -> DataFrame:
    """Build one row per non-NPI servicing ID. States assign these IDs to atypical providers.

    For pre-aggregated claims, pass a ``volume`` expression that counts claims with claim lines.
    """
    sample_expr = "min(service_category)"
    return _aggregate_by_legacy_id(
        _filter_legacy_claims(claims), volume, sample_service_category=sample_expr
    )


def build_legacy_registry(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank legacy IDs by volume, with their most common service category and billing state."""
    state_lookup = Lookup(providers.select("npi", "provider_state_us"), "npi")
    aggregated = _aggregate_by_legacy_id(
        state_lookup.attach(
            _filter_legacy_claims(claims),
            "billing_provider_npi",
            state="provider_state_us",
        ),
        service_category="mode(service_category, true)",
        state="mode(state, true)",
    )
    ranked = with_rank_counts(aggregated, [], "claim_volume")
    return ranked.selectExpr(*aggregated.columns, "above + 1 AS volume_rank")


def get_top_legacy_ids(legacy_dimension: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of the legacy dimension by claim volume."""
    return top_rows(legacy_dimension, ["claim_volume DESC", "legacy_id"], n)
