"""Provider queries: rankings, risk tiers, profiles, peer comparisons and networks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import networks, peers, profiles
from claimyard.operators.fact import DEFAULT_SELECTION, Selection
from claimyard.plans import steps
from claimyard.plans.layers import Layers
from claimyard.queries.workspace import new_warehouse

# One full NPI and three name substrings. Apostrophes and underscores are matched literally.
EXAMPLE_SEARCHES = ("1271828187", "home care", "o'", "vro_sk")


def role_paid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing and servicing paid totals for each individual and organization."""
    layers = Layers(spark, data_dir)
    return peers.build_role_summary(layers.claims, layers.providers)


def provider_role_percentiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each provider's paid total and percentile rank within each role.

    Includes only positive amounts for registered individuals and organizations. Both descending
    and ascending ranks are computed; risk tiers use the ascending rank.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return steps.store_percentiles(warehouse, layers.claims, layers.providers)


def provider_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spending percentile and risk tier of every registered provider in each role.

    The top 10% of a role are High Risk and the next 20% are Medium Risk. Providers with no
    payments in a role have no percentile or tier for that role.
    """
    layers = Layers(spark, data_dir)
    return peers.assign_risk_tiers(layers.registered, layers.percentiles)


def percentile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 largest role totals with provider name and percentile.

    Used to spot-check that the largest totals have the top percentiles.
    """
    layers = Layers(spark, data_dir)
    return peers.percentile_report(layers.percentiles, layers.providers)


def top_providers(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each role's top ten providers by paid amount: overall, organizations and individuals.

    Totals are net of reversals, only registered providers are ranked, and ties share a rank.
    """
    layers = Layers(spark, data_dir)
    return peers.top_providers(layers.claims_in(selection), layers.providers)


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's totals with the median and 90th percentile for its role.

    The peer group is all providers with a percentile in that role. Quantiles are exact.
    """
    layers = Layers(spark, data_dir)
    return peers.compare_to_peers(layers.claims, layers.providers)


def paid_per_claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each billing provider's paid amount per claim with peers billing the same code.

    Flags providers at least three standard deviations above the mean. All billing providers are
    weighted equally in the mean.
    """
    return peers.detect_price_outliers(Layers(spark, data_dir).claims)


def taxonomy_mix_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each billing provider's service mix deviates from its specialty's.

    The deviation is the share of its payments that would have to move to other code families to
    match the specialty's pooled mix.
    """
    layers = Layers(spark, data_dir)
    return peers.taxonomy_mix_deviation(layers.claims, layers.providers)


def provider_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identity, totals, intensity, percentile and risk tier per active provider and role.

    Totals are net of reversals. Percentiles exclude reversals, as in all other queries.
    """
    layers = Layers(spark, data_dir)
    return profiles.provider_profile(layers.claims, layers.providers)


def provider_family_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each provider's payments by procedure code family for both roles.

    Amounts are net of reversals, so shares can fall outside [0, 1].
    """
    return profiles.compute_family_mix(Layers(spark, data_dir).claims)


def top_codes_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five procedure codes by paid amount for each provider and role."""
    layers = Layers(spark, data_dir)
    return profiles.get_top_codes(layers.claims, layers.codes)


def top_provider_drillthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-through details for the top ten organizations and individuals in each role.

    Joins each provider's profile, highest-paid code and data quality flags. Percentiles are
    still relative to all providers in the role.
    """
    layers = Layers(spark, data_dir)
    return profiles.build_top_provider_profiles(
        layers.claims, layers.providers, layers.codes
    )


def provider_search(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Find the providers matching each search term by exact NPI or name substring.

    Matching is case-insensitive and literal, with no wildcards.
    """
    return profiles.search(Layers(spark, data_dir).providers, texts)


def replacement_npi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each provider's replacement chain to its final NPI.

    The status is CURRENT if there is no replacement, REPLACED if the final NPI is in the registry,
    DANGLING if it is not, and LOOP if the chain contains a cycle.
    """
    return networks.resolve_replacements(Layers(spark, data_dir).providers)


def provider_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers into connected components of the billing-servicing graph.

    Any claim between two registered providers forms an edge. Each group is identified by its
    smallest NPI, so an integrity review can cover a whole network at once.
    """
    layers = Layers(spark, data_dir)
    return networks.build_affiliation_groups(layers.claims, layers.registered)
