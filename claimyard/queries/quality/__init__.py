"""Data quality checks for warehouse row counts, keys and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import codes, providers, quality
from claimyard.plans.layers import Layers
from claimyard.sources import tables


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null keys and distinct keys in every layer of the three datasets.

    Comparing counts from the raw layer to the fact or dimension shows where rows or keys were
    dropped. A key count is null if the table does not have that key.
    """
    layers = Layers(spark, data_dir)
    dimension_layers = {
        "npi_raw": layers.raw_registry,
        "provider_clean": layers.clean_providers,
        "provider_dimension": layers.registered,
        "hcpcs_raw": layers.raw_codes,
        "hcpcs_clean": layers.clean_codes,
        "hcpcs_dimension": layers.codes,
    }
    return _compute_claim_layer_counts(layers).unionByName(
        quality.layer_counts(dimension_layers)
    )


def _compute_claim_layer_counts(layers: Layers) -> DataFrame:
    if not layers.stores_any(
        tables.CLAIMS_TYPED, tables.CLAIMS_STAGE, tables.SPENDING_FACT
    ):
        return quality.derive_claim_layer_counts(layers.raw_claims)
    return quality.layer_counts(
        {
            "claims_raw": layers.raw_claims,
            "claims_typed": layers.typed,
            "claims_stage": layers.stage,
            "spending_fact": layers.claims,
        }
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs and procedure codes that have multiple versions.

    These are the keys that were deduplicated when building the dimensions.
    """
    layers = Layers(spark, data_dir)
    duplicate_npis = quality.duplicate_keys("provider", layers.clean_providers, "npi")
    return duplicate_npis.union(
        quality.duplicate_keys("hcpcs", layers.clean_codes, "hcpcs_code")
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and billing identifiers referenced by claims but missing from the dimensions.

    ``claim_rows`` is the number of affected rows. Null keys are not counted as orphans.
    """
    layers = Layers(spark, data_dir)
    return quality.orphan_keys(layers.typed, layers.registered, layers.codes)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows violating each primary key, foreign key and grain constraint of the star schema.

    The grain is one row per provider pair, code and month. All rows with a duplicate key count.
    """
    layers = Layers(spark, data_dir)
    return quality.constraint_violations(layers.claims, layers.registered, layers.codes)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many claims join to a billing provider and to a code description.

    ``billing_match`` covers all typed claims; the other two checks use the fact table.
    """
    layers = Layers(spark, data_dir)
    fact = layers.claims if layers.stores_any(tables.SPENDING_FACT) else None
    return quality.compute_join_coverage(
        layers.typed, fact, layers.registered, layers.codes
    )


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and percentages by whether the billing provider is in the registry."""
    layers = Layers(spark, data_dir)
    return quality.count_by_match_status(layers.typed, layers.registered)


def raw_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw claims per unnormalized code to expose mismatches caused by case and padding."""
    layers = Layers(spark, data_dir)
    return codes.count_code_usage(layers.raw_claims, layers.codes)


def unmapped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state values that do not map to a postal abbreviation, with affected provider counts.

    ``providers_without_state`` counts providers whose other address also yields no state, which
    shows how many would benefit from adding the value to the mapping.
    """
    return providers.find_unmapped_states(Layers(spark, data_dir).providers)
