"""Diagnostic queries for the incident year, whose source files had shifted columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.functions.amounts import IMPLAUSIBLE_PAID, IMPOSSIBLE_PAID, INCIDENT_YEAR
from claimyard.operators import fact, incident
from claimyard.operators.codes import with_service_category
from claimyard.plans.layers import Layers
from claimyard.sources import tables


def incident_diagnosis(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's rows that show symptoms of a column shift, with one flag per symptom.

    Symptoms are extreme amounts (especially with normal counts), corrupt digit sequences, a missing
    code and an unparseable amount. Rows are checked before outliers are purged.
    """
    return incident.diagnose(Layers(spark, data_dir).typed_of_year(year), year)


def bad_length_id_pairs(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's provider pairs whose IDs are not ten characters long.

    Lengths are measured before padding. For a short servicing ID, ``short_servicing_rows`` counts
    its rows across all billing providers.
    """
    return incident.find_bad_length_pairs(Layers(spark, data_dir).raw_claims, year)


def short_servicing_ids(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's servicing IDs that are too short, e.g. counts shifted into the ID column."""
    return incident.find_short_servicing_ids(Layers(spark, data_dir).raw_claims, year)


def suspicious_providers(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's statistics for each billing provider with an implausible amount.

    The statistics cover all of the provider's rows, so the outlier can be compared with the
    provider's baseline.
    """
    return incident.suspicious_providers(
        Layers(spark, data_dir).typed_of_year(year), year
    )


def identifier_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes of both IDs on rows with impossible amounts to expose hidden characters."""
    return incident.inspect_identifier_bytes(Layers(spark, data_dir).typed)


def code_month_outliers(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's procedure code and month combinations with implausible total payments.

    ``trillion_pairs`` indicates whether individual provider pairs account for the total.
    """
    return incident.find_code_month_outliers(
        Layers(spark, data_dir).typed_of_year(year), year
    )


def trillion_monthly_sums(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return the year's monthly totals per provider pair and code that exceed a trillion dollars."""
    claims_df = with_service_category(Layers(spark, data_dir).typed_of_year(year))
    return incident.filter_by_symptom(fact.hcpcs_monthly(claims_df), "over_1t", year)


def repair_verification(
    spark: SparkSession, data_dir: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Count remaining violations of five checks in the year's typed claims, fact and monthly tables.

    Tables flagged ``stored`` are checked exactly as persisted in the warehouse; the others are
    derived on the fly. A monthly total may legitimately exceed the row cap, and legacy IDs count
    as malformed.
    """
    layers = Layers(spark, data_dir)
    caps = {tables.CLAIMS_TYPED: IMPOSSIBLE_PAID}
    builders = {
        tables.CLAIMS_TYPED: lambda: layers.typed_of_year(year),
        tables.SPENDING_FACT: lambda: layers.claims_of_year(year),
        tables.PROVIDER_MONTHLY: lambda: fact.provider_monthly(
            layers.claims_of_year(year)
        ),
        tables.HCPCS_MONTHLY: lambda: fact.hcpcs_monthly(layers.claims_of_year(year)),
    }
    stored_names = [table.name for table in builders if layers.stores_any(table)]
    checks = {
        table.name: (
            layers.as_stored(table) if table.name in stored_names else build(),
            caps.get(table, IMPLAUSIBLE_PAID),
        )
        for table, build in builders.items()
    }
    findings_df = incident.count_remaining_outliers(checks, year)
    return findings_df.withColumn("stored", findings_df.table_name.isin(stored_names))
