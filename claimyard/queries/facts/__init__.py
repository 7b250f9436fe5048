"""Queries for the spending fact table, its monthly summaries and its denormalized views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import fact, spending
from claimyard.operators.fact import Enricher
from claimyard.operators.roles import SERVICING
from claimyard.plans import steps
from claimyard.plans.layers import Layers
from claimyard.queries.workspace import new_warehouse
from claimyard.sources import tables


def spending_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table: claims enriched with category, both providers and code descriptions.

    The grain is one row per typed claim, excluding implausible amounts in the incident year.
    Dimension columns are null for unmatched providers or codes.
    """
    layers = Layers(spark, data_dir)
    enricher = Enricher(layers.providers, layers.codes)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    stored_df = steps.store_enriched(
        warehouse, tables.SPENDING_FACT, layers.claims, enricher
    )
    counts = steps.report_metrics(
        tables.SPENDING_FACT.name, spending.count_by_category(stored_df)
    )
    steps.log.info(
        "%s: %d rows",
        tables.SPENDING_FACT.name,
        sum(row["fact_rows"] for row in counts),
    )
    return stored_df


def provider_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fact totals aggregated by month, provider pair and service category.

    Reports that do not need procedure codes can read this smaller table. Null IDs form their own
    group, so the totals reconcile with the fact table.
    """
    layers = Layers(spark, data_dir)
    enricher = Enricher(layers.providers, attributes=["state"])
    summary_df = fact.provider_monthly(layers.claims)
    max_rows = layers.claims.count()
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return steps.store_enriched(
        warehouse, tables.PROVIDER_MONTHLY, summary_df, enricher, size=max_rows
    )


def hcpcs_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write fact totals aggregated by month, provider pair and procedure code.

    Rows without a code are excluded. The output includes the code descriptions.
    """
    layers = Layers(spark, data_dir)
    enricher = Enricher(layers.providers, layers.codes, attributes=["state"])
    summary_df = fact.hcpcs_monthly(layers.claims)
    max_rows = layers.claims.count()
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return steps.store_enriched(
        warehouse, tables.HCPCS_MONTHLY, summary_df, enricher, size=max_rows
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table denormalized with date, category and legacy columns for reporting.

    Rows whose month is outside the date dimension are excluded; the joins never duplicate rows.
    """
    return fact.star_view(Layers(spark, data_dir).fact)


def role_view(spark: SparkSession, data_dir: str, role: str = SERVICING) -> DataFrame:
    """Return a view of the fact table for one role, with that role's provider as ``npi``."""
    return Layers(spark, data_dir).role_view(fact.Selection(role))
