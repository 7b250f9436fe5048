"""Full refresh: rebuild every warehouse layer in dependency order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimyard.concurrency import run_concurrently
from claimyard.functions.numbers import AMOUNT_TYPE
from claimyard.functions.sql import literal, to_aliased_columns
from claimyard.operators import identifiers, integrity, quality, staging
from claimyard.operators.fact import Enricher, aggregate_pair_activity
from claimyard.operators.roles import ROLES, role_column
from claimyard.plans import steps
from claimyard.plans.layers import Layers, fact_rows
from claimyard.plans.lineage import Load
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse

# Tables counted in the refresh summary, mapped to the amount column to sum, if any.
_RECONCILED_TABLES = {
    tables.CLAIMS_RAW: None,
    tables.NPI_RAW: None,
    tables.HCPCS_RAW: None,
    tables.QUARANTINE: None,
    tables.CLAIMS_TYPED: "total_paid",
    tables.PROVIDER_CLEAN: None,
    tables.PROVIDER_DIMENSION: None,
    tables.PROVIDER_MASTER: None,
    tables.HCPCS_DIMENSION: None,
    tables.DATE_DIMENSION: None,
    tables.SERVICE_CATEGORY_DIMENSION: None,
    tables.SPENDING_FACT: "total_paid",
    tables.PROVIDER_ROLE_PERCENTILES: "total_paid_amount",
    tables.LEGACY_SERVICING_DIMENSION: None,
    tables.INVALID_NPI_TREND: None,
    tables.INVALID_NPI_ANOMALIES: None,
}
_ANALYTICS_TABLES = (
    tables.UNKNOWN_PROVIDERS,
    tables.PROVIDER_MASTER,
    tables.PROVIDER_ROLE_SUMMARY,
    tables.PROVIDER_ROLE_PERCENTILES,
    tables.LEGACY_SERVICING_DIMENSION,
    tables.INVALID_NPI_TREND,
    tables.INVALID_NPI_ANOMALIES,
)


def refresh_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Rebuild the warehouse from the three raw tables in ``source_dir``.

    Validation is lenient, and the incident's corrupt amounts are excluded from the fact table.
    Pass the warehouse directory as ``source_dir`` to rebuild from its own raw layer. Returns the
    stored summary: row count and paid amount per table.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)

    def load_raw_table(table: Table) -> DataFrame:
        if warehouse.lies_at(source_dir):
            return warehouse.read(table)
        return warehouse.replace(table, table.read(spark, source_dir))

    (typed_df, rejected_df), (_, providers_df), (_, codes_df), _ = run_concurrently(
        spark,
        lambda: _store_typed(warehouse, load_raw_table(tables.CLAIMS_RAW)),
        lambda: steps.store_provider_layers(warehouse, load_raw_table(tables.NPI_RAW)),
        lambda: steps.store_code_layers(warehouse, load_raw_table(tables.HCPCS_RAW)),
        lambda: steps.store_calendar(warehouse),
    )

    def build_fact_layer() -> DataFrame:
        claims_df = fact_rows(typed_df)
        enricher = Enricher(providers_df, codes_df)
        with warehouse.file_by_file(tables.CLAIMS_TYPED):
            fact_df = steps.store_enriched(
                warehouse, tables.SPENDING_FACT, claims_df, enricher, clustered=True
            )
        _store_analytics(warehouse, fact_df, providers_df)
        steps.store_monthly_tables(warehouse, fact_df)
        return fact_df

    unknown_df = identifiers.unknown_providers(typed_df, providers_df)
    fact_df, _ = run_concurrently(
        spark,
        build_fact_layer,
        lambda: steps.store_provider_master(warehouse, providers_df, unknown_df),
    )
    loaded_tables = {
        tables.CLAIMS_TYPED: typed_df,
        tables.QUARANTINE: rejected_df,
        tables.SPENDING_FACT: fact_df,
    }
    return _reconcile(warehouse, loaded_tables)


def refresh_analytics(spark: SparkSession, warehouse_dir: str) -> None:
    """Rebuild the provider master, percentile and integrity tables.

    Once these tables exist, every job that changes claims or providers refreshes them as its last
    step. Fails if the percentile table's totals do not match the fact table's payments per role.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    layers = Layers(spark, warehouse.root)
    claims_df = layers.claims
    providers_df = layers.providers
    is_fact_only = not layers.stores_any(tables.CLAIMS_TYPED, tables.CLAIMS_RAW)
    unknown_df = identifiers.unknown_providers(
        claims_df if is_fact_only else layers.typed, providers_df
    )
    payment_exprs = [
        f"sum(nvl2({role_column(role, 'type')}, total_paid, 0))" for role in ROLES
    ]
    fact_totals, _, _ = run_concurrently(
        spark,
        lambda: layers.fact.filter("total_paid > 0").selectExpr(*payment_exprs).first(),
        lambda: _store_analytics(warehouse, claims_df, providers_df),
        lambda: steps.store_provider_master(warehouse, providers_df, unknown_df),
    )
    percentiles_df = warehouse.read(tables.PROVIDER_ROLE_PERCENTILES)
    ranked_totals = dict(
        percentiles_df.groupBy("provider_role").sum("total_paid_amount").collect()
    )
    for role, fact_total in zip(ROLES, fact_totals):
        steps.require_equal(
            f"{role} payments that are ranked",
            ranked_totals.get(role, 0),
            fact_total or 0,
        )


def update_outdated_analytics(warehouse: Warehouse) -> None:
    """Run :func:`refresh_analytics` if any materialized analytics table is stale."""
    if any(
        warehouse.keeps(table) and not warehouse.is_current(table)
        for table in _ANALYTICS_TABLES
    ):
        refresh_analytics(warehouse.spark, warehouse.root)


def refresh_monthly_tables(spark: SparkSession, warehouse_dir: str) -> None:
    """Rebuild both monthly fact summaries. Once they exist, other jobs keep them in sync."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    steps.store_monthly_tables(
        warehouse, warehouse.read(tables.SPENDING_FACT), only_kept=False
    )


def _store_typed(warehouse: Warehouse, raw_df: DataFrame) -> list[DataFrame]:
    load = Load()
    if warehouse.keeps(tables.CLAIMS_STAGE) and not warehouse.is_current(
        tables.CLAIMS_STAGE
    ):
        steps.store_stage(warehouse, raw_df, load)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.CLAIMS_TYPED, staging.cast_claims(raw_df)),
        lambda: steps.append_rejected(warehouse, raw_df, load, staging.LENIENT_RULE),
    )


def _store_analytics(
    warehouse: Warehouse, claims_df: DataFrame, providers_df: DataFrame
) -> None:
    """Write analytics from per-provider totals and monthly counts, reading only the columns needed.

    A single aggregate for both would shuffle and write nearly one row per claim.
    """
    activity_df = aggregate_pair_activity(claims_df)

    def store_integrity_tables() -> None:
        checked_df = integrity.RegistryValidator(providers_df)(claims_df)
        monthly_df = checkpoint(integrity.compute_monthly_counts(checked_df))
        warehouse.replace(
            tables.INVALID_NPI_TREND, integrity.compute_daily_trend(monthly_df)
        )
        warehouse.replace(
            tables.INVALID_NPI_ANOMALIES, integrity.detect_count_anomalies(monthly_df)
        )

    legacy_df = identifiers.build_legacy_dimension(
        activity_df, volume="sum(claim_volume)"
    )
    run_concurrently(
        warehouse.spark,
        lambda: steps.store_percentiles(warehouse, activity_df, providers_df),
        lambda: warehouse.replace(tables.LEGACY_SERVICING_DIMENSION, legacy_df),
        store_integrity_tables,
    )


def _reconcile(
    warehouse: Warehouse, loaded_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Write the refresh summary and reconcile typed and rejected row counts with the raw claims.

    DataFrames in ``loaded_tables`` are reused to avoid listing their files again.
    """

    def summarize(table: Table, amount_col: str | None) -> DataFrame:
        df = loaded_tables[table] if table in loaded_tables else warehouse.read(table)
        paid_expr = (
            f"sum({amount_col})" if amount_col else f"CAST(NULL AS {AMOUNT_TYPE})"
        )
        metrics = to_aliased_columns(
            table_name=literal(table.name), row_count="count(*)", total_paid=paid_expr
        )
        return df.select(*metrics)

    summaries = [
        summarize(table, amount_col) for table, amount_col in _RECONCILED_TABLES.items()
    ]
    summary_df = warehouse.replace(
        tables.REFRESH_SUMMARY, quality.union_all(summaries).coalesce(1)
    )
    row_counts = {
        row["table_name"]: row["row_count"]
        for row in steps.report_metrics("refresh", summary_df)
    }
    processed_count = (
        row_counts[tables.CLAIMS_TYPED.name] + row_counts[tables.QUARANTINE.name]
    )
    steps.require_equal(
        "typed and rejected claims", processed_count, row_counts[tables.CLAIMS_RAW.name]
    )
    return summary_df
