"""Table maintenance jobs. Each one first builds a warehouse from the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimyard.concurrency import run_concurrently
from claimyard.operators import incident, peers, providers
from claimyard.operators.codes import with_service_category
from claimyard.operators.fact import Enricher
from claimyard.plans import refresh, registry, repair, steps
from claimyard.plans.layers import Layers
from claimyard.plans.lineage import FactRule, Load
from claimyard.queries.workspace import new_warehouse
from claimyard.schemas import CLAIM_FIELDS
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse

_REPAIRED_TABLES = {
    "stage": tables.CLAIMS_TYPED,
    "fact": tables.SPENDING_FACT,
    "provider_monthly": tables.PROVIDER_MONTHLY,
    "hcpcs_monthly": tables.HCPCS_MONTHLY,
}


def _read_monthly_stats(warehouse: Warehouse, **tables_by_name: Table) -> DataFrame:
    return incident.compute_monthly_stats(
        {name: warehouse.read(t) for name, t in tables_by_name.items()}
    )


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full warehouse refresh and return each table's row count and paid amount.

    Fails if the run's typed and quarantined row counts do not sum to the raw claim count.
    """
    warehouse = new_warehouse(spark, data_dir, output_dir)
    return refresh.refresh_warehouse(spark, data_dir, warehouse.root)


def incident_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uncorrected claims, repair the incident year, and compare monthly stats.

    Returns one row per table and month, with row counts and amounts before and after the repair.
    Months outside the incident year must be unchanged.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    typed_claims, enricher = run_concurrently(
        spark,
        lambda: warehouse.replace(tables.CLAIMS_TYPED, layers.typed),
        lambda: Enricher(layers.providers, layers.codes),
    )
    claims = with_service_category(typed_claims)
    with warehouse.file_by_file(tables.CLAIMS_TYPED):
        fact = steps.store_enriched(
            warehouse, tables.SPENDING_FACT, claims, enricher, clustered=True
        )
    steps.store_monthly_tables(warehouse, fact, only_kept=False)
    stats_before = checkpoint(_read_monthly_stats(warehouse, **_REPAIRED_TABLES))
    repair.repair_incident(spark, warehouse.root)
    return incident.compare_monthly_stats(
        stats_before, _read_monthly_stats(warehouse, **_REPAIRED_TABLES)
    )


def claims_period_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, reload the restated months, and compare monthly stats.

    Each restated month is overwritten in full. Restated rows without a valid month are
    quarantined and overwrite nothing.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    enricher = Enricher(layers.providers, layers.codes)
    fact = steps.store_enriched(
        warehouse, tables.SPENDING_FACT, layers.claims, enricher
    )
    stats_before = checkpoint(incident.compute_monthly_stats({"fact": fact}))
    restated_claims = layers.source(tables.CLAIMS_RESTATED)
    reloaded_months = repair.reload_months(
        spark, warehouse.root, restated_claims, enricher
    )
    stats_after = _read_monthly_stats(warehouse, fact=tables.SPENDING_FACT)
    return incident.compare_monthly_stats(stats_before, stats_after).select(
        "claim_month",
        expr("string(claim_month)").isin(reloaded_months).alias("replaced"),
        "rows_before",
        "rows_after",
        "paid_before",
        "paid_after",
    )


def quarantine_reprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the claims, apply reviews to the quarantined rows, and return each row's outcome.

    Only the latest review of each value is applied. RELOADED rows contain the corrected values;
    ESCALATED and RETAINED rows keep their raw values.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    steps.stage_or_quarantine(warehouse, layers.raw_claims, Load())
    reviews = layers.source(tables.QUARANTINE_REVIEWS)
    outcomes = repair.reprocess_quarantine(spark, warehouse.root, reviews)
    return outcomes.select(*CLAIM_FIELDS, "source_file_name", "outcome")


def fact_rebuild_after_reprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table from staged claims, backfill corrections, and compare monthly stats."""
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    (staged_claims, _), enricher = run_concurrently(
        spark,
        lambda: steps.stage_or_quarantine(warehouse, layers.raw_claims, Load()),
        lambda: Enricher(layers.providers, layers.codes),
    )
    rule = FactRule(tables.CLAIMS_STAGE.name)
    claims = rule.fact_rows(staged_claims)
    fact = steps.store_enriched(
        warehouse, tables.SPENDING_FACT, claims, enricher, **rule.notes
    )
    stats_before = checkpoint(incident.compute_monthly_stats({"fact": fact}))
    repair.reprocess_quarantine(
        spark, warehouse.root, layers.source(tables.QUARANTINE_REVIEWS)
    )
    repair.rebuild_months(spark, warehouse.root, enricher=enricher)
    stats_after = _read_monthly_stats(warehouse, fact=tables.SPENDING_FACT)
    return incident.compare_monthly_stats(stats_before, stats_after).drop(
        "table_name", "max_paid_after"
    )


def provider_weekly_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the provider dimension, upsert the weekly files, and label each row's change type.

    Returns the full dimension, equivalent to a rebuild from the registry plus all updates.
    A late-arriving stale version never overwrites a newer one.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    warehouse.replace(tables.PROVIDER_DIMENSION, layers.providers)
    changes = registry.upsert_providers(
        spark, warehouse.root, layers.source(tables.NPI_UPDATES)
    )
    provider_dim = warehouse.read(tables.PROVIDER_DIMENSION)
    joined = providers.null_safe_join_on_npi(
        provider_dim, changes.select("npi", "change_type"), "left"
    )
    return joined.fillna("UNCHANGED", "change_type")


def fact_refresh_after_provider_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, upsert the weekly provider files, and refresh stale fact rows.

    Returns one row per role and provider whose state, type or name changed, including
    previously unmatched identifiers that now join to the dimension.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    enricher = Enricher(
        warehouse.replace(tables.PROVIDER_DIMENSION, layers.providers), layers.codes
    )
    # The enricher holds a snapshot of the old providers, so the upsert can run concurrently.
    run_concurrently(
        spark,
        lambda: steps.store_enriched(
            warehouse, tables.SPENDING_FACT, layers.claims, enricher
        ),
        lambda: registry.upsert_providers(
            spark, warehouse.root, layers.source(tables.NPI_UPDATES)
        ),
    )
    return registry.refresh_fact_providers(spark, warehouse.root)


def analytics_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, apply restated claims and registry updates, and report tier changes.

    Returns one row per role and provider ranked before or after the refresh, showing whether it
    ENTERED or LEFT the ranking, moved UP or DOWN in risk, or stayed in the SAME tier.
    """
    layers = Layers(spark, data_dir)
    warehouse = new_warehouse(spark, data_dir, output_dir)
    restated_claims = layers.source(tables.CLAIMS_RESTATED)
    updates = layers.source(tables.NPI_UPDATES)
    refresh.refresh_warehouse(spark, data_dir, warehouse.root)
    percentiles_before = checkpoint(warehouse.read(tables.PROVIDER_ROLE_PERCENTILES))
    repair.reload_months(spark, warehouse.root, restated_claims, analytics=False)
    registry.upsert_providers(spark, warehouse.root, updates, analytics=False)
    registry.refresh_fact_providers(spark, warehouse.root, analytics=False)
    refresh.refresh_analytics(spark, warehouse.root)
    return peers.compute_tier_movements(
        percentiles_before, warehouse.read(tables.PROVIDER_ROLE_PERCENTILES)
    )


def claims_resubmission_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate claims by provider pair, code and month, and write the latest submissions.

    Superseded rows are stored for auditing, and ``superseded_paid`` is the amount by which
    they overstate the fact table.
    """
    raw_claims = Layers(spark, data_dir).raw_claims
    return steps.store_latest_versions(
        new_warehouse(spark, data_dir, output_dir), raw_claims
    )
