"""Jobs that propagate registry changes to the provider dimension and the fact table.

Each job also refreshes stale percentile and integrity tables. When chaining jobs, pass
``analytics=False`` to all but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import fact, providers
from claimyard.plans import steps
from claimyard.plans.months import refresh_fact_partitions
from claimyard.plans.refresh import update_outdated_analytics
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint, checkpoint_with_metrics
from claimyard.sources.warehouse import Warehouse


def upsert_providers(
    spark: SparkSession,
    warehouse_dir: str,
    updates_df: DataFrame,
    analytics: bool = True,
) -> DataFrame:
    """Upsert raw registry rows into the stored provider dimension.

    Keeps the latest version of each provider regardless of arrival order, and deletes nothing.
    Returns the upserted rows, with ``change_type`` INSERTED or UPDATED.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    dimension_df = warehouse.read(tables.PROVIDER_DIMENSION)
    upserts_df, change_counts = checkpoint_with_metrics(
        providers.filter_newer_updates(
            dimension_df, providers.clean_providers(updates_df)
        ),
        inserted="count_if(change_type = 'INSERTED')",
        updated="count_if(change_type = 'UPDATED')",
    )
    if any(change_counts.values()):
        with warehouse.revision() as revision:
            merged_df = providers.apply_updates(dimension_df, upserts_df)
            merged_df = revision.write(tables.PROVIDER_DIMENSION, merged_df)
            row_count, npi_count = merged_df.selectExpr(
                "count(*)", "count(DISTINCT struct(npi))"
            ).first()
            steps.require_equal("rows of the provider dimension", row_count, npi_count)
    steps.log.info("provider upsert: %s", change_counts)
    if analytics:
        update_outdated_analytics(warehouse)
    return upserts_df


def refresh_fact_providers(
    spark: SparkSession, warehouse_dir: str, analytics: bool = True
) -> DataFrame:
    """Refresh the fact table's provider attributes from the stored dimension.

    Stale attributes are detected by comparing the two tables, so any number of upserts or
    interrupted runs may precede this job. Only months with stale rows are rewritten in the fact
    and stored monthly summary tables. Returns the stale attributes per role and provider.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    fact_df = warehouse.read(tables.SPENDING_FACT)
    stale_df = checkpoint(
        fact.find_stale_attributes(fact_df, warehouse.read(tables.PROVIDER_DIMENSION))
    )
    with warehouse.revision() as revision:
        refresh_fact_partitions(
            warehouse, revision, fact.AttributeRefresh.of_providers(fact_df, stale_df)
        )
    warehouse.mark_current(tables.SPENDING_FACT, tables.PROVIDER_DIMENSION)
    if analytics:
        update_outdated_analytics(warehouse)
    return stale_df
