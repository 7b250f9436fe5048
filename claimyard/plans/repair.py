"""Jobs that repair stored claims after an incident, a restatement or a quarantine review.

Existing monthly, percentile and integrity tables are kept in sync with the fact table.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from claimyard.concurrency import map_concurrently, run_concurrently
from claimyard.functions.amounts import IMPLAUSIBLE_PAID, IMPOSSIBLE_PAID, INCIDENT_YEAR
from claimyard.functions.dates import in_range, is_month
from claimyard.operators import incident, quality, quarantine, staging
from claimyard.operators.fact import Enricher
from claimyard.plans import steps
from claimyard.plans.lineage import (
    AMENDED_SUFFIX,
    REVIEWED,
    STREAMED,
    Load,
    list_active_loads,
    list_incremental_partitions,
)
from claimyard.plans.months import MonthPartitionWriter, count_rows_by_month
from claimyard.plans.refresh import update_outdated_analytics
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint_as_table
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse, new_run_id


def repair_incident(
    spark: SparkSession,
    warehouse_dir: str,
    year: int = INCIDENT_YEAR,
    stage_cap: int = IMPOSSIBLE_PAID,
    fact_cap: int = IMPLAUSIBLE_PAID,
) -> list[dict]:
    """Delete the year's rows with amounts above the caps from the staging and fact tables.

    Existing monthly tables are re-aggregated for that year from the repaired fact table. Only
    partitions containing the year are rewritten, and all tables are committed together. Returns
    the remaining outlier counts per table; a monthly total may legitimately exceed the row cap.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    staging_tables = filter(warehouse.keeps, [tables.CLAIMS_TYPED, tables.CLAIMS_STAGE])
    caps = dict.fromkeys(staging_tables, stage_cap) | {tables.SPENDING_FACT: fact_cap}

    with warehouse.revision() as draft:

        def purge_outliers(table: Table, cap: int) -> DataFrame:
            affected_partitions = _list_year_partitions(warehouse, table, year, cap)
            df = warehouse.read(table).filter(
                col(table.partition).isin(affected_partitions)
            )
            with warehouse.file_by_file(table):
                return draft.write(
                    table,
                    incident.purge(df, year, cap),
                    affected_partitions,
                    clustered=True,
                )

        def overwrite_summary(table: Table, summary_df: DataFrame) -> DataFrame:
            months = _list_year_partitions(warehouse, table, year)
            return draft.write(table, summary_df, months, clustered=True)

        repaired = map_concurrently(spark, purge_outliers, caps)
        with steps.monthly_summary_updates(
            warehouse, repaired[tables.SPENDING_FACT]
        ) as updates:
            repaired |= map_concurrently(spark, overwrite_summary, updates)

        checks = {
            table.name: (df, caps.get(table, fact_cap))
            for table, df in repaired.items()
        }
        outlier_counts = steps.report_metrics(
            "repair", incident.count_remaining_outliers(checks, year)
        )
        over_cap = {row["table_name"]: row["over_cap"] for row in outlier_counts}
        for table in caps:
            steps.require_equal(
                f"outliers left in {table.name}", over_cap[table.name], 0
            )
    update_outdated_analytics(warehouse)
    return outlier_counts


def _list_year_partitions(
    warehouse: Warehouse, table: Table, year: int, cap: int = 0
) -> list[str]:
    """List the year's month partitions, or the load partitions with an amount over ``cap`` that year."""
    if table.partition == "claim_month":
        return [
            month
            for month in warehouse.partitions(table)
            if month.startswith(f"{year:04d}-")
        ]
    outliers_df = incident.filter_by_year(warehouse.read(table), year).filter(
        f"total_paid > {cap}"
    )
    return [
        load_id
        for (load_id,) in outliers_df.select(table.partition).distinct().collect()
    ]


def reload_months(
    spark: SparkSession,
    warehouse_dir: str,
    restated_df: DataFrame,
    enricher: Enricher | None = None,
    analytics: bool = True,
) -> list[str]:
    """Overwrite every month partition present in the raw restated claims.

    The typed claims, fact and existing monthly tables are committed together, and rejected rows
    are quarantined. ``enricher`` defaults to the warehouse's own dimensions. If ``analytics`` is
    false, refreshing the percentile and integrity tables is deferred to a later job. Returns the
    reloaded months.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    writer, months = run_concurrently(
        spark,
        lambda: MonthPartitionWriter(warehouse, enricher),
        lambda: sorted(count_rows_by_month(staging.cast_claims(restated_df))),
    )
    load = Load.restated(months)
    rejected_df = staging.get_rejected_claims(restated_df, writer.rule.acceptance)
    with warehouse.revision() as draft:

        def overwrite_months(table: Table, rule: str) -> None:
            writer.replace(draft, table, staging.cast_claims(restated_df, rule), months)

        draft.append(
            tables.QUARANTINE,
            load.id,
            quarantine.build_record_entries(rejected_df, load.started),
        )
        map_concurrently(spark, overwrite_months, writer.acceptance)
    steps.log.info("replaced months: %s", months)
    if analytics:
        update_outdated_analytics(warehouse)
    return months


def rebuild_months(
    spark: SparkSession,
    warehouse_dir: str,
    start_date: date = date.min,
    end_date: date = date.max,
    enricher: Enricher | None = None,
) -> list[str]:
    """Append streamed and reprocessed staging rows to the typed claims and fact tables exactly once.

    Affected months are checked before commit to hold both their existing and new rows; other
    months are untouched. Processed loads are recorded in the same revision, so the job is
    idempotent. Returns the months from ``start_date`` to ``end_date`` that received new fact rows.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    run_id = new_run_id()
    writer = MonthPartitionWriter(warehouse, enricher)
    incremental_ids = list_incremental_partitions(warehouse)
    staged_df = warehouse.read_if_kept(tables.CLAIMS_STAGE).filter(
        in_range("claim_month", start_date, end_date)
    )
    processed_loads_df = warehouse.read_if_kept(tables.CARRIED_LOADS)
    join_keys = list(tables.CARRIED_LOADS.columns)

    def get_pending_rows(table: Table, rule: str) -> DataFrame:
        load_ids = [
            load_id
            for load_id in incremental_ids
            if rule == staging.STRICT_RULE or not load_id.endswith(AMENDED_SUFFIX)
        ]
        build_id = lit(warehouse.notes(table).get("build", table.name))
        df = staged_df.filter(staged_df.load_id.isin(load_ids)).withColumn(
            "build", build_id
        )
        return checkpoint_as_table(df.join(processed_loads_df, join_keys, "left_anti"))

    pending_by_table = map_concurrently(spark, get_pending_rows, writer.acceptance)
    with warehouse.revision() as draft:
        months_by_table = map_concurrently(
            spark, partial(writer.add, draft), pending_by_table
        )
        if any(months_by_table.values()):
            entries_df = (
                quality.union_all(list(pending_by_table.values()))
                .select(*join_keys)
                .distinct()
            )
            draft.append(tables.CARRIED_LOADS, run_id, entries_df)
    steps.log.info("months with new rows: %s", months_by_table[tables.SPENDING_FACT])
    update_outdated_analytics(warehouse)
    return months_by_table[tables.SPENDING_FACT]


def reprocess_quarantine(
    spark: SparkSession, warehouse_dir: str, reviews_df: DataFrame
) -> DataFrame:
    """Apply review corrections to quarantined claims and move valid rows to the staging table.

    Covers every load from :func:`list_active_loads`, regardless of which job quarantined it. Rows
    are removed from quarantine and added to staging in the same revision, so a rerun adds no
    duplicates. Returns the outcome of every entry, which is also persisted for auditing.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    reload_id = new_run_id()
    quarantined_df = warehouse.read(tables.QUARANTINE)
    load_ids = list_active_loads(warehouse)
    if warehouse.keeps(tables.CLAIMS_STAGE):
        warehouse.require(tables.CLAIMS_STAGE)
    reviewed_df = quarantine.apply_reviews(
        quarantined_df.filter(quarantined_df.load_id.isin(load_ids)), reviews_df
    )
    had_valid_month = is_month("get_json_object(raw_row_content, '$.claim_from_month')")
    suffix_expr = f"if({had_valid_month} AND NOT startswith(load_id, '{STREAMED}'), '{AMENDED_SUFFIX}', '')"
    new_load_id = expr(f"concat(load_id, '{REVIEWED}{reload_id}', {suffix_expr})")

    with warehouse.revision() as draft:
        outcomes_df = draft.append(tables.REVIEW_OUTCOMES, reload_id, reviewed_df)
        is_reloaded = f"outcome = '{quarantine.RELOADED}'"
        corrected_df = outcomes_df.filter(is_reloaded).withColumn(
            "load_id", new_load_id
        )
        typed_df = staging.cast_claims(
            corrected_df, staging.STRICT_RULE, ["source_file_name", "load_id"]
        )
        run_concurrently(
            spark,
            lambda: draft.write(tables.CLAIMS_STAGE, typed_df, partitions=[]),
            lambda: draft.write(
                tables.QUARANTINE, outcomes_df.filter(f"NOT {is_reloaded}"), load_ids
            ),
        )
    return warehouse.read_partition(tables.REVIEW_OUTCOMES, reload_id)
