"""Reusable job steps, each of which writes one warehouse layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from claimyard.concurrency import map_concurrently, run_concurrently
from claimyard.operators import (
    calendar,
    codes,
    identifiers,
    incident,
    peers,
    providers,
    quality,
    quarantine,
    resubmissions,
)
from claimyard.operators.fact import MONTHLY_SUMMARIES, Enricher, monthly_sums
from claimyard.operators.shards import SHARD_COLUMN, RangeShards
from claimyard.operators.staging import (
    STRICT_RULE,
    get_rejected_claims,
    stage_claims,
    cast_claims,
)
from claimyard.plans.lineage import LINES, Load, list_quarantine_loads
from claimyard.sources import tables
from claimyard.sources.scratch import checkpoint_as_table
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import (
    Warehouse,
    repartition_for_write,
    new_run_id,
    presort,
    get_sort_partition_count,
)

log = logging.getLogger("claimyard")


class CheckFailed(RuntimeError):
    """Raised when a cross-table invariant is violated."""


def require_equal(label: str, actual: int, expected: int) -> None:
    """Raise :class:`CheckFailed` if the two counts differ."""
    if actual != expected:
        raise CheckFailed(f"{label}: found {actual:,}, expected {expected:,}")


def report_row_count(label: str, df: DataFrame) -> int:
    """Log and return the row count of a stored table."""
    row_count = df.count()
    log.info("%s: %d rows", label, row_count)
    return row_count


def report_metrics(label: str, summary_df: DataFrame) -> list[dict]:
    """Collect, log and return a summary, which must have a small, fixed number of rows."""
    metrics = [row.asDict() for row in summary_df.collect()]
    for row in metrics:
        log.info("%s: %s", label, row)
    return metrics


def store_stage(warehouse: Warehouse, raw_df: DataFrame, load: Load) -> DataFrame:
    """Overwrite the staging table with the claims that pass strict validation."""
    stored_df = warehouse.replace_with_partition(
        tables.CLAIMS_STAGE, load.id, stage_claims(raw_df)
    )
    return stored_df.selectExpr(*tables.CLAIM_COLUMNS)


def append_rejected(
    warehouse: Warehouse, raw_df: DataFrame, load: Load, rule: str = STRICT_RULE
) -> DataFrame:
    """Append claims that fail ``rule`` to the quarantine table and return the new entries."""
    entries_df = quarantine.build_record_entries(
        get_rejected_claims(raw_df, rule), load.started
    )
    return warehouse.put_partition(tables.QUARANTINE, load.id, entries_df)


def append_malformed(
    warehouse: Warehouse, malformed_df: DataFrame, load: Load
) -> DataFrame:
    """Append malformed lines to the quarantine table and return the new entries."""
    entries_df = quarantine.build_line_entries(malformed_df, load.started)
    return warehouse.put_partition(tables.QUARANTINE, load.id + LINES, entries_df)


def quarantine_history(warehouse: Warehouse) -> DataFrame:
    """Return quarantine entry counts by load, file and error category."""
    load_id = regexp_replace("load_id", f"{LINES}$", "")
    entries_df = warehouse.read(tables.QUARANTINE).withColumn("load_id", load_id)
    return quarantine.quarantine_history(entries_df, list_quarantine_loads(warehouse))


def stage_or_quarantine(
    warehouse: Warehouse, raw_df: DataFrame, load: Load
) -> list[DataFrame]:
    """Route each raw claim to staging or quarantine and return this load's rows from both."""
    return run_concurrently(
        warehouse.spark,
        lambda: store_stage(warehouse, raw_df, load),
        lambda: append_rejected(warehouse, raw_df, load),
    )


def run_quality_gate(
    warehouse: Warehouse,
    raw_df: DataFrame,
    code_list_df: DataFrame,
    waived: Collection[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Write claims that pass the data quality rules, quarantine the rest, and return both."""
    checked_df = quarantine.with_failed_rules(raw_df, code_list_df, waived=waived)
    valid_df = checked_df.filter("failed_rules = ''")
    invalid_df = checked_df.filter("failed_rules <> ''")
    passed_df, quarantined_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.GATE_PASSED, valid_df),
        lambda: warehouse.put_partition(
            tables.GATE_QUARANTINE, new_run_id(), invalid_df
        ),
    )
    return passed_df, quarantined_df


def store_code_layers(
    warehouse: Warehouse, raw_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the clean code table and the code dimension."""
    clean_df = warehouse.replace(tables.HCPCS_CLEAN, codes.clean_codes(raw_df))
    return clean_df, warehouse.replace(
        tables.HCPCS_DIMENSION, codes.get_latest_codes(clean_df)
    )


def store_provider_dimension(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Overwrite the provider dimension and its state reference table."""
    dimension_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.PROVIDER_DIMENSION, providers.build_dimension(clean_df)
        ),
        lambda: warehouse.replace(
            tables.STATE_REFERENCE, providers.state_reference(warehouse.spark)
        ),
    )
    return dimension_df


def store_provider_layers(
    warehouse: Warehouse, raw_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the clean provider table and the provider dimension."""
    clean_df = warehouse.replace(
        tables.PROVIDER_CLEAN, providers.clean_providers(raw_df)
    )
    return clean_df, store_provider_dimension(warehouse, clean_df)


def store_provider_master(
    warehouse: Warehouse, dimension_df: DataFrame, unknown_df: DataFrame
) -> DataFrame:
    """Overwrite the unknown providers and the master table of registered and unknown providers."""
    unknown_df = warehouse.replace(tables.UNKNOWN_PROVIDERS, unknown_df)
    master_df = identifiers.provider_master(dimension_df, unknown_df)
    return warehouse.replace(tables.PROVIDER_MASTER, master_df)


def store_calendar(warehouse: Warehouse) -> DataFrame:
    """Overwrite the date and service category dimensions and return the date dimension."""
    spark = warehouse.spark
    categories_df = calendar.build_service_category_dimension(spark)
    dates_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            tables.DATE_DIMENSION, calendar.build_date_dimension(spark)
        ),
        lambda: warehouse.replace(tables.SERVICE_CATEGORY_DIMENSION, categories_df),
    )
    return dates_df


def enrich_for_table(
    table: Table,
    claims: DataFrame,
    enricher: Enricher,
    clustered: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Enrich ``claims`` and cluster them for writing to ``table`` with minimal shuffling.

    Dimensions of any size are joined after the claims' single shuffle and sort, which keeps their
    string columns out of both. If all dimensions can be broadcast, claims that are already
    ``clustered`` are not shuffled. See :func:`repartition_for_write` for ``size``.
    """
    if not enricher.providers.fits and not clustered:
        # Checkpoint because dimension pruning, range sampling and the join all read the claims.
        claims = checkpoint_as_table(claims)
    joins = enricher.joins(claims)
    shards = (
        None
        if all(dimension.fits for dimension, _ in joins)
        else _shard_by_year_and_biller(claims)
    )
    if shards:
        claims = shards.rows()
    elif not clustered:
        claims = repartition_for_write(table, claims, size)
    claims = presort(table, claims)
    for dimension, join_specs in joins:
        if dimension.fits:
            claims = dimension.attach_each(claims, join_specs)
        else:
            claims = dimension.attach_within(shards, claims, join_specs)
    return claims.drop(SHARD_COLUMN)


def _shard_by_year_and_biller(claims: DataFrame) -> RangeShards:
    """Range-partition claims by year and billing provider; each shard writes one file per month.

    A biller's providers recur across months, so a shard needs far fewer provider rows than it has
    claims. More months per shard would reduce that further but produce small files.
    """
    key_exprs = "year(claim_month), nvl(billing_provider_npi, ''), claim_month, servicing_provider_npi"
    row_count = claims.count()
    num_partitions = get_sort_partition_count(claims.sparkSession, row_count)
    return RangeShards(
        claims, f"concat_ws(' ', {key_exprs})", row_count, num_partitions
    )


def store_enriched(
    warehouse: Warehouse,
    table: Table,
    claims: DataFrame,
    enricher: Enricher,
    clustered: bool = False,
    size: int | None = None,
    **metadata,
) -> DataFrame:
    """Overwrite the fact table or a monthly table with enriched ``claims``."""
    enriched_df = enrich_for_table(table, claims, enricher, clustered, size)
    return warehouse.replace(table, enriched_df, clustered=True, **metadata)


def store_latest_versions(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Purge outliers, write the latest and superseded claim versions, and return the latest."""
    versions_df = incident.purge(
        cast_claims(raw_df, keep=["source_file_name", "received_at"])
    )
    latest_df, superseded_df = resubmissions.split_versions(versions_df)
    input_count = versions_df.count()
    latest_df = repartition_for_write(tables.CLAIMS_LATEST, latest_df, input_count)
    stored_df, superseded_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.CLAIMS_LATEST, latest_df, clustered=True),
        lambda: warehouse.replace(tables.CLAIMS_SUPERSEDED, superseded_df).count(),
    )
    require_equal(
        "kept and superseded rows", stored_df.count() + superseded_count, input_count
    )
    return stored_df


def store_monthly_tables(
    warehouse: Warehouse, fact_df: DataFrame, only_kept: bool = True
) -> None:
    """Overwrite the existing monthly tables, or write both if ``only_kept`` is false."""
    target_tables = [
        table for table in MONTHLY_SUMMARIES if warehouse.keeps(table) or not only_kept
    ]
    with monthly_sums(fact_df, target_tables) as summaries:
        map_concurrently(
            warehouse.spark, partial(warehouse.replace, clustered=True), summaries
        )


def monthly_summary_updates(
    warehouse: Warehouse, fact_df: DataFrame
) -> AbstractContextManager:
    """Return :func:`monthly_sums` over the months in ``fact_df`` for each existing monthly table."""
    existing_tables = [table for table in MONTHLY_SUMMARIES if warehouse.keeps(table)]
    for table in existing_tables:
        warehouse.require(table)
    return monthly_sums(fact_df, existing_tables)


def store_percentiles(
    warehouse: Warehouse, claims: DataFrame, dimension_df: DataFrame
) -> DataFrame:
    """Overwrite the role summary and role percentile tables and return the percentiles."""
    summary_df = warehouse.replace(
        tables.PROVIDER_ROLE_SUMMARY, peers.build_role_summary(claims, dimension_df)
    )
    return warehouse.replace(
        tables.PROVIDER_ROLE_PERCENTILES, peers.compute_role_percentiles(summary_df)
    )


def report_layers(
    warehouse: Warehouse, job_name: str, layers: Mapping[Table, DataFrame]
) -> dict:
    """Write and log each layer's row and key counts and return the row count per table."""
    counts_df = quality.layer_counts({table.name: df for table, df in layers.items()})
    metrics = report_metrics(
        job_name, warehouse.put_partition(tables.LAYER_COUNTS, job_name, counts_df)
    )
    row_counts = {row["table_name"]: row["row_count"] for row in metrics}
    return {table: row_counts[table.name] for table in layers}


def report_findings(
    warehouse: Warehouse, job_name: str, table: Table, findings_df: DataFrame
) -> int:
    """Write a job's findings and log only their count, since their number is unbounded."""
    return report_row_count(
        f"{job_name} {table.name}",
        warehouse.put_partition(table, job_name, findings_df),
    )
