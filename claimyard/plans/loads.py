"""Jobs that load CSV files from a landing directory into validated warehouse tables.

Load codes and providers before claims, because the fact table denormalizes both dimensions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimyard.concurrency import map_concurrently, run_concurrently
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators import quality, quarantine, staging
from claimyard.operators.codes import clean_codes, code_changes, get_latest_codes
from claimyard.operators.fact import Enricher, AttributeRefresh
from claimyard.plans import steps
from claimyard.plans.lineage import ALL_STAGED_RULE, Load, is_whole
from claimyard.plans.months import MonthPartitionWriter, refresh_fact_partitions
from claimyard.plans.refresh import update_outdated_analytics
from claimyard.sources import tables
from claimyard.sources.landing import (
    CLAIMS_LAYOUT,
    CODE_LIST_LAYOUT,
    REGISTRY_LAYOUT,
    CsvLayout,
    LandingBatch,
)
from claimyard.sources.scratch import checkpoint
from claimyard.sources.warehouse import Warehouse, new_run_id


def _with_received_at(batch: LandingBatch, load: Load) -> DataFrame:
    return batch.records.withColumn("received_at", lit(load.started))


def _land_claims(warehouse: Warehouse, landing_dir: str, load: Load) -> DataFrame:
    batch = LandingBatch.read(warehouse.spark, landing_dir, CLAIMS_LAYOUT)
    overwrite = warehouse.replace_with_partition
    raw_df, _, _ = run_concurrently(
        warehouse.spark,
        lambda: overwrite(tables.CLAIMS_RAW, load.id, _with_received_at(batch, load)),
        lambda: overwrite(tables.LOADED_FILES, load.id, batch.files),
        lambda: steps.append_malformed(warehouse, batch.malformed, load),
    )
    return raw_df


def load_raw_claims(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the raw claims with the landed records, and quarantine malformed lines."""
    raw_df = _land_claims(Warehouse.open(spark, warehouse_dir), landing_dir, Load())
    steps.report_row_count(tables.CLAIMS_RAW.name, raw_df)
    return raw_df


def load_claims(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    providers: DataFrame | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Load landed claim files into the raw, quarantine, staging and fact tables.

    Validation is strict, and no row is dropped for its amount. Reports use a different rule, so
    they keep deriving their rows from the raw table until the warehouse is refreshed. ``providers``
    and ``codes`` default to the warehouse's dimensions. Returns the stored fact table.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    load = Load()
    job_name = "load_claims"
    providers = (
        warehouse.read(tables.PROVIDER_DIMENSION) if providers is None else providers
    )
    codes = warehouse.read(tables.HCPCS_DIMENSION) if codes is None else codes

    raw_df, enricher, _ = run_concurrently(
        spark,
        lambda: _land_claims(warehouse, landing_dir, load),
        lambda: Enricher(providers, codes),
        lambda: steps.store_calendar(warehouse),
    )
    staged_df, rejected_df = steps.stage_or_quarantine(warehouse, raw_df, load)
    claims_df = ALL_STAGED_RULE.fact_rows(staged_df)
    metadata = ALL_STAGED_RULE.notes
    orphans_df = quality.orphan_keys(
        staged_df, enricher.providers.rows, enricher.codes.rows
    )
    fact_df, _ = run_concurrently(
        spark,
        lambda: steps.store_enriched(
            warehouse, tables.SPENDING_FACT, claims_df, enricher, **metadata
        ),
        lambda: steps.report_findings(
            warehouse, job_name, tables.ORPHAN_KEYS, orphans_df
        ),
    )
    steps.store_monthly_tables(warehouse, fact_df)

    layers = {
        tables.CLAIMS_RAW: raw_df,
        tables.QUARANTINE: rejected_df,
        tables.CLAIMS_STAGE: staged_df,
        tables.SPENDING_FACT: fact_df,
    }
    raw_count, rejected_count, staged_count, fact_count = steps.report_layers(
        warehouse, job_name, layers
    ).values()
    steps.require_equal(
        "staged and rejected claims", staged_count + rejected_count, raw_count
    )
    steps.require_equal("fact rows", fact_count, staged_count)
    update_outdated_analytics(warehouse)
    return fact_df


def add_claim_files(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> list[str]:
    """Incrementally load new claim files into an existing warehouse and update downstream tables.

    Files are identified by name and content, so the load is idempotent. The raw, typed, staging,
    quarantine, fact and monthly summary tables are updated in a single revision, and only for
    months with new rows. Returns the affected months of the fact table.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    load = Load.added()
    months_by_table = {}
    raw_load_ids = warehouse.partitions(tables.CLAIMS_RAW)
    if not raw_load_ids:
        raise FileNotFoundError(
            f"{tables.CLAIMS_RAW.path(warehouse.root)} has no load to add to"
        )
    # Treat files as new if their load is no longer in the raw table.
    loaded_files_df = warehouse.read_if_kept(tables.LOADED_FILES).filter(
        col("load_id").isin(raw_load_ids)
    )
    batch, writer = run_concurrently(
        spark,
        lambda: LandingBatch.read(spark, landing_dir, CLAIMS_LAYOUT).without(
            loaded_files_df
        ),
        lambda: MonthPartitionWriter(warehouse),
    )
    if not batch.files.isEmpty():
        with warehouse.revision() as revision:
            raw_df = revision.append(
                tables.CLAIMS_RAW, load.id, _with_received_at(batch, load)
            )
            rejected_df = staging.get_rejected_claims(raw_df, writer.rule.acceptance)
            appends = {
                tables.LOADED_FILES: batch.files,
                tables.QUARANTINE: quarantine.build_record_entries(
                    rejected_df, load.started
                ).unionByName(
                    quarantine.build_line_entries(batch.malformed, load.started)
                ),
            }
            if staged_load_ids := warehouse.partitions(tables.CLAIMS_STAGE):
                # An incremental-only staging table gets no raw claims, but must not become stale.
                has_full_load = lit(any(map(is_whole, staged_load_ids)))
                appends[tables.CLAIMS_STAGE] = staging.stage_claims(raw_df).filter(
                    has_full_load
                )
            typed_by_table = {
                table: staging.cast_claims(raw_df, rule)
                for table, rule in writer.acceptance.items()
            }
            months_by_table, _ = run_concurrently(
                spark,
                lambda: map_concurrently(
                    spark, partial(writer.add, revision), typed_by_table
                ),
                lambda: map_concurrently(
                    spark,
                    lambda table, df: revision.append(table, load.id, df),
                    appends,
                ),
            )
    update_outdated_analytics(warehouse)
    return months_by_table.get(tables.SPENDING_FACT, [])


def _resolve_staged_claims(warehouse: Warehouse, claims: DataFrame | None) -> DataFrame:
    """Return ``claims`` for orphan key checks, defaulting to the staging table (empty if absent)."""
    return warehouse.read_if_kept(tables.CLAIMS_STAGE) if claims is None else claims


def _read_records(
    spark: SparkSession, landing_dir: str, layout: CsvLayout
) -> DataFrame:
    """Read a dimension's landed files and log the number of malformed lines skipped."""
    batch = LandingBatch.read(spark, landing_dir, layout)
    steps.report_row_count(f"malformed lines skipped in {landing_dir}", batch.malformed)
    return batch.records


def load_providers(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Load landed registry files into the raw, clean and dimension tables for providers.

    Reports duplicate NPIs, and billing providers in the staged ``claims`` that are missing from
    the new dimension. Returns the stored dimension.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    job_name = "load_providers"
    raw_df = warehouse.replace(
        tables.NPI_RAW, _read_records(spark, landing_dir, REGISTRY_LAYOUT)
    )
    clean_df, dimension_df = steps.store_provider_layers(warehouse, raw_df)

    layers = {
        tables.NPI_RAW: raw_df,
        tables.PROVIDER_CLEAN: clean_df,
        tables.PROVIDER_DIMENSION: dimension_df,
    }
    duplicates_df = quality.duplicate_keys("provider", clean_df, "npi")
    orphans_df = quality.orphan_keys(
        _resolve_staged_claims(warehouse, claims), providers=dimension_df
    )
    _report_dimension(warehouse, job_name, layers, duplicates_df, orphans_df)
    update_outdated_analytics(warehouse)
    return dimension_df


def load_codes(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Load landed code list files into the raw, clean and dimension tables for procedure codes.

    Reports duplicate codes, and codes in the staged ``claims`` that are missing from the new
    dimension. Returns the stored dimension.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    job_name = "load_codes"
    raw_df = warehouse.replace(
        tables.HCPCS_RAW, _read_records(spark, landing_dir, CODE_LIST_LAYOUT)
    )
    clean_df, dimension_df = steps.store_code_layers(warehouse, raw_df)

    layers = {
        tables.HCPCS_RAW: raw_df,
        tables.HCPCS_CLEAN: clean_df,
        tables.HCPCS_DIMENSION: dimension_df,
    }
    duplicates_df = quality.duplicate_keys("hcpcs", clean_df, "hcpcs_code")
    orphans_df = quality.orphan_keys(
        _resolve_staged_claims(warehouse, claims), codes=dimension_df
    )
    _report_dimension(warehouse, job_name, layers, duplicates_df, orphans_df)
    return dimension_df


def update_codes(
    spark: SparkSession, landing_dir: str, warehouse_dir: str
) -> DataFrame:
    """Apply a new code list release to an existing warehouse, regardless of its effective dates.

    The code tables, the code descriptions in the fact and monthly summary tables, and the change
    log are updated in a single revision. Returns the added, removed and changed codes with their
    spending.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    update_id = new_run_id()
    old_codes_df = warehouse.read(tables.HCPCS_DIMENSION)
    fact_df = warehouse.read(tables.SPENDING_FACT)
    spending_aggs = to_aliased_columns(
        fact_rows="count(*)", total_paid="sum(total_paid)"
    )
    records_df, spending_df = run_concurrently(
        spark,
        lambda: _read_records(spark, landing_dir, CODE_LIST_LAYOUT),
        lambda: checkpoint(fact_df.groupBy("hcpcs_code").agg(*spending_aggs)),
    )
    with warehouse.revision() as revision:
        clean_df = revision.write(
            tables.HCPCS_CLEAN,
            clean_codes(revision.write(tables.HCPCS_RAW, records_df)),
        )
        new_codes_df = revision.write(
            tables.HCPCS_DIMENSION, get_latest_codes(clean_df)
        )
        counts = new_codes_df.selectExpr(
            "count(*)", "count(DISTINCT hcpcs_code)"
        ).first()
        steps.require_equal("rows of the code dimension", *counts)
        changes_df = (
            code_changes(old_codes_df, new_codes_df)
            .join(spending_df, "hcpcs_code", "left")
            .fillna(0, "fact_rows")
        )
        run_concurrently(
            spark,
            lambda: revision.append(tables.CODE_CHANGES, update_id, changes_df),
            lambda: refresh_fact_partitions(
                warehouse,
                revision,
                AttributeRefresh.of_codes(fact_df, spending_df, new_codes_df),
            ),
        )
    warehouse.mark_current(tables.SPENDING_FACT, tables.HCPCS_DIMENSION)
    update_outdated_analytics(warehouse)
    return warehouse.read_partition(tables.CODE_CHANGES, update_id)


def _report_dimension(
    warehouse: Warehouse,
    job_name: str,
    layers: dict,
    duplicates_df: DataFrame,
    orphans_df: DataFrame,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: steps.report_layers(warehouse, job_name, layers),
        lambda: steps.report_findings(
            warehouse, job_name, tables.DUPLICATE_KEYS, duplicates_df
        ),
        lambda: steps.report_findings(
            warehouse, job_name, tables.ORPHAN_KEYS, orphans_df
        ),
    )
