"""Update month partitions of the stored claims and keep dependent tables in sync."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from claimyard.concurrency import map_concurrently, run_concurrently
from claimyard.functions.sql import literal
from claimyard.operators import staging
from claimyard.operators.fact import Enricher, AttributeRefresh
from claimyard.plans import steps
from claimyard.plans.lineage import REPORTING_RULE, FactRule
from claimyard.sources.tables import (
    CLAIM_COLUMNS,
    CLAIMS_RAW,
    CLAIMS_TYPED,
    HCPCS_DIMENSION,
    PROVIDER_DIMENSION,
    SPENDING_FACT,
    Table,
)
from claimyard.sources.warehouse import StagedWrite, Warehouse, repartition_for_write


def count_rows_by_month(claims_df: DataFrame) -> dict[str, int]:
    """Return the row count per month, keyed by partition value."""
    counts_df = (
        claims_df.groupBy("claim_month")
        .count()
        .selectExpr("string(claim_month)", "count")
    )
    return dict(counts_df.collect())


def filter_by_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter to the given months, with partition pruning on stored tables."""
    return df.filter(
        f"string(claim_month) IN ({', '.join(map(literal, [None, *months]))})"
    )


def _write_monthly_sums(
    warehouse: Warehouse,
    revision: StagedWrite,
    fact_df: DataFrame,
    months: Collection[str],
) -> None:
    with steps.monthly_summary_updates(warehouse, fact_df) as summaries:
        map_concurrently(
            warehouse.spark,
            partial(revision.write, partitions=months, clustered=True),
            summaries,
        )


class MonthPartitionWriter:
    """Writes month partitions of the typed and fact tables to a revision, using each table's rule."""

    def __init__(self, warehouse: Warehouse, enricher: Enricher | None = None) -> None:
        """Initialize the writer. The default ``enricher`` uses the warehouse's dimensions."""
        warehouse.require(SPENDING_FACT)
        if CLAIMS_RAW.name in warehouse.outdated_by(SPENDING_FACT):
            raise steps.CheckFailed(
                "the raw claims are newer than the fact; refresh it first"
            )
        self._warehouse = warehouse
        self.rule = FactRule.of(warehouse)
        self._enricher = enricher or Enricher(
            warehouse.read(PROVIDER_DIMENSION), warehouse.read(HCPCS_DIMENSION)
        )
        # Reports ignore a fact table built with another rule and only see changes to typed claims.
        needs_typed = self.rule != REPORTING_RULE and warehouse.keeps(CLAIMS_RAW)
        if needs_typed and not warehouse.is_current(CLAIMS_TYPED):
            warehouse.replace(
                CLAIMS_TYPED, staging.cast_claims(warehouse.read(CLAIMS_RAW))
            )
        rules = {
            CLAIMS_TYPED: staging.LENIENT_RULE,
            SPENDING_FACT: self.rule.acceptance,
        }
        self.acceptance = {
            table: rule for table, rule in rules.items() if warehouse.keeps(table)
        }

    def _rows_for(self, table: Table, typed_df: DataFrame) -> DataFrame:
        typed_df = typed_df.selectExpr(*CLAIM_COLUMNS)
        return self.rule.fact_rows(typed_df) if table is SPENDING_FACT else typed_df

    def _write(
        self, revision: StagedWrite, table: Table, df: DataFrame, months: Collection
    ) -> DataFrame:
        if table is not SPENDING_FACT:
            self._warehouse.require(table)
            return revision.write(table, df, months)
        enriched_df = steps.enrich_for_table(table, df, self._enricher)
        fact_df = revision.write(table, enriched_df, months, clustered=True)
        _write_monthly_sums(self._warehouse, revision, fact_df, months)
        return fact_df

    def replace(
        self,
        revision: StagedWrite,
        table: Table,
        typed_df: DataFrame,
        months: Collection,
    ) -> None:
        """Overwrite the given month partitions of ``table`` with the typed claims."""
        self._write(revision, table, self._rows_for(table, typed_df), months)

    def add(
        self, revision: StagedWrite, table: Table, typed_df: DataFrame
    ) -> list[str]:
        """Add typed claims to their month partitions in ``table`` and return the affected months."""
        new_df = self._rows_for(table, typed_df)
        if added_by_month := count_rows_by_month(new_df):
            existing_df = filter_by_months(
                self._warehouse.read(table), added_by_month
            ).select(*new_df.columns)
            written_df = self._write(
                revision, table, existing_df.unionByName(new_df), added_by_month
            )
            written_count, existing_count = run_concurrently(
                self._warehouse.spark, written_df.count, existing_df.count
            )
            steps.require_equal(
                f"rows of {table.name}",
                written_count,
                existing_count + sum(added_by_month.values()),
            )
        return sorted(added_by_month)


def refresh_fact_partitions(
    warehouse: Warehouse, revision: StagedWrite, refresh: AttributeRefresh
) -> list[str]:
    """Rewrite the fact and summary partitions with stale attributes and return their months."""
    if months := sorted(count_rows_by_month(refresh.stale_rows())):
        affected_df = filter_by_months(refresh.fact, months)
        refreshed_df = refresh(affected_df)
        row_count = affected_df.count()
        if not refresh.in_place:
            refreshed_df = repartition_for_write(SPENDING_FACT, refreshed_df, row_count)
        with warehouse.file_by_file(SPENDING_FACT):
            written_df = revision.write(
                SPENDING_FACT, refreshed_df, months, clustered=True
            )
        steps.require_equal(
            "rows of the refreshed months", written_df.count(), row_count
        )
        _write_monthly_sums(warehouse, revision, written_df, months)
    steps.log.info("refreshed months of the fact: %s", months)
    return months
