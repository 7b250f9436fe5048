"""Data layers for reports, available with or without a materialized warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimyard.operators import codes, incident, peers, providers, staging
from claimyard.operators.fact import Enricher, Selection, filter_fact
from claimyard.operators.integrity import RegistryValidator, compute_monthly_counts
from claimyard.plans.lineage import REPORTING_RULE, FactRule, is_whole
from claimyard.sources import tables
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse


class Layers:
    """Read access to the tables in a data directory.

    Materialized layers are read from storage if they are up to date. All others are derived at
    query time, where column pruning limits cleaning to the columns the query uses. A partially
    written table raises an error, because deriving it instead would hide the changes it contained.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._warehouse = Warehouse(spark, data_dir)
        if self._warehouse.unfinished_revisions():
            raise RuntimeError(
                f"a job is changing {data_dir}; if it has stopped, run it again"
            )

    def source(self, table: Table) -> DataFrame:
        """Read a source table, checking that it is complete if the warehouse wrote it."""
        if self._warehouse.wrote(table):
            self._warehouse.require(table)
        return table.read(self._warehouse.spark, self._warehouse.root)

    def stores_any(self, *layers: Table) -> bool:
        """Return whether any of the given layers is fully or partially materialized."""
        return any(map(self._warehouse.keeps, layers))

    def as_stored(self, table: Table) -> DataFrame:
        """Read a stored table for validation, regardless of its freshness or build rule."""
        return self._warehouse.read(table)

    def _serves(self, table: Table, despite: Iterable[Table] = ()) -> bool:
        """Return whether reports can use the stored table, ignoring changes to ``despite`` tables."""
        if not self.stores_any(table):
            return False
        self._warehouse.require(table)
        if (
            table is tables.SPENDING_FACT
            and FactRule.of(self._warehouse) != REPORTING_RULE
        ):
            return False
        return self._warehouse.outdated_by(table) <= {source.name for source in despite}

    def _stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        return self.source(table) if self._serves(table) else derive()

    @cached_property
    def raw_claims(self) -> DataFrame:
        """The raw claims."""
        return self.source(tables.CLAIMS_RAW)

    @cached_property
    def raw_registry(self) -> DataFrame:
        """The raw provider registry."""
        return self.source(tables.NPI_RAW)

    @cached_property
    def _registry_in_use(self) -> DataFrame:
        return self.source(tables.NPI_RAW.only(*providers.SOURCE_COLUMNS))

    @cached_property
    def raw_codes(self) -> DataFrame:
        """The raw procedure code list."""
        return self.source(tables.HCPCS_RAW)

    @cached_property
    def typed(self) -> DataFrame:
        """All typed claims with a valid month, including the incident's corrupt amounts."""
        return self._stored_or(
            tables.CLAIMS_TYPED, lambda: staging.cast_claims(self.raw_claims)
        )

    def _typed_around(
        self, first_month: date | None, last_month: date | None
    ) -> DataFrame:
        """Return :attr:`typed` for at least this month range, pushing the filter down to raw scans."""
        if self._serves(tables.CLAIMS_TYPED):
            return self.typed
        return staging.cast_claims(
            staging.filter_raw_claims_between(self.raw_claims, first_month, last_month)
        )

    def typed_of_year(self, year: int) -> DataFrame:
        """Return one year of :attr:`typed` without scanning files from other years."""

        def derive() -> DataFrame:
            return staging.cast_claims(
                staging.filter_raw_claims_by_year(self.raw_claims, year)
            )

        return incident.filter_by_year(
            self._stored_or(tables.CLAIMS_TYPED, derive), year
        )

    @cached_property
    def stage(self) -> DataFrame:
        """Typed claims that pass strict validation.

        If the staging table has only incremental loads, valid raw claims are unioned in.
        """
        if not self._serves(tables.CLAIMS_STAGE):
            return staging.stage_claims(self.raw_claims)
        staged_df = self.source(tables.CLAIMS_STAGE).drop("load_id")
        has_full_load = any(
            map(is_whole, self._warehouse.partitions(tables.CLAIMS_STAGE))
        )
        if has_full_load or not self.stores_any(tables.CLAIMS_RAW):
            return staged_df
        return staged_df.unionByName(staging.stage_claims(self.raw_claims))

    @cached_property
    def _fact_has_the_claims(self) -> bool:
        dimensions = [tables.PROVIDER_DIMENSION, tables.HCPCS_DIMENSION]
        return self._serves(tables.SPENDING_FACT, despite=dimensions)

    @cached_property
    def claims(self) -> DataFrame:
        """Fact rows with their service category, but without dimension attributes."""
        if not self._fact_has_the_claims:
            return fact_rows(self.typed)
        return self.source(tables.SPENDING_FACT).select(
            *tables.CLAIM_COLUMNS, "service_category"
        )

    def claims_in(self, selection: Selection) -> DataFrame:
        """Return the :attr:`claims` that match ``selection``, pruning other months at scan time."""
        if self._fact_has_the_claims:
            claims_df = self.claims
        else:
            claims_df = fact_rows(
                self._typed_around(selection.first_month, selection.last_month)
            )
        return selection(claims_df, lambda: self.providers)

    def claims_of_year(self, year: int) -> DataFrame:
        """Return one year of :attr:`claims` without scanning files from other years."""
        return self.claims_in(
            Selection(first_month=date(year, 1, 1), last_month=date(year, 12, 1))
        )

    @cached_property
    def latest_month(self) -> date | None:
        """The latest month across all :attr:`claims`, excluded from trends regardless of filters."""
        return self.claims.selectExpr("max(claim_month)").first()[0]

    def role_view(self, selection: Selection) -> DataFrame:
        """Return the selected fact rows for one provider role, without joining the other role."""
        if self._serves(tables.SPENDING_FACT):
            return filter_fact(self.fact, selection)
        enricher = Enricher(self.providers, self.codes, roles=[selection.role])
        return filter_fact(
            enricher(self.claims_in(replace(selection, states=None))), selection
        )

    @cached_property
    def checked_claims(self) -> DataFrame:
        """:attr:`claims` with a flag per role for identifiers missing from the registry."""
        return RegistryValidator(self.registered)(self.claims)

    @cached_property
    def monthly_integrity(self) -> DataFrame:
        """Total and invalid row counts per month."""
        return compute_monthly_counts(self.checked_claims)

    @cached_property
    def fact(self) -> DataFrame:
        """The full spending fact table."""
        fact_df = self._stored_or(
            tables.SPENDING_FACT,
            lambda: Enricher(self.providers, self.codes)(self.claims),
        )
        return fact_df.selectExpr(*tables.SPENDING_FACT.columns)

    @cached_property
    def clean_providers(self) -> DataFrame:
        """Cleaned registry records, including every usable version."""
        return self._stored_or(
            tables.PROVIDER_CLEAN,
            lambda: providers.clean_providers(self._registry_in_use),
        )

    @cached_property
    def providers(self) -> DataFrame:
        """The provider dimension, with standardized states."""
        return self._stored_or(
            tables.PROVIDER_DIMENSION,
            lambda: providers.build_dimension(self.clean_providers),
        )

    @cached_property
    def registered(self) -> DataFrame:
        """The ``npi`` column of :attr:`providers`, far cheaper to derive than the full dimension."""
        return self._stored_or(
            tables.PROVIDER_DIMENSION,
            lambda: providers.get_registered_npis(self._registry_in_use),
        ).select("npi")

    @cached_property
    def clean_codes(self) -> DataFrame:
        """Cleaned procedure codes, including every version."""
        return self._stored_or(
            tables.HCPCS_CLEAN, lambda: codes.clean_codes(self.raw_codes)
        )

    @cached_property
    def codes(self) -> DataFrame:
        """The procedure code dimension."""
        return self._stored_or(
            tables.HCPCS_DIMENSION, lambda: codes.get_latest_codes(self.clean_codes)
        )

    @cached_property
    def percentiles(self) -> DataFrame:
        """Each provider's payments and percentile per role."""
        return self._stored_or(
            tables.PROVIDER_ROLE_PERCENTILES,
            lambda: peers.compute_role_percentiles(
                peers.build_role_summary(self.claims, self.providers)
            ),
        )


def fact_rows(typed_df: DataFrame) -> DataFrame:
    """Filter typed claims by the reporting rule and add their service category."""
    return REPORTING_RULE.fact_rows(typed_df)
