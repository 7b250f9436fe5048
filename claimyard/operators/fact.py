"""Build the spending fact table, its monthly aggregates, and denormalized or filtered views."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from claimyard.concurrency import run_concurrently
from claimyard.functions.identifiers import is_npi_shaped, classify_legacy_id
from claimyard.functions.measures import sum_measure
from claimyard.functions.sql import to_aliased_columns, over
from claimyard.operators import calendar
from claimyard.operators.lookup import Lookup
from claimyard.operators.roles import (
    BILLING,
    ID_COLUMNS,
    MEASURES,
    ROLES,
    condense,
    role_column,
)
from claimyard.sources.scratch import shared_shuffle
from claimyard.sources.tables import HCPCS_MONTHLY, PROVIDER_MONTHLY, Table

# Denormalized attributes, mapping each name in the fact table to its source dimension column.
PROVIDER_ATTRIBUTES = {
    "state": "provider_state_us",
    "type": "provider_type",
    "name": "provider_display_name",
}
CODE_ATTRIBUTES = {
    "hcpcs_description": "description",
    "hcpcs_short_description": "short_description",
    "hcpcs_status": "status",
}

_STATE_COLUMNS = tuple(role_column(role, "state") for role in ROLES)
_PAIR_MONTH_KEYS = ("claim_month", *ID_COLUMNS, "service_category")


class Enricher:
    """Joins dimension attributes onto claims without adding or dropping rows."""

    def __init__(
        self,
        providers: DataFrame,
        codes: DataFrame | None = None,
        attributes: Collection[str] = tuple(PROVIDER_ATTRIBUTES),
        roles: Collection[str] = ROLES,
    ) -> None:
        """Build lookups for the provider ``attributes`` and, if given, for ``codes``."""
        self._roles = roles
        self._attributes = {name: PROVIDER_ATTRIBUTES[name] for name in attributes}
        self.providers, self.codes = run_concurrently(
            providers.sparkSession,
            lambda: _build_lookup(providers, "npi", self._attributes),
            lambda: (
                None
                if codes is None
                else _build_lookup(codes, "hcpcs_code", CODE_ATTRIBUTES)
            ),
        )

    def joins(
        self, claims: DataFrame
    ) -> list[tuple[Lookup, dict[str, dict[str, str]]]]:
        """Return each lookup, prepared for ``claims``, with its column mappings per join key."""
        role_mappings = {
            role_column(role): {
                role_column(role, name): source
                for name, source in self._attributes.items()
            }
            for role in self._roles
        }
        joins = [(self.providers, role_mappings)]
        if self.codes is not None and "hcpcs_code" in claims.columns:
            joins.append((self.codes, {"hcpcs_code": CODE_ATTRIBUTES}))
        return [
            (lookup.trimmed_to(claims, *mappings), mappings)
            for lookup, mappings in joins
        ]

    def __call__(self, claims: DataFrame) -> DataFrame:
        """Left-join dimension attributes onto ``claims``; unmatched keys get nulls."""
        for lookup, mappings in self.joins(claims):
            claims = lookup.attach_each(claims, mappings)
        return claims


def _build_lookup(
    dimension: DataFrame, key: str, attributes: Mapping[str, str]
) -> Lookup:
    return Lookup(dimension.select(key, *attributes.values()), key)


def _summarize(
    claims: DataFrame, keys: Collection[str], attributes: Collection[str]
) -> DataFrame:
    """Aggregate by ``keys``, keeping any functionally dependent ``attributes`` that are present."""
    attribute_aggs = {
        name: f"max({name})" for name in attributes if name in claims.columns
    }
    return condense(claims, *keys, **attribute_aggs)


def provider_monthly(claims: DataFrame) -> DataFrame:
    """Sum measures by month, provider pair and service category.

    State columns are kept when the input is the fact table. For unenriched claims, aggregate
    first and enrich the smaller result.
    """
    return _summarize(claims, _PAIR_MONTH_KEYS, _STATE_COLUMNS)


def hcpcs_monthly(claims: DataFrame) -> DataFrame:
    """Aggregate like :func:`provider_monthly`, but also by HCPCS code, excluding null codes."""
    coded = claims.filter("hcpcs_code IS NOT NULL")
    return _summarize(
        coded, [*_PAIR_MONTH_KEYS, "hcpcs_code"], [*_STATE_COLUMNS, *CODE_ATTRIBUTES]
    )


MONTHLY_SUMMARIES = {PROVIDER_MONTHLY: provider_monthly, HCPCS_MONTHLY: hcpcs_monthly}


@contextmanager
def monthly_sums(
    fact: DataFrame, wanted: Collection[Table]
) -> Iterator[dict[Table, DataFrame]]:
    """Yield the ``wanted`` monthly aggregates, clustered by month and billing provider.

    Use the results only inside the ``with`` block. The aggregates have nearly as many rows as the
    claims, so the input is range-partitioned on the grouping keys and one shuffle serves both
    aggregations and their output layout. Code attributes account for most of the row size, so they
    are nulled before the shuffle and restored afterwards, unless they vary between months.
    """
    if not wanted:
        yield {}
        return
    code_lookup = _build_stable_description_lookup(fact)
    if code_lookup.fits:
        nulled_columns = {
            name: F.expr(f"if(_sole, NULL, {name})") for name in CODE_ATTRIBUTES
        }
        fact = code_lookup.attach(fact, "hcpcs_code", _sole="true").withColumns(
            nulled_columns
        )
    partitioned = fact.select(*HCPCS_MONTHLY.columns).repartitionByRange(
        *_PAIR_MONTH_KEYS
    )
    with shared_shuffle(partitioned) as shuffled:
        summaries = {table: MONTHLY_SUMMARIES[table](shuffled) for table in wanted}
        if code_lookup.fits and HCPCS_MONTHLY in summaries:
            restore = AttributeRefresh(
                shuffled,
                code_lookup,
                {"hcpcs_code": {name: name for name in CODE_ATTRIBUTES}},
            )
            summaries[HCPCS_MONTHLY] = restore(summaries[HCPCS_MONTHLY])
        yield summaries


def _build_stable_description_lookup(fact: DataFrame) -> Lookup:
    """Build a lookup of codes whose attributes are the same in all months of the fact table."""
    versions = fact.select("hcpcs_code", *CODE_ATTRIBUTES).distinct()
    version_counts = versions.selectExpr(
        "*", f"count(*) {over(['hcpcs_code'])} AS _wordings"
    )
    return Lookup(
        version_counts.filter("_wordings = 1").drop("_wordings"), "hcpcs_code"
    )


def aggregate_pair_activity(claims: DataFrame) -> DataFrame:
    """Aggregate claims by provider and role for the percentile and legacy tables.

    Each row has the ID for one role and null for the other. Measures cover payments only,
    excluding reversals, and ``claim_volume`` counts rows with a non-null claim line count.
    Only legacy IDs are split by category, so there is roughly one row per provider and role.
    """
    billing_col, servicing_col = ID_COLUMNS
    payment_sums = {
        name: sum_measure(name, where="total_paid > 0") for name in MEASURES
    }
    aggregates = to_aliased_columns(
        **payment_sums, claim_volume="count(total_claim_lines)"
    )
    category = to_aliased_columns(
        service_category=f"if(NOT {is_npi_shaped(servicing_col)}, service_category, NULL)"
    )
    billing_totals = claims.groupBy(billing_col).agg(*aggregates)
    servicing_totals = claims.groupBy(servicing_col, *category).agg(*aggregates)
    return billing_totals.unionByName(servicing_totals, allowMissingColumns=True)


def star_view(fact: DataFrame) -> DataFrame:
    """Add date, category and legacy attributes to fact rows within the date dimension's range."""
    spark = fact.sparkSession
    date_columns = ["year", "quarter", "year_month_text", "month_name_year"]
    months = calendar.build_date_dimension(spark).filter("day = 1")
    servicing_col = "servicing_provider_npi"
    return (
        fact.join(
            broadcast(months.selectExpr("date_key AS claim_month", *date_columns)),
            "claim_month",
        )
        .join(
            broadcast(calendar.build_service_category_dimension(spark)),
            "service_category",
        )
        .selectExpr(
            *fact.columns,
            *date_columns,
            "category_key",
            "category_description",
            f"if(NOT {is_npi_shaped(servicing_col)}, {classify_legacy_id(servicing_col)}, NULL)"
            " AS legacy_category",
        )
    )


def role_view(fact: DataFrame, role: str = BILLING) -> DataFrame:
    """Rename one role's provider columns to ``npi`` and ``provider_...``; drop the other role's."""
    renames = {
        role_column(role, name): f"provider_{name}" for name in PROVIDER_ATTRIBUTES
    }
    renamed = fact.withColumnsRenamed({role_column(role): "npi", **renames})
    return renamed.drop(
        *(role_column(r, n) for r in ROLES for n in ("npi", *PROVIDER_ATTRIBUTES))
    )


@dataclass(frozen=True)
class Selection:
    """Dashboard filters, combined with AND. Unset filters are ignored."""

    role: str = BILLING
    first_month: date | None = None
    last_month: date | None = None
    states: Collection[str] | None = None
    categories: Collection[str] | None = None
    npis: Collection[str] | None = None

    def before_enrichment(self, claims: DataFrame) -> DataFrame:
        """Apply the filters that do not depend on provider attributes."""
        if self.first_month is not None:
            claims = claims.filter(col("claim_month") >= self.first_month)
        if self.last_month is not None:
            claims = claims.filter(col("claim_month") <= self.last_month)
        claims = _filter_by_values(claims, "service_category", self.categories)
        return _filter_by_values(claims, role_column(self.role), self.npis)

    def after_enrichment(self, rows: DataFrame) -> DataFrame:
        """Apply the state filter, which requires a ``provider_state`` column."""
        return _filter_by_values(rows, "provider_state", self.states)

    def __call__(
        self, claims: DataFrame, providers: Callable[[], DataFrame]
    ) -> DataFrame:
        """Apply all filters to unenriched claims, calling ``providers`` only to filter by state."""
        filtered = self.before_enrichment(claims)
        if self.states is None:
            return filtered
        in_state_npis = Lookup(
            _filter_by_values(providers(), "provider_state_us", self.states).select(
                "npi"
            ),
            "npi",
        )
        flagged = in_state_npis.attach(filtered, role_column(self.role), _local="true")
        return flagged.filter("_local").drop("_local")


DEFAULT_SELECTION = Selection()


def _filter_by_values(
    rows: DataFrame, column: str, values: Collection[str] | None
) -> DataFrame:
    return rows if values is None else rows.filter(col(column).isin(list(values)))


def filter_fact(fact: DataFrame, selection: Selection) -> DataFrame:
    """Filter the fact table and return the selected role's view, ready for computing measures."""
    return selection.after_enrichment(
        role_view(selection.before_enrichment(fact), selection.role)
    )


def find_stale_attributes(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Return old and new attributes for each role and ``npi`` out of sync with the dimension.

    ``fact_rows`` is the number of affected fact rows.
    """
    old_columns = [f"old_{name}" for name in PROVIDER_ATTRIBUTES]
    new_columns = {
        f"new_{name}": source for name, source in PROVIDER_ATTRIBUTES.items()
    }
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{role}'",
                *(role_column(role, n) for n in ("npi", *PROVIDER_ATTRIBUTES)),
            ]
        )
        for role in ROLES
    )
    stack_expr = f"stack({len(ROLES)}, {stack_args}) AS (provider_role, npi, {', '.join(old_columns)})"
    return (
        fact.selectExpr(stack_expr)
        .groupBy("provider_role", "npi", *old_columns)
        .agg(*to_aliased_columns(fact_rows="count(*)"))
        .join(
            providers.select("npi", *to_aliased_columns(**new_columns)), "npi", "left"
        )
        .filter(
            " OR ".join(
                f"NOT (old_{name} <=> new_{name})" for name in PROVIDER_ATTRIBUTES
            )
        )
        .select("provider_role", "npi", *old_columns, *new_columns, "fact_rows")
    )


class AttributeRefresh:
    """Refreshes denormalized attributes in the fact table from a dimension.

    ``in_place`` is true if the refresh does not shuffle the fact rows.
    """

    def __init__(
        self,
        fact: DataFrame,
        dimension: Lookup,
        mappings: Mapping[str, Mapping[str, str]],
    ) -> None:
        """``mappings`` maps each join key in the fact table to ``{fact column: dimension column}``.

        Rows whose key is missing from ``dimension`` keep their existing values.
        """
        struct_mappings, refresh_exprs = {}, {}
        for key, columns in mappings.items():
            struct_mappings[key] = {f"_{key}": f"struct({', '.join(columns.values())})"}
            for target, source in columns.items():
                refresh_exprs[target] = f"if(_{key} IS NULL, {target}, _{key}.{source})"
        self._dimension = dimension.trimmed_to(fact, *struct_mappings)
        self.fact = fact
        self._links = struct_mappings
        self._fresh = refresh_exprs
        self.in_place = self._dimension.fits

    def stale_rows(self) -> DataFrame:
        """Return the fact rows that the refresh would change."""
        is_stale = " OR ".join(
            f"NOT ({name} <=> {expr})" for name, expr in self._fresh.items()
        )
        return self._dimension.attach_each(self.fact, self._links).filter(is_stale)

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Refresh the attributes of ``rows``, a subset of the fact table."""
        columns = {name: self._fresh.get(name, name) for name in rows.columns}
        return self._dimension.attach_each(rows, self._links).select(
            *to_aliased_columns(**columns)
        )

    @classmethod
    def of_providers(cls, fact: DataFrame, stale: DataFrame) -> AttributeRefresh:
        """Build a refresh from the output of :func:`find_stale_attributes` (usually small)."""
        new_columns = {name: f"new_{name}" for name in PROVIDER_ATTRIBUTES}
        mappings = {
            role_column(role): {
                role_column(role, name): source for name, source in new_columns.items()
            }
            for role in ROLES
        }
        return cls(
            fact,
            Lookup(stale.select("npi", *new_columns.values()).distinct(), "npi"),
            mappings,
        )

    @classmethod
    def of_codes(
        cls, fact: DataFrame, billed: DataFrame, codes: DataFrame
    ) -> AttributeRefresh:
        """Build a refresh from ``codes``; unmatched ``billed`` codes get null attributes."""
        code_attributes = billed.select("hcpcs_code").join(codes, "hcpcs_code", "left")
        dimension = _build_lookup(code_attributes, "hcpcs_code", CODE_ATTRIBUTES)
        return cls(fact, dimension, {"hcpcs_code": CODE_ATTRIBUTES})
