"""Detect and remove rows corrupted by a column shift in one year of claims."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimyard.functions.amounts import (
    ABSURD_PAID,
    IMPLAUSIBLE_PAID,
    IMPOSSIBLE_PAID,
    INCIDENT_YEAR,
    MAX_TYPICAL_COUNT,
    has_repeating_digits,
    is_incident_outlier,
)
from claimyard.functions.dates import in_year
from claimyard.functions.identifiers import NPI_LENGTH, is_npi_shaped
from claimyard.functions.measures import safe_divide
from claimyard.functions.sql import literal, to_aliased_columns
from claimyard.operators.lookup import Lookup
from claimyard.operators.quality import union_all
from claimyard.operators.roles import ID_COLUMNS, ROLES, role_column
from claimyard.operators.staging import filter_raw_claims_by_year
from claimyard.sources.scratch import checkpoint

SYMPTOMS = {
    "over_100m": f"total_paid > {IMPLAUSIBLE_PAID}",
    "over_1t": f"total_paid > {ABSURD_PAID}",
    "missing_code": "coalesce(hcpcs_code, '') = ''",
    "repeating_digits": has_repeating_digits("total_paid"),
    "column_shift": f"total_paid > {IMPOSSIBLE_PAID}"
    f" AND total_claim_lines BETWEEN 1 AND {MAX_TYPICAL_COUNT}"
    f" AND total_patients BETWEEN 1 AND {MAX_TYPICAL_COUNT}",
    "paid_not_numeric": "total_paid IS NULL",
}


def filter_by_year(claims: DataFrame, year: int = INCIDENT_YEAR) -> DataFrame:
    """Filter claims to one year, using partition pruning on stored tables."""
    return claims.filter(in_year("claim_month", year))


def purge(
    claims: DataFrame, year: int = INCIDENT_YEAR, cap: int = IMPLAUSIBLE_PAID
) -> DataFrame:
    """Drop rows in ``year`` with a paid amount above ``cap``. Null amounts are kept."""
    return claims.filter(
        f"NOT {is_incident_outlier('claim_month', 'total_paid', year, cap)}"
    )


def diagnose(claims: DataFrame, year: int = INCIDENT_YEAR) -> DataFrame:
    """Return rows in ``year`` matching any of :data:`SYMPTOMS`, with a flag each, in one scan."""
    suspect_rows = filter_by_year(claims, year).filter(
        " OR ".join(f"({condition})" for condition in SYMPTOMS.values())
    )
    flags = {name: f"({condition}) IS TRUE" for name, condition in SYMPTOMS.items()}
    return suspect_rows.select("*", *to_aliased_columns(**flags))


def filter_by_symptom(
    claims: DataFrame, symptom: str, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Filter any claims table by ``year`` and one of :data:`SYMPTOMS`, largest amount first."""
    return (
        filter_by_year(claims, year)
        .filter(SYMPTOMS[symptom])
        .orderBy("total_paid", ascending=False)
    )


def _aggregate_bad_length_pairs(raw_claims: DataFrame, year: int) -> DataFrame:
    """Count rows per provider pair with an invalid ID length.

    Reads raw claims because type conversion pads every ID to ten characters.
    """
    return (
        filter_raw_claims_by_year(raw_claims, year)
        .groupBy(
            *to_aliased_columns(**{name: f"trim({name}_num)" for name in ID_COLUMNS})
        )
        .agg(*to_aliased_columns(n_rows="count(*)"))
        .filter(" OR ".join(f"length({name}) <> {NPI_LENGTH}" for name in ID_COLUMNS))
    )


def _count_short_servicing_ids(pairs: DataFrame) -> DataFrame:
    short_ids = pairs.filter(f"length(servicing_provider_npi) < {NPI_LENGTH}")
    return short_ids.groupBy("servicing_provider_npi").agg(
        *to_aliased_columns(n_rows="sum(n_rows)")
    )


def find_short_servicing_ids(
    raw_claims: DataFrame, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return servicing IDs in ``year`` shorter than ten characters, with their row counts."""
    return _count_short_servicing_ids(_aggregate_bad_length_pairs(raw_claims, year))


def find_bad_length_pairs(
    raw_claims: DataFrame, year: int = INCIDENT_YEAR
) -> DataFrame:
    """Return provider pairs in ``year`` where either ID is not ten characters long."""
    pairs = checkpoint(_aggregate_bad_length_pairs(raw_claims, year))
    short_id_lookup = Lookup(
        _count_short_servicing_ids(pairs), "servicing_provider_npi"
    )
    return short_id_lookup.attach(
        pairs, "servicing_provider_npi", short_servicing_rows="n_rows"
    )


def suspicious_providers(
    claims: DataFrame, year: int = INCIDENT_YEAR, cap: int = IMPLAUSIBLE_PAID
) -> DataFrame:
    """Return full-year payment statistics for billing IDs with any amount above ``cap``."""
    aggregates = to_aliased_columns(
        n_rows="count(*)",
        max_paid="max(total_paid)",
        min_paid="min(total_paid)",
        avg_paid=safe_divide("sum(total_paid)", "count(total_paid)"),
    )
    provider_stats = (
        filter_by_year(claims, year).groupBy("billing_provider_npi").agg(*aggregates)
    )
    return provider_stats.filter(f"max_paid > {cap}")


def inspect_identifier_bytes(
    claims: DataFrame, cap: int = IMPOSSIBLE_PAID
) -> DataFrame:
    """Return the length and UTF-8 bytes of both IDs for rows paid above ``cap``, in any year."""
    columns = {}
    for role in ROLES:
        id_col = role_column(role)
        role_name = role.lower()
        columns[id_col] = id_col
        columns[f"len_{role_name}"] = f"length({id_col})"
        columns[f"{role_name}_hex"] = f"hex({id_col})"
    outliers = claims.filter(f"total_paid > {cap}")
    return outliers.select(*to_aliased_columns(**columns), "hcpcs_code", "total_paid")


def find_code_month_outliers(
    claims: DataFrame, year: int = INCIDENT_YEAR, cap: int = IMPLAUSIBLE_PAID
) -> DataFrame:
    """Return monthly code totals above ``cap``, counting provider pairs above ``ABSURD_PAID``."""
    return (
        filter_by_year(claims, year)
        .filter("hcpcs_code IS NOT NULL")
        .groupBy("hcpcs_code", "claim_month", *ID_COLUMNS)
        .agg(*to_aliased_columns(paid="sum(total_paid)"))
        .groupBy("hcpcs_code", "claim_month")
        .agg(
            *to_aliased_columns(
                total_paid="sum(paid)", trillion_pairs=f"count_if(paid > {ABSURD_PAID})"
            )
        )
        .filter(f"total_paid > {cap}")
    )


def count_remaining_outliers(
    tables: Mapping[str, tuple[DataFrame, int]], year: int = INCIDENT_YEAR
) -> DataFrame:
    """Count rows in ``year`` failing each of five quality checks, per named (table, cap) pair.

    The checks cover amounts above the cap, amounts with repeating digits, amounts in the trillions,
    null codes, and IDs that are not ten digits. ``null_codes`` is null if there is no code column.
    """
    has_malformed_id = " OR ".join(f"NOT {is_npi_shaped(name)}" for name in ID_COLUMNS)

    def count_failures(name: str, df: DataFrame, cap: int) -> DataFrame:
        has_codes = "hcpcs_code" in df.columns
        aggregates = to_aliased_columns(
            table_name=literal(name),
            cap=f"{cap}L",
            checked_rows="count(*)",
            over_cap=f"count_if(total_paid > {cap})",
            repeating_digits=f"count_if({SYMPTOMS['repeating_digits']})",
            trillions=f"count_if({SYMPTOMS['over_1t']})",
            null_codes="count_if(hcpcs_code IS NULL)" if has_codes else "bigint(NULL)",
            misshapen_ids=f"count_if({has_malformed_id})",
        )
        return filter_by_year(df, year).agg(*aggregates)

    return union_all(
        [count_failures(name, df, cap) for name, (df, cap) in tables.items()]
    )


def compute_monthly_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and the total and maximum paid amount per table and month."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS table_name", "claim_month", "total_paid")
        for name, df in tables.items()
    ]
    aggregates = to_aliased_columns(
        rows="count(*)", paid="sum(total_paid)", max_paid="max(total_paid)"
    )
    return union_all(labelled_dfs).groupBy("table_name", "claim_month").agg(*aggregates)


def compare_monthly_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`compute_monthly_stats` results; missing months get a row count of 0."""
    joined = before.alias("old").join(
        after.alias("new"), ["table_name", "claim_month"], "full"
    )
    return joined.select(
        "table_name",
        "claim_month",
        *to_aliased_columns(
            rows_before="coalesce(old.rows, 0)",
            rows_after="coalesce(new.rows, 0)",
            paid_before="old.paid",
            paid_after="new.paid",
            max_paid_after="new.max_paid",
        ),
    )
