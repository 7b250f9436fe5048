"""Monitor invalid provider IDs: trends, anomalies, scorecard and drill-downs.

A billing ID is invalid if it is missing from the registry. A servicing ID is invalid only if it
also matches the NPI format, because legacy IDs are allowed in that role. Nulls never count as
invalid. All counts are row counts, not claim line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.dates import date_literal, month_index
from claimyard.functions.identifiers import is_npi_shaped
from claimyard.functions.measures import safe_divide
from claimyard.functions.sql import case_when, to_aliased_columns, over
from claimyard.operators.calendar import FIRST_DAY, LAST_DAY
from claimyard.operators.lookup import Lookup
from claimyard.operators.roles import ID_COLUMNS, ROLES, unpivot_roles, role_column
from claimyard.operators.spending import with_billing_state

ANOMALY_DEVIATIONS = 3

_BILLING_INVALID = "billing_unknown"
_SERVICING_INVALID = (
    f"(servicing_unknown AND {is_npi_shaped('servicing_provider_npi')})"
)
_COUNT_CONDITIONS = {
    "total_rows": "true",
    "invalid_rows": f"{_BILLING_INVALID} OR {_SERVICING_INVALID}",
    "billing_invalid_rows": _BILLING_INVALID,
    "servicing_invalid_rows": _SERVICING_INVALID,
}
INVALID_COUNTS = {
    name: f"count_if({condition})" for name, condition in _COUNT_CONDITIONS.items()
}
INVALID_RATE = safe_divide("invalid_rows", "total_rows")

_ROLE_RATES = {
    "billing_invalid_rate": safe_divide("billing_invalid_rows", "total_rows"),
    "servicing_invalid_rate": safe_divide("servicing_invalid_rows", "total_rows"),
}
_SUMMED_COUNTS = {name: f"sum({name})" for name in INVALID_COUNTS}


class RegistryValidator:
    """Flags billing and servicing IDs that are missing from the provider registry."""

    def __init__(self, providers: DataFrame) -> None:
        self._registry = Lookup(providers.select("npi"), "npi")

    def __call__(self, claims: DataFrame) -> DataFrame:
        """Add ``billing_unknown`` and ``servicing_unknown`` flags, which are false for null IDs.

        If the registry is too large to broadcast, the small set of unknown IDs is computed first
        and joined instead, to avoid shuffling the claims. The registry also avoids a shuffle as
        long as the claims reference few distinct IDs, as in a micro-batch.
        """
        if self._registry.fits:
            lookup, unknown_check = self._registry, "IS NULL"
        else:
            referenced_ids = Lookup(
                unpivot_roles(claims).select("npi").distinct(), "npi"
            )
            matched_ids = referenced_ids.attach(
                self._registry.rows, "npi", _in_use="true"
            ).filter("_in_use")
            unknown_ids = referenced_ids.rows.join(matched_ids, "npi", "left_anti")
            lookup, unknown_check = Lookup(unknown_ids, "npi"), "IS NOT NULL"
        mappings = {role_column(role): {f"_{role}": "true"} for role in ROLES}
        flags = [
            f"{role_column(role)} IS NOT NULL AND _{role} {unknown_check} AS {role.lower()}_unknown"
            for role in ROLES
        ]
        return lookup.attach_each(claims, mappings).selectExpr(*claims.columns, *flags)


def count_invalid_rows(flagged_claims: DataFrame, *keys: str) -> DataFrame:
    """Count total and invalid rows by ``keys`` in the output of a :class:`RegistryValidator`."""
    return flagged_claims.groupBy(*keys).agg(*to_aliased_columns(**INVALID_COUNTS))


def sum_invalid_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up :func:`count_invalid_rows` results by ``keys`` and add ``invalid_rate``."""
    totals = counts.groupBy(*keys).agg(*to_aliased_columns(**_SUMMED_COUNTS))
    return totals.selectExpr("*", f"{INVALID_RATE} AS invalid_rate")


def compute_monthly_counts(flagged_claims: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the monthly counts used by the trend, both anomaly reports and the quality score.

    The result has one row per month, so unpartitioned windows over it are cheap at any claim
    volume. ``weight`` is a SQL expression for the number of claims each input row represents.
    """
    has_malformed_id = " OR ".join(
        f"NOT {is_npi_shaped(column)}" for column in ID_COLUMNS
    )
    conditions = {
        "servicing_unknown_rows": "servicing_unknown",
        "malformed_rows": has_malformed_id,
    }
    aggregates = {
        name: f"sum(if({condition}, {weight}, 0))"
        for name, condition in (_COUNT_CONDITIONS | conditions).items()
    }
    return flagged_claims.groupBy("claim_month").agg(*to_aliased_columns(**aggregates))


def compute_daily_trend(monthly: DataFrame) -> DataFrame:
    """Return invalid row counts for every calendar day from the first to the last claim month.

    Each month is exploded into the days up to the next one, avoiding a date dimension join.
    """
    next_month = f"lead(claim_month) {over(order='claim_month')}"
    first_day = f"greatest(claim_month, {date_literal(FIRST_DAY)})"
    last_day = f"least(coalesce(date_sub({next_month}, 1), claim_month), {date_literal(LAST_DAY)})"
    counts = {
        "invalid_billing_count": "billing_invalid_rows",
        "invalid_servicing_count": "servicing_invalid_rows",
        "total_invalid_npi": "billing_invalid_rows + servicing_invalid_rows",
    }
    return (
        monthly.select("*", *to_aliased_columns(first_day=first_day, last_day=last_day))
        .filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .selectExpr(
            "day AS claim_month",
            *(
                f"if(day = claim_month, {expr}, 0) AS {name}"
                for name, expr in counts.items()
            ),
        )
    )


def detect_count_anomalies(
    monthly: DataFrame, z_threshold: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Flag monthly spikes and drops in rows with unknown servicing IDs, including legacy IDs.

    Deviations from the mean are scaled by the number of months and squared. This keeps them
    integer-valued, so rounding error cannot flag a month that is exactly at the threshold.
    """
    scaled_deviation = (
        "double(count(*) OVER () * invalid_claims - sum(invalid_claims) OVER ())"
    )
    is_anomaly = f"gap * gap * (count(*) OVER () - 1) > {z_threshold**2} * sum(gap * gap) OVER ()"
    status = case_when(
        {"SPIKE": "beyond AND gap > 0", "DROP": "beyond"}, otherwise="NORMAL"
    )
    return (
        monthly.selectExpr("claim_month", "servicing_unknown_rows AS invalid_claims")
        .filter("invalid_claims > 0")
        .selectExpr("*", f"{scaled_deviation} AS gap")
        .selectExpr("*", f"{is_anomaly} AS beyond")
        .selectExpr("claim_month", "invalid_claims", f"{status} AS anomaly_status")
    )


def _with_z_score(monthly: DataFrame, z_threshold: float) -> DataFrame:
    z_score = safe_divide("invalid_npi_rate - mean_rate", "stddev_rate")
    return (
        monthly.selectExpr("*", f"{INVALID_RATE} AS invalid_npi_rate")
        .selectExpr(
            "*",
            "avg(invalid_npi_rate) OVER () AS mean_rate",
            "stddev_samp(invalid_npi_rate) OVER () AS stddev_rate",
        )
        .selectExpr("*", f"{z_score} AS z_score")
        .selectExpr("*", f"(abs(z_score) >= {z_threshold}) IS TRUE AS anomaly_flag")
    )


def detect_rate_anomalies(
    monthly: DataFrame, z_threshold: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Return each month's invalid rate, z-score, anomaly flag and year-over-year count change."""
    prior_year_window = over(
        order=f"{month_index('claim_month')} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    return _with_z_score(monthly, z_threshold).selectExpr(
        "claim_month",
        "total_rows",
        "invalid_rows AS invalid_npi_count",
        "invalid_npi_rate",
        f"invalid_rows - max(invalid_rows) {prior_year_window} AS yoy_change",
        "mean_rate",
        "stddev_rate",
        "z_score",
        "anomaly_flag",
    )


def build_scorecard(flagged_claims: DataFrame) -> DataFrame:
    """Build a single-row summary of ID quality metrics in one pass over the claims."""
    is_legacy = f"NOT {is_npi_shaped('servicing_provider_npi')} AND total_claim_lines IS NOT NULL"
    counts = INVALID_COUNTS | {"legacy_claim_volume": f"count_if({is_legacy})"}
    invalid_id_columns = to_aliased_columns(
        billing=f"if({_BILLING_INVALID}, billing_provider_npi, NULL)",
        servicing=f"if({_SERVICING_INVALID}, servicing_provider_npi, NULL)",
    )
    # Both IDs are exploded for the distinct count; sum only one copy to avoid double counting.
    totals = {
        name: f"coalesce(sum({name}) FILTER (WHERE copy = 0), 0)" for name in counts
    }
    return (
        flagged_claims.groupBy(*invalid_id_columns)
        .agg(*to_aliased_columns(**counts))
        .selectExpr("*", "posexplode(array(billing, servicing)) AS (copy, culprit)")
        .select(
            *to_aliased_columns(
                **totals, distinct_invalid_ids="count(DISTINCT culprit)"
            )
        )
        .select(
            *INVALID_COUNTS,
            "distinct_invalid_ids",
            *to_aliased_columns(invalid_rate=INVALID_RATE, **_ROLE_RATES),
            "legacy_claim_volume",
        )
    )


def compute_quality_score(
    monthly: DataFrame, z_threshold: float = ANOMALY_DEVIATIONS
) -> DataFrame:
    """Compute four error rates and an overall score of ``100 * (1 - mean error rate)``."""
    totals = _with_z_score(monthly, z_threshold).select(
        *to_aliased_columns(
            **_SUMMED_COUNTS,
            malformed="sum(malformed_rows)",
            flagged="avg(int(anomaly_flag))",
        )
    )
    error_rates = {
        "invalid_rate": INVALID_RATE,
        "role_gap": f"abs({' - '.join(_ROLE_RATES.values())})",
        "anomalous_month_share": "flagged",
        "malformed_row_share": safe_divide("malformed", "total_rows"),
    }
    score_expr = f"100 * (1 - ({' + '.join(error_rates)}) / {len(error_rates)}) AS integrity_score"
    return totals.select(*to_aliased_columns(**error_rates)).selectExpr("*", score_expr)


def build_quality_breakdown(
    flagged_claims: DataFrame, providers: DataFrame
) -> DataFrame:
    """Compute invalid counts and rates by billing provider, by category and by billing state."""
    counts = count_invalid_rows(
        flagged_claims, "billing_provider_npi", "service_category"
    )
    group_columns = to_aliased_columns(
        provider="billing_provider_npi",
        service_category="service_category",
        state="billing_provider_state",
    )
    with_state = with_billing_state(counts, providers)
    unpivoted = with_state.unpivot(
        list(INVALID_COUNTS), group_columns, "breakdown", "group_value"
    )
    return sum_invalid_counts(unpivoted, "breakdown", "group_value")
