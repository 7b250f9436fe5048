"""Helpers for the two provider roles on a claim: billing and servicing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.measures import sum_measure
from claimyard.functions.sql import to_aliased_columns

BILLING, SERVICING = ROLES = ("Billing", "Servicing")
MEASURES = ("total_claim_lines", "total_paid", "total_patients")


def role_column(role: str, attribute: str = "npi") -> str:
    """Return the fact table column name for a role's ``npi``, ``state``, ``type`` or ``name``."""
    if role not in ROLES:
        raise ValueError(f"role must be one of {ROLES}, not {role!r}")
    return f"{role.lower()}_provider_{attribute}"


ID_COLUMNS = tuple(role_column(role) for role in ROLES)


def unpivot_roles(claims: DataFrame, *columns: str) -> DataFrame:
    """Unpivot roles into ``provider_role`` and ``npi``, keeping ``columns``; drop null NPIs."""
    npi_cols = to_aliased_columns(**{role: role_column(role) for role in ROLES})
    unpivoted = claims.unpivot(list(columns), npi_cols, "provider_role", "npi")
    return unpivoted.filter("npi IS NOT NULL")


def condense(claims: DataFrame, *keys: str, **figures: str) -> DataFrame:
    """Sum the measures by ``keys``, keeping their names so the result can be used as claims.

    Pre-aggregating before a join or role unpivot reduces skew from high-volume providers.
    ``figures`` are additional ``name=sql`` aggregates.
    """
    sum_exprs = {name: sum_measure(name) for name in MEASURES}
    return claims.groupBy(*keys).agg(*to_aliased_columns(**figures, **sum_exprs))


def condense_payments(claims: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`condense`, but for positive amounts only: reversals are excluded, not netted.

    Uses conditional aggregation because filtering raw claims would parse every amount twice.
    """
    sum_exprs = {name: sum_measure(name, where="total_paid > 0") for name in MEASURES}
    return (
        claims.groupBy(*keys)
        .agg(*to_aliased_columns(**sum_exprs))
        .filter("total_paid IS NOT NULL")
    )
