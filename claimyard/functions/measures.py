"""Measures shared across reports."""

from __future__ import annotations

from claimyard.functions.sql import case_when


def sum_measure(measure: str, where: str | None = None) -> str:
    """Sum a claim measure, optionally filtered by a ``where`` condition.

    Shifted columns can put arbitrary values in a count. Count totals that overflow are clamped to the
    bigint range regardless of ANSI mode, so they show up as outliers instead of failing the report.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    if measure == "total_paid":
        return f"sum({measure}){filter_clause}"
    return f"coalesce(try_sum({measure}){filter_clause}, floor(sum(double({measure})){filter_clause}))"


# Patient counts are summed because the data has no patient identifiers for a distinct count.
TOTALS = {
    "total_paid": sum_measure("total_paid"),
    "total_claims": sum_measure("total_claim_lines"),
    "total_patients": sum_measure("total_patients"),
}

# Minimum spending percentile for each risk tier.
RISK_TIERS = {"High Risk": 0.90, "Medium Risk": 0.70, "Low Risk": 0.0}


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide without rounding, returning null if either operand is null or the divisor is zero."""
    return f"try_divide(double({dividend}), double({divisor}))"


PAID_PER_CLAIM = safe_divide("total_paid", "total_claims")


def percentage(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total`` in exact arithmetic, rounded half up to 2 places."""
    basis_points = f"(({part}) * 20000 + {total}) div nullif({total} * 2, 0)"
    return f"CAST(({basis_points}) * 0.01 AS decimal(5,2))"


def risk_tier(percentile: str) -> str:
    """Map an ascending spending percentile to its risk tier. Returns null for null input."""
    return case_when(
        {
            tier: f"{percentile} >= {threshold}D"
            for tier, threshold in RISK_TIERS.items()
        }
    )
