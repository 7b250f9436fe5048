"""Provider profiles: scorecards, service mix, data quality flags and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimyard.functions.codes import is_invalid_code
from claimyard.functions.dates import month_index
from claimyard.functions.measures import (
    PAID_PER_CLAIM,
    TOTALS,
    safe_divide,
    sum_measure,
)
from claimyard.functions.sql import to_aliased_columns, is_in
from claimyard.operators import peers
from claimyard.operators.codes import with_code_family
from claimyard.operators.lookup import Lookup
from claimyard.operators.peers import ROLE_KEY
from claimyard.operators.providers import PROVIDER_TYPES
from claimyard.operators.ranking import top_per_group, top_rows
from claimyard.operators.roles import ID_COLUMNS, MEASURES, unpivot_roles
from claimyard.operators.spending import compute_totals, with_paid_share
from claimyard.sources.scratch import checkpoint

_IDENTITY_COLUMNS = (
    "provider_display_name",
    "provider_type",
    "primary_taxonomy_code",
    "provider_state_us",
    "data_quality_flag",
)
_INTENSITY_METRICS = {
    "patients_per_month": safe_divide("total_patients", "active_months"),
    "paid_per_claim": PAID_PER_CLAIM,
}
_MISSING_ATTRIBUTE_CHECKS = {
    "missing_taxonomy": "primary_taxonomy_code IS NULL",
    "missing_state": "provider_state_us IS NULL",
}

# Track months as a bitmap, one bit per month in 64-bit blocks. Unlike a distinct count, bitmaps
# can be combined map-side before the shuffle.
_MONTH_BLOCK = f"{month_index('claim_month')} div 64 AS _block"
_MONTH_BIT = f"shiftleft(1L, {month_index('claim_month')} % 64) AS _months"


def _aggregate_activity(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return attributes, totals, active months and gross paid per role and registered provider."""
    agg_exprs = to_aliased_columns(
        **{name: sum_measure(name) for name in MEASURES}, _months="bit_or(_months)"
    )
    pair_totals = (
        claims.selectExpr(
            "*", _MONTH_BLOCK, _MONTH_BIT, "total_paid > 0 AS _is_payment"
        )
        .groupBy(*ID_COLUMNS, "_block", "_is_payment")
        .agg(*agg_exprs)
    )
    block_totals = (
        unpivot_roles(pair_totals, "_block", "_is_payment", "_months", *MEASURES)
        .groupBy(*ROLE_KEY, "_block")
        .agg(
            *agg_exprs,
            *to_aliased_columns(_gross="sum(total_paid) FILTER (WHERE _is_payment)"),
        )
    )
    role_totals = compute_totals(
        block_totals,
        *ROLE_KEY,
        active_months="sum(bit_count(_months))",
        total_paid_amount="sum(_gross)",
    )
    enriched = role_totals.join(
        providers.select("npi", "entity_type_code", *_IDENTITY_COLUMNS), "npi"
    )
    return checkpoint(enriched.select("*", *to_aliased_columns(**_INTENSITY_METRICS)))


def _compute_percentiles(activity: DataFrame) -> DataFrame:
    is_rankable = (
        f"total_paid_amount IS NOT NULL AND {is_in('entity_type_code', PROVIDER_TYPES)}"
    )
    return peers.compute_role_percentiles(
        activity.filter(is_rankable).select(*ROLE_KEY, "total_paid_amount")
    )


def provider_profile(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Build a scorecard for each registered provider and role with claims, in a single scan."""
    activity = _aggregate_activity(claims, providers)
    profiles = activity.select(
        *ROLE_KEY, *_IDENTITY_COLUMNS, *TOTALS, "active_months", *_INTENSITY_METRICS
    )
    return peers.with_risk_tier(profiles, _compute_percentiles(activity))


def _sum_paid_by_role(claims: DataFrame, group_column: str) -> DataFrame:
    role_claims = unpivot_roles(claims, group_column, "total_paid")
    return role_claims.groupBy(*ROLE_KEY, group_column).agg(
        *to_aliased_columns(total_paid="sum(total_paid)")
    )


def compute_family_mix(claims: DataFrame) -> DataFrame:
    """Compute the paid amount and share of each code family per role and NPI."""
    return with_paid_share(
        _sum_paid_by_role(with_code_family(claims), "code_family"), *ROLE_KEY
    )


def _rank_top_codes(code_totals: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    candidates = code_totals.filter("hcpcs_code <> '' AND total_paid IS NOT NULL")
    top_codes = top_per_group(
        candidates, ROLE_KEY, ["total_paid DESC", "hcpcs_code"], n, "position"
    )
    descriptions = Lookup(codes.select("hcpcs_code", "description"), "hcpcs_code")
    enriched = descriptions.attach(top_codes, "hcpcs_code")
    return enriched.select(
        *ROLE_KEY, "position", "hcpcs_code", "description", "total_paid"
    )


def get_top_codes(claims: DataFrame, codes: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` highest-paid codes per role and NPI, with descriptions."""
    return _rank_top_codes(_sum_paid_by_role(claims, "hcpcs_code"), codes, n)


def _with_registry_flags(df: DataFrame, providers: DataFrame) -> DataFrame:
    registry = providers.selectExpr(
        "npi", "primary_taxonomy_code", "provider_state_us", "1 AS _hit"
    )
    flags = to_aliased_columns(invalid_npi="_hit IS NULL", **_MISSING_ATTRIBUTE_CHECKS)
    return df.join(registry, "npi", "left").select(*df.columns, *flags)


def _compute_bad_code_flags(role_claims: DataFrame) -> DataFrame:
    flag = to_aliased_columns(
        missing_code_family=f"bool_or({is_invalid_code('hcpcs_code')})"
    )
    return role_claims.groupBy(*ROLE_KEY).agg(*flag)


def compute_quality_flags(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Flag NPIs in each role that are unregistered or lack a taxonomy, state or code family."""
    flagged = _with_registry_flags(
        _compute_bad_code_flags(unpivot_roles(claims, "hcpcs_code")), providers
    )
    return flagged.select(
        *ROLE_KEY, "invalid_npi", *_MISSING_ATTRIBUTE_CHECKS, "missing_code_family"
    )


def top_offenders(
    claims: DataFrame, providers: DataFrame, n: int = 25, min_issues: int = 2
) -> DataFrame:
    """Return the top ``n`` billing NPIs by rows with an invalid code or missing provider data."""
    count_exprs = to_aliased_columns(
        _rows="count(*)",
        _bad_rows="count_if(_is_bad)",
        _months="bit_count(bit_or(_months))",
        _bad_months="bit_count(bit_or(if(_is_bad, _months, 0)))",
    )
    invalid_code_flag = f"{is_invalid_code('hcpcs_code')} AS _is_bad"
    block_counts = (
        claims.selectExpr(
            "billing_provider_npi AS npi", _MONTH_BLOCK, _MONTH_BIT, invalid_code_flag
        )
        .filter("npi IS NOT NULL")
        .groupBy("npi", "_block")
        .agg(*count_exprs)
    )
    has_missing_attribute = " OR ".join(_MISSING_ATTRIBUTE_CHECKS)
    issue_exprs = to_aliased_columns(
        total_rows="sum(_rows)",
        issue_rows=f"sum(if({has_missing_attribute}, _rows, _bad_rows))",
        issue_months=f"sum(if({has_missing_attribute}, _months, _bad_months))",
    )
    issue_counts = (
        _with_registry_flags(block_counts, providers).groupBy("npi").agg(*issue_exprs)
    )
    return top_rows(
        issue_counts.filter(f"issue_rows >= {min_issues}"),
        ["issue_rows DESC", "npi"],
        n,
    )


def search(providers: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Find providers matching each search term by exact NPI or name substring, ignoring case."""
    is_match = "upper(npi) = upper(text) OR contains(upper(provider_display_name), upper(text))"
    unique_terms = lit(list(dict.fromkeys(search_terms))).cast("array<string>")
    return providers.withColumn("_texts", unique_terms).selectExpr(
        f"explode(filter(_texts, text -> {is_match})) AS search_text",
        "npi",
        "provider_display_name",
        "provider_type",
        "provider_state_us",
    )


def build_top_provider_profiles(
    claims: DataFrame, providers: DataFrame, codes: DataFrame, n: int = 10
) -> DataFrame:
    """Build investigation profiles for the ``n`` highest-paid providers of each type and role.

    The top providers are selected first, so only their rows are aggregated by code.
    """
    activity = _aggregate_activity(claims, providers)
    join_key = "concat(provider_role, ':', npi)"
    ranked = peers.get_top_paid(activity, "provider_type", n)
    top_providers = Lookup(ranked.selectExpr("*", f"{join_key} AS _leader"), "_leader")
    flagged_claims = top_providers.attach(
        unpivot_roles(claims, "hcpcs_code", "total_paid"), join_key, _leads="true"
    )
    code_totals = checkpoint(
        flagged_claims.filter("_leads")
        .groupBy(*ROLE_KEY, "hcpcs_code")
        .agg(*to_aliased_columns(total_paid="sum(total_paid)"))
    )
    top_code_columns = {
        "top_code": "hcpcs_code",
        "top_code_description": "description",
        "top_code_paid": "total_paid",
    }
    top_codes = _rank_top_codes(code_totals, codes, 1).select(
        *ROLE_KEY, *to_aliased_columns(**top_code_columns)
    )
    return (
        peers.with_risk_tier(top_providers.rows, _compute_percentiles(activity))
        .join(top_codes, ROLE_KEY, "left")
        .join(_compute_bad_code_flags(code_totals), ROLE_KEY)
        .select(
            *ROLE_KEY,
            "provider_type",
            "paid_rank",
            "provider_display_name",
            "provider_state_us",
            "primary_taxonomy_code",
            *TOTALS,
            *_INTENSITY_METRICS,
            "paid_percentile",
            "risk_tier",
            *top_code_columns,
            *to_aliased_columns(**_MISSING_ATTRIBUTE_CHECKS),
            "missing_code_family",
        )
    )
