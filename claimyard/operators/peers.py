"""Provider peer comparisons: percentiles, risk tiers, top-N rankings and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimyard.functions.measures import TOTALS, safe_divide, risk_tier, sum_measure
from claimyard.functions.sql import case_when, literal, to_aliased_columns, is_in
from claimyard.operators.codes import with_code_family
from claimyard.operators.lookup import Lookup
from claimyard.operators.providers import PROVIDER_TYPES
from claimyard.operators.ranking import (
    exact_quantiles,
    top_per_group,
    top_rows,
    with_rank_counts,
)
from claimyard.operators.roles import ROLES, condense_payments
from claimyard.operators.spending import compute_role_totals, with_paid_share
from claimyard.sources.scratch import checkpoint

OUTLIER_DEVIATIONS = 3
ROLE_KEY = ["provider_role", "npi"]

_PEER_QUANTILES = {"median": 0.5, "p90": 0.9}


def compute_peer_totals(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute per-role totals for registered individuals and organizations, excluding reversals."""
    peers = providers.filter(is_in("entity_type_code", PROVIDER_TYPES))
    totals = compute_role_totals(claims, payments_only=True)
    return totals.join(peers.select("npi", "entity_type_code"), "npi")


def build_role_summary(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the total paid to each individual and organization per role, excluding reversals."""
    totals = compute_peer_totals(claims, providers)
    return totals.selectExpr(
        *ROLE_KEY, "entity_type_code", "total_paid AS total_paid_amount"
    )


def compute_role_percentiles(summary: DataFrame) -> DataFrame:
    """Add each total's descending and ascending percent rank within its role.

    The highest-paid provider has ``paid_amount_percentile`` 0 and ``paid_percentile_ascending`` 1.
    """
    denominator = "greatest(population - 1, 1)"
    return with_rank_counts(summary, ["provider_role"], "total_paid_amount").selectExpr(
        *summary.columns,
        f"above / {denominator} AS paid_amount_percentile",
        f"below / {denominator} AS paid_percentile_ascending",
    )


def with_risk_tier(df: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Add ``paid_percentile`` and ``risk_tier``; both are null for unranked providers."""
    ranks = percentiles.selectExpr(
        *ROLE_KEY, "paid_percentile_ascending AS paid_percentile"
    )
    ranked = df.join(ranks, ROLE_KEY, "left")
    return ranked.selectExpr("*", f"{risk_tier('paid_percentile')} AS risk_tier")


def assign_risk_tiers(providers: DataFrame, percentiles: DataFrame) -> DataFrame:
    """Return the percentile and risk tier of every registered provider in each role."""
    role_expr = f"explode(array({', '.join(map(literal, ROLES))})) AS provider_role"
    return with_risk_tier(
        providers.filter("npi IS NOT NULL").selectExpr(role_expr, "npi"), percentiles
    )


def compute_tier_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two :func:`compute_role_percentiles` snapshots and classify each tier ``movement``."""

    def select_snapshot(percentiles: DataFrame, suffix: str) -> DataFrame:
        return percentiles.selectExpr(
            *ROLE_KEY,
            f"total_paid_amount AS paid_{suffix}",
            f"paid_percentile_ascending AS percentile_{suffix}",
            f"{risk_tier('paid_percentile_ascending')} AS tier_{suffix}",
        )

    cases = {
        "ENTERED": "tier_before IS NULL",
        "LEFT": "tier_after IS NULL",
        "SAME": "tier_after = tier_before",
        "UP": "percentile_after > percentile_before",
    }
    comparison_columns = [
        f"{metric}_{suffix}"
        for metric in ("paid", "percentile", "tier")
        for suffix in ("before", "after")
    ]
    joined = select_snapshot(before, "before").join(
        select_snapshot(after, "after"), ROLE_KEY, "full"
    )
    return joined.selectExpr(
        *ROLE_KEY, *comparison_columns, f"{case_when(cases, 'DOWN')} AS movement"
    )


def percentile_report(
    percentiles: DataFrame, providers: DataFrame, n: int = 200
) -> DataFrame:
    """Return the ``n`` largest role totals with provider name and percentile."""
    top_totals = top_rows(
        percentiles, ["total_paid_amount DESC", "npi", "provider_role"], n
    )
    return top_totals.join(
        providers.select("npi", "provider_display_name"), "npi"
    ).select(
        "position",
        *ROLE_KEY,
        "provider_display_name",
        "entity_type_code",
        "total_paid_amount",
        "paid_amount_percentile",
    )


def get_top_paid(role_totals: DataFrame, group_column: str, n: int) -> DataFrame:
    """Return the top ``n`` totals per role and ``group_column``; ties share a ``paid_rank``."""
    candidates = role_totals.filter(
        f"total_paid IS NOT NULL AND {group_column} IS NOT NULL"
    )
    group_keys = ["provider_role", group_column]
    return top_per_group(
        candidates, group_keys, ["total_paid DESC"], n, "paid_rank", with_ties=True
    )


def top_providers(claims: DataFrame, providers: DataFrame, n: int = 10) -> DataFrame:
    """Return the highest-paid registered providers per role, both overall and by provider type."""
    names = providers.select("npi", "provider_type", "provider_display_name")
    candidates = compute_role_totals(claims).join(names, "npi")
    scope_expr = "explode(array('All', provider_type)) AS scope"
    columns = [
        "provider_role",
        scope_expr,
        "npi",
        "provider_display_name",
        "total_paid",
    ]
    return get_top_paid(candidates.selectExpr(*columns), "scope", n)


def compare_to_peers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each ranked provider's totals with its role's exact median and 90th percentile."""
    peer_totals = checkpoint(
        compute_peer_totals(claims, providers).select(*ROLE_KEY, *TOTALS)
    )
    unpivoted = peer_totals.unpivot("provider_role", list(TOTALS), "measure", "value")
    quantiles = exact_quantiles(
        unpivoted, ["provider_role", "measure"], "value", _PEER_QUANTILES
    )
    pivot_exprs = {
        f"{measure.removeprefix('total_')}_{quantile}": f"max(if(measure = '{measure}', {quantile}, NULL))"
        for measure in TOTALS
        for quantile in _PEER_QUANTILES
    }
    role_quantiles = quantiles.groupBy("provider_role").agg(
        *to_aliased_columns(**pivot_exprs)
    )
    return peer_totals.join(broadcast(role_quantiles), "provider_role")


def filter_priced_claims(claims: DataFrame) -> DataFrame:
    """Keep rows with a HCPCS code, a positive claim line count and a non-null paid amount."""
    return claims.filter(
        "hcpcs_code <> '' AND total_claim_lines > 0 AND total_paid IS NOT NULL"
    )


def detect_price_outliers(
    claims: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each billing provider's paid-per-claim z-score by code and flag high outliers.

    One code may cover a third of all billing providers, so per-code statistics use an aggregation
    instead of a window to avoid a skewed partition.
    """
    prices = checkpoint(
        filter_priced_claims(claims.filter("billing_provider_npi IS NOT NULL"))
        .groupBy("hcpcs_code", "billing_provider_npi")
        .agg(
            *to_aliased_columns(
                paid_per_claim=safe_divide(
                    "sum(total_paid)", sum_measure("total_claim_lines")
                )
            )
        )
    )
    has_variance = "min(paid_per_claim) < max(paid_per_claim)"
    agg_exprs = {
        "peers": "count(*)",
        "peer_mean": "avg(paid_per_claim)",
        "_spread": f"if({has_variance}, stddev_samp(paid_per_claim), NULL)",
    }
    code_stats = Lookup(
        prices.groupBy("hcpcs_code").agg(*to_aliased_columns(**agg_exprs)), "hcpcs_code"
    )
    return (
        code_stats.attach(prices, "hcpcs_code")
        .selectExpr(
            "*", f"{safe_divide('paid_per_claim - peer_mean', '_spread')} AS z_score"
        )
        .selectExpr("*", f"(z_score >= {z_threshold}) IS TRUE AS is_outlier")
        .drop("_spread")
    )


def sum_payments_by_family(claims: DataFrame) -> DataFrame:
    """Sum positive payments by billing NPI and code family."""
    billing_claims = with_code_family(
        claims.withColumnRenamed("billing_provider_npi", "npi")
    )
    totals = condense_payments(
        billing_claims.filter("npi IS NOT NULL"), "npi", "code_family"
    )
    return totals.select("npi", "code_family", "total_paid")


def taxonomy_mix_deviation(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute how far each billing provider's code family mix is from its specialty's, from 0 to 1.

    This is the total variation distance. Both mixes sum to 1, so half their L1 distance equals the
    sum of the positive share differences. Families the provider never bills contribute zero and
    need no row.
    """
    taxonomy_column = "primary_taxonomy_code"
    specialties = providers.select("npi", taxonomy_column).filter(
        f"{taxonomy_column} IS NOT NULL"
    )
    provider_shares = checkpoint(
        with_paid_share(sum_payments_by_family(claims).join(specialties, "npi"), "npi")
    )
    specialty_totals = provider_shares.groupBy(taxonomy_column, "code_family").agg(
        *to_aliased_columns(total_paid="sum(total_paid)")
    )
    peer_counts = provider_shares.groupBy(taxonomy_column).agg(
        *to_aliased_columns(peers="count(DISTINCT npi)")
    )
    join_key = f"concat(code_family, ':', {taxonomy_column})"
    specialty_shares = with_paid_share(specialty_totals, taxonomy_column).join(
        peer_counts, taxonomy_column
    )
    share_lookup = Lookup(
        specialty_shares.selectExpr(f"{join_key} AS part", "paid_share", "peers"),
        "part",
    )
    agg_exprs = to_aliased_columns(
        total_paid="sum(total_paid)",
        peers="max(peers)",
        mix_deviation="least(sum(greatest(paid_share - typical_share, 0)), 1)",
    )
    joined = share_lookup.attach(
        provider_shares, join_key, typical_share="paid_share", peers="peers"
    )
    return joined.groupBy("npi", taxonomy_column).agg(*agg_exprs)
