"""Approximate dashboard metrics using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimyard.functions.measures import safe_divide
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.peers import filter_priced_claims
from claimyard.operators.spending import ALL

_DISTINCT_COUNT_COLUMNS = {
    "billing_providers": "billing_provider_npi",
    "servicing_providers": "servicing_provider_npi",
    "codes": "hcpcs_code",
}


def estimate_distinct_counts(claims_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct providers and codes per month, year and overall, by category and in total.

    Only the monthly HyperLogLog sketches are built from the claims; longer periods merge them. With
    2**14 registers the standard error is 0.8%.
    """
    # Hash the values first because the sketch would ignore an empty-string code.
    sketches = {
        name: f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {precision})"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_COLUMNS
    }
    periods = f"date_format(claim_month, 'yyyy-MM'), date_format(claim_month, 'yyyy'), '{ALL}'"
    return (
        claims_df.groupBy("claim_month", "service_category")
        .agg(*to_aliased_columns(fact_rows="count(*)", **sketches))
        .selectExpr("*", f"explode(array({periods})) AS period")
        .selectExpr("*", f"explode(array(service_category, '{ALL}')) AS _category")
        .groupBy("period", *to_aliased_columns(service_category="_category"))
        .agg(*to_aliased_columns(fact_rows="sum(fact_rows)", **estimates))
    )


def estimate_price_quantiles(claims_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 90th percentile of paid amount per claim for each code.

    The relative rank error within each code is at most ``1 / accuracy``.
    """
    price_expr = safe_divide("total_paid", "total_claim_lines")
    quantiles_expr = f"approx_percentile({price_expr}, array(0.5, 0.9), {accuracy})"
    return (
        filter_priced_claims(claims_df)
        .groupBy("hcpcs_code")
        .agg(*to_aliased_columns(fact_rows="count(*)", quantiles=quantiles_expr))
        .selectExpr(
            "hcpcs_code",
            "fact_rows",
            "quantiles[0] AS median_paid_per_claim",
            "quantiles[1] AS p90_paid_per_claim",
        )
    )
