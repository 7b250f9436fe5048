"""Build all spending dashboard panels from a single scan of the selected claims."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from claimyard.functions.measures import PAID_PER_CLAIM, TOTALS, sum_measure
from claimyard.functions.sql import literal, to_aliased_columns
from claimyard.operators.codes import with_code_family, with_description
from claimyard.operators.ranking import top_per_group
from claimyard.operators.roles import MEASURES, role_column
from claimyard.operators.spending import compute_totals, with_paid_share
from claimyard.operators.trends import filter_full_months
from claimyard.sources.scratch import checkpoint_as_table

_DETAIL_COLUMNS = ["claim_month", "service_category", "hcpcs_code"]


def build_panels(
    claims_df: DataFrame,
    role: str,
    providers_df: DataFrame,
    codes_df: DataFrame,
    latest_month: date | None,
    n: int = 10,
) -> DataFrame:
    """Return one row per ``panel`` and ``item``, with nulls in columns a panel does not use.

    The panels cover all codes, service categories with their paid shares, the top ``n`` code
    families and registered providers of ``role`` by total paid, and each family's monthly trend
    (one row per month before ``latest_month``).
    """
    agg_exprs = to_aliased_columns(
        **{name: sum_measure(name) for name in MEASURES},
        per_provider="grouping(npi) = 0",
    )
    role_claims_df = claims_df.withColumnRenamed(role_column(role), "npi")
    aggregated_df = checkpoint_as_table(
        role_claims_df.groupingSets(
            [_DETAIL_COLUMNS, ["npi"]], *_DETAIL_COLUMNS, "npi"
        ).agg(*agg_exprs)
    )
    detail_df = with_code_family(aggregated_df.filter("NOT per_provider"))

    def to_panel(name: str, item_column: str, metrics_df: DataFrame) -> DataFrame:
        return metrics_df.withColumnRenamed(item_column, "item").select(
            "*", *to_aliased_columns(panel=literal(name))
        )

    def get_top_by_paid(metrics_df: DataFrame) -> DataFrame:
        paid_df = metrics_df.filter("total_paid IS NOT NULL")
        return top_per_group(
            paid_df, [], ["total_paid DESC"], n, "paid_rank", with_ties=True
        )

    code_totals_df = with_description(compute_totals(detail_df, "hcpcs_code"), codes_df)
    provider_names_df = providers_df.selectExpr("npi", "provider_display_name AS label")
    provider_totals_df = compute_totals(
        aggregated_df.filter("per_provider"), "npi"
    ).join(provider_names_df, "npi")
    category_shares_df = with_paid_share(compute_totals(detail_df, "service_category"))
    monthly_totals_df = compute_totals(
        filter_full_months(detail_df, latest_month), "code_family", "claim_month"
    )
    panels = [
        to_panel(
            "codes",
            "hcpcs_code",
            code_totals_df.withColumnRenamed("description", "label"),
        ),
        to_panel("categories", "service_category", category_shares_df),
        to_panel(
            "top_families",
            "code_family",
            get_top_by_paid(compute_totals(detail_df, "code_family")),
        ),
        to_panel("top_providers", "npi", get_top_by_paid(provider_totals_df)),
        to_panel("trend", "code_family", monthly_totals_df),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels
    )
    paid_per_claim_expr = f"{PAID_PER_CLAIM} AS paid_per_claim"
    return unioned_df.selectExpr(
        "panel",
        "item",
        "claim_month",
        "label",
        *TOTALS,
        paid_per_claim_expr,
        "paid_share",
        "paid_rank",
    )
