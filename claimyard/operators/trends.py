"""Spending trends over time.

Late-arriving claims mean the latest month is always understated. Trends therefore show *full
months*: those before the latest month of the unfiltered input. For a filtered subset, pass that
month as ``latest_month`` so that a subset which ends earlier keeps its last month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from claimyard.functions.dates import date_literal
from claimyard.functions.measures import PAID_PER_CLAIM, TOTALS, safe_divide
from claimyard.functions.sql import case_when, to_aliased_columns, over
from claimyard.operators.codes import with_code_family
from claimyard.operators.roles import ID_COLUMNS, MEASURES, unpivot_roles, condense
from claimyard.operators.spending import compute_totals
from claimyard.sources.scratch import checkpoint_with_metrics

# Minimum row count of a fully reported month in the national dataset.
COMPLETE_MONTH_ROWS = 2_000_000


def materialize_with_month_range(
    monthly: DataFrame,
) -> tuple[DataFrame, date | None, date | None]:
    """Checkpoint monthly totals and return them with their min and max month (None if empty)."""
    checkpointed, metrics = checkpoint_with_metrics(
        monthly, first="min(claim_month)", last="max(claim_month)"
    )
    return checkpointed, metrics["first"], metrics["last"]


def filter_full_months(claims: DataFrame, latest_month: date | None) -> DataFrame:
    """Keep the rows before ``latest_month``."""
    return claims.filter(f"claim_month < {date_literal(latest_month)}")


def _drop_latest_month(monthly: DataFrame, latest_month: date | None) -> DataFrame:
    """Apply :func:`filter_full_months` to a small monthly table, defaulting to its latest month."""
    if latest_month is not None:
        return filter_full_months(monthly, latest_month)
    with_latest = monthly.selectExpr("*", "max(claim_month) OVER () AS _latest")
    return with_latest.filter("claim_month < _latest").drop("_latest")


def full_month_trend(claims: DataFrame, latest_month: date | None = None) -> DataFrame:
    """Compute totals per full month, flagging the months with the lowest and highest spend."""
    flag_cols = to_aliased_columns(
        is_lowest="(total_paid = min(total_paid) OVER ()) IS TRUE",
        is_peak="(total_paid = max(total_paid) OVER ()) IS TRUE",
    )
    return _drop_latest_month(
        compute_totals(claims, "claim_month"), latest_month
    ).select("*", *flag_cols)


def check_latest_month_completeness(
    claims: DataFrame, threshold: int = COMPLETE_MONTH_ROWS
) -> DataFrame:
    """Return a single row indicating whether the latest month has at least ``threshold`` rows."""
    status_expr = case_when(
        {
            "Latest Month Complete": f"latest_month IS NOT NULL AND row_count >= {threshold}"
        },
        otherwise="Latest Month Incomplete",
    )
    agg_exprs = to_aliased_columns(
        latest_month="max(claim_month)",
        row_count="coalesce(max_by(count, claim_month), 0)",
    )
    latest_stats = claims.groupBy("claim_month").count().select(*agg_exprs)
    return latest_stats.selectExpr("*", f"{status_expr} AS status")


def compute_calendar_rollup(claims: DataFrame) -> DataFrame:
    """Roll up totals by month, quarter and year, with a grand total row even for empty input."""
    periods = ("year", "quarter", "month")
    level_expr = (
        "elt(bit_count(grouping_id()) + 1, 'month', 'quarter', 'year', 'total')"
    )
    placeholder_row = claims.sparkSession.sql("SELECT date(NULL) AS claim_month")
    return (
        condense(claims, "claim_month")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr(
            *(f"{period}(claim_month) AS {period}" for period in periods), *MEASURES
        )
        .rollup(*periods)
        .agg(*to_aliased_columns(level=level_expr, **TOTALS))
        .filter("year IS NOT NULL OR level = 'total'")
        .select("level", *periods, *TOTALS)
    )


def category_trend(claims: DataFrame, latest_month: date | None = None) -> DataFrame:
    """Compute spend, claims and their ratio per full month, by service category and code family."""
    schemes = ["service_category", "code_family"]
    monthly = _drop_latest_month(
        condense(with_code_family(claims), "claim_month", *schemes), latest_month
    )
    unpivoted = monthly.unpivot(
        ["claim_month", *MEASURES], schemes, "scheme", "category"
    )
    totals = compute_totals(unpivoted, "scheme", "category", "claim_month").drop(
        "total_patients"
    )
    return totals.selectExpr("*", f"{PAID_PER_CLAIM} AS paid_per_claim")


def compute_provider_trend(
    claims: DataFrame, latest_month: date | None = None
) -> DataFrame:
    """Compute totals by role, NPI and full month."""
    if latest_month is None:
        claims, _, latest_month = materialize_with_month_range(
            condense(claims, "claim_month", *ID_COLUMNS)
        )
    unpivoted = unpivot_roles(
        filter_full_months(claims, latest_month), "claim_month", *MEASURES
    )
    return compute_totals(unpivoted, "provider_role", "npi", "claim_month")


def _sum_paid_by_month(claims: DataFrame, group_col: str) -> DataFrame:
    return claims.groupBy(group_col, "claim_month").agg(
        *to_aliased_columns(total_paid="sum(total_paid)")
    )


def _fill_gaps(
    monthly: DataFrame, group_col: str, start_month: date | None, end_month: date | None
) -> DataFrame:
    """Return ``total_paid`` per group for every month through ``end_month``, zero-filling gaps.

    Each series starts at ``start_month`` if given, or else at the group's first month. Each row is
    exploded to fill the gap after it, so gap filling and all downstream windows share one shuffle.
    """
    month_window = over([group_col], "claim_month")
    start_expr = (
        f"nvl2(lag(claim_month) {month_window}, NULL, {date_literal(start_month)})"
    )
    end_expr = f"add_months(lead(claim_month) {month_window}, -1)"
    fill_bounds = to_aliased_columns(
        _start=f"coalesce({start_expr}, claim_month)",
        _end=f"coalesce({end_expr}, {date_literal(end_month)})",
    )
    return (
        monthly.select("*", *fill_bounds)
        .selectExpr("*", "explode(sequence(_start, _end, INTERVAL 1 MONTH)) AS _month")
        .selectExpr(
            group_col,
            "_month AS claim_month",
            "coalesce(if(_month = claim_month, total_paid, NULL), 0) AS total_paid",
        )
    )


def compute_period_changes(claims: DataFrame, group_col: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in each group's paid amount.

    All groups share the same month range, and months before that range count as 0.
    """

    def lag_paid(months: int) -> str:
        return f"lag(total_paid, {months}, 0) {over([group_col], 'claim_month')}"

    monthly, start_month, end_month = materialize_with_month_range(
        _sum_paid_by_month(claims, group_col)
    )
    change_cols = to_aliased_columns(
        paid_mom=f"total_paid - {lag_paid(1)}",
        paid_yoy=f"total_paid - {lag_paid(12)}",
        paid_yoy_ratio=safe_divide("total_paid", lag_paid(12)),
    )
    return _fill_gaps(monthly, group_col, start_month, end_month).select(
        "*", *change_cols
    )


def compute_running_totals(claims: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's rolling 12-month and year-to-date spend, starting at its first month."""
    month_window = over([group_col], "claim_month")
    running_total = (
        f"sum(total_paid) {over([group_col], 'claim_month ROWS UNBOUNDED PRECEDING')}"
    )
    ytd_window = over(
        [group_col, "year(claim_month)"], "claim_month ROWS UNBOUNDED PRECEDING"
    )
    total_cols = to_aliased_columns(
        paid_rolling_12m=f"_running - lag(_running, 12, 0) {month_window}",
        paid_ytd=f"sum(total_paid) {ytd_window}",
    )
    monthly, _, end_month = materialize_with_month_range(
        _sum_paid_by_month(claims, group_col)
    )
    series = _fill_gaps(monthly, group_col, None, end_month)
    return (
        series.selectExpr("*", f"{running_total} AS _running")
        .select("*", *total_cols)
        .drop("_running")
    )
