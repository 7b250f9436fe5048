"""Forecast spending per procedure code using a linear trend with monthly seasonality."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame

from claimyard.functions.dates import date_literal, month_index
from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.trends import filter_full_months, materialize_with_month_range

_SEASONAL_PERIOD = 12
MIN_TRAINING_MONTHS = 2 * _SEASONAL_PERIOD

_SCHEMA = (
    "hcpcs_code string, forecast_month date, forecast_paid double, training_rmse double"
)
_MIN_FORECAST = 0.01


def _array_literal(values: list[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def forecast_spend(claims: DataFrame, horizon: int = _SEASONAL_PERIOD) -> DataFrame:
    """Forecast each code's payments for ``horizon`` months after the last complete month.

    All codes share the same training window, with missing months treated as 0, so least squares
    has a closed-form solution. Each seasonal level is the mean amount for that calendar month. The
    slope comes from regressing amounts on the time index, centered within each calendar month.
    Returns an empty DataFrame if there are fewer than two years of training data.
    """
    paid_agg = to_aliased_columns(paid="coalesce(double(sum(total_paid)), 0)")
    totals, first, latest = materialize_with_month_range(
        claims.groupBy("hcpcs_code", "claim_month").agg(*paid_agg)
    )
    n_months = (
        (latest.year - first.year) * 12 + latest.month - first.month if first else 0
    )
    if n_months < MIN_TRAINING_MONTHS:
        return claims.sparkSession.createDataFrame([], _SCHEMA)

    seasons = [
        range(season, n_months, _SEASONAL_PERIOD) for season in range(_SEASONAL_PERIOD)
    ]
    offsets = [
        step - fmean(seasons[step % _SEASONAL_PERIOD])
        for step in range(n_months + horizon)
    ]
    sum_of_squares = sum(offset**2 for offset in offsets[:n_months])
    offset_expr = f"{_array_literal(offsets)}[step]"

    step_expr = f"{month_index('claim_month')} - {month_index(date_literal(first))}"
    training_data = (
        filter_full_months(totals, latest)
        .filter("hcpcs_code <> ''")
        .selectExpr("hcpcs_code", "paid", f"{step_expr} AS step")
    )
    seasonal_levels = ", ".join(
        f"sum(if(step % {_SEASONAL_PERIOD} = {steps.start}, paid, 0)) / {len(steps)}"
        for steps in seasons
    )
    models = training_data.groupBy("hcpcs_code").agg(
        *to_aliased_columns(
            levels=f"array({seasonal_levels})",
            slope=f"sum(paid * {offset_expr}) / {sum_of_squares!r}D",
            history="map_from_entries(collect_list(struct(step, paid)))",
        )
    )

    fitted = f"(levels[step % {_SEASONAL_PERIOD}] + slope * {offset_expr})"
    squared_error = (
        f"aggregate(sequence(0, {n_months - 1}), 0D,"
        f" (total, step) -> total + pow(coalesce(try_element_at(history, step), 0) - {fitted}, 2))"
    )
    return (
        models.selectExpr("*", f"sqrt({squared_error} / {n_months}) AS training_rmse")
        .selectExpr(
            "*", f"explode(sequence({n_months}, {n_months + horizon - 1})) AS step"
        )
        .selectExpr(
            "hcpcs_code",
            f"add_months({date_literal(first)}, step) AS forecast_month",
            f"if({fitted} < {_MIN_FORECAST}D, 0, {fitted}) AS forecast_paid",
            "training_rmse",
        )
    )
