"""Exact ranks and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimyard.functions.sql import to_aliased_columns, over
from claimyard.operators.lookup import Lookup
from claimyard.sources.scratch import checkpoint

# Values are ranked within logarithmic buckets, each one percent wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 100


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; null is a valid key.

    Spark applies the limit both before and after the shuffle, so even a skewed key shuffles
    only one row per input partition.
    """
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    with_ties: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``rank_col``; ties optionally share a rank."""
    rank_func = "rank()" if with_ties else "row_number()"
    ranked = df.selectExpr(
        "*", f"{rank_func} {over(keys, ', '.join(order_by))} AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {n}")


def top_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with their ``position`` as the first column."""
    return top_per_group(df, (), order_by, n, "position").select(
        "position", *df.columns
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``ties``, ``below`` and ``population`` counts per group and distinct integer value.

    Rows are first aggregated by value. Running counts are computed within narrow logarithmic
    buckets, then offset by the preceding buckets' totals. There are at most 17,500 buckets per
    group, and a bucket can only hold a million distinct values if they sum to over 10^14.
    Grouping columns must not be null.
    """
    bucket_expr = f"int(signum({value_col}) * floor(log1p(abs(double({value_col}))) * {_BUCKETS_PER_LOG_UNIT}))"
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*to_aliased_columns(ties="count(*)"))
        .selectExpr("*", f"{bucket_expr} AS _band")
    )
    bucket_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(*to_aliased_columns(_rows="sum(ties)"))
        .selectExpr(
            *keys,
            "_band",
            f"sum(_rows) {over(keys, '_band')} - _rows AS _earlier",
            f"sum(_rows) {over(keys)} AS population",
        )
    )
    below_expr = (
        f"_earlier + sum(ties) {over([*keys, '_band'], value_col)} - ties AS below"
    )
    with_offsets = value_counts.join(broadcast(bucket_offsets), [*keys, "_band"])
    return with_offsets.selectExpr(*keys, value_col, "ties", below_expr, "population")


def with_rank_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add counts of the group's rows strictly ``below`` and ``above``, and its ``population``.

    ``keys`` should have low cardinality (e.g. the two roles), and ``value_col`` must not be null.
    """
    df = checkpoint(df)
    join_key = f"concat_ws(':', {', '.join([*keys, value_col])})"
    counts = cumulative_value_counts(df, keys, value_col).selectExpr(
        f"{join_key} AS _value",
        "below",
        "population - below - ties AS above",
        "population",
    )
    return Lookup(counts, "_value").attach(df, join_key)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values using linear interpolation."""

    def value_at(position: str) -> str:
        return f"double(max(if(below <= {position}, {value_col}, NULL)))"

    def interpolate(quantile: float) -> str:
        position = f"{quantile} * (population - 1)"
        low = value_at(f"floor({position})")
        high = value_at(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max({position} % 1)"

    agg_exprs = {name: interpolate(quantile) for name, quantile in quantiles.items()}
    return (
        cumulative_value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**agg_exprs))
    )
