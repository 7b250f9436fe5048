"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, transform


def get_bound_columns(df: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``df``, bound to it so that they stay unambiguous after a join."""
    excluded = {name.lower() for name in without}
    selected = (name for name in df.columns if name.lower() not in excluded)
    return [df["`" + name.replace("`", "``") + "`"] for name in selected]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    The struct is expanded with the ``inline`` generator so that Spark evaluates it once per row,
    however many downstream filters and columns use its fields.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*get_bound_columns(df, without=field_names), inline(array(struct)))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def encode_utf8(text_column: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text_column, lit("")).cast("binary")


def evaluate_once(value: Column, fn) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once however often ``fn`` references it."""
    return transform(array(value), lambda x: fn(x))[0]
