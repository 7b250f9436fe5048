"""Helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "claims_raw",
    "claims_restated",
    "quarantine_reviews",
    "npi_raw",
    "npi_updates",
    "hcpcs_raw",
    "claims_csv",
    "npi_csv",
    "hcpcs_csv",
)
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr([value for value in non_float_values if not value[0]]), repr(row)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists of rows are equal, ignoring order and floating-point rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_result(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same column names, types and rows."""
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))


def _to_spark_value(value: object) -> object:
    return (
        value.astimezone().replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as ``sql``; return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types)
        ]
        expected = [tuple(map(_to_spark_value, row)) for row in relation.fetchall()]
    assert df.dtypes == expected_dtypes
    assert_same_rows([tuple(row) for row in df.collect()], expected)
    return len(expected)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
