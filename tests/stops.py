"""Fault injection helpers that simulate a cluster failure during a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def failing_writes(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Make every write to ``table`` fail after Spark has deleted the data being overwritten."""
    original_parquet = DataFrameWriter.parquet
    original_option = DataFrameWriter.option

    def record_option(writer: DataFrameWriter, key: str, value: str) -> DataFrameWriter:
        vars(writer).setdefault("remembered", {})[key] = value
        return original_option(writer, key, value)

    def inject_write_failure(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        if not path.startswith(table.path(warehouse.root)):
            return original_parquet(writer, path, *args, **kwargs)
        failing_df = warehouse.spark.range(1).selectExpr(
            "string(raise_error('stop')) AS doom", f"id AS {table.partition or 'id'}"
        )
        with suppress(PySparkException, Py4JJavaError):
            failing_writer = failing_df.write.options(
                **vars(writer).get("remembered", {})
            )
            original_parquet(failing_writer, path, *args, **kwargs)
        raise SimulatedFailure

    with patch.multiple(
        DataFrameWriter, parquet=inject_write_failure, option=record_option
    ):
        yield


@contextmanager
def stop_when_writing(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Make writes to ``table`` fail and assert that the block raises ``SimulatedFailure``."""
    with failing_writes(warehouse, table), pytest.raises(SimulatedFailure):
        yield
