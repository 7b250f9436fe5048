"""Output warehouse helpers for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from claimyard.plans.steps import log
from claimyard.sources.scratch import new_scratch_path, get_checkpoint_dir
from claimyard.sources.warehouse import Warehouse


def new_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the warehouse at ``output_dir``, defaulting to an empty one in a scratch directory."""
    if output_dir and Warehouse(spark, output_dir).lies_at(data_dir):
        raise ValueError("a query cannot store its tables in the folder that it reads")
    warehouse = Warehouse.open(
        spark, output_dir or new_scratch_path(spark, "warehouse")
    )
    log.info("storing tables in %s", warehouse.root)
    return warehouse


def session_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Open the warehouse at ``output_dir``, or a session-scoped one so that appends accumulate."""
    return new_warehouse(
        spark, data_dir, output_dir or f"{get_checkpoint_dir(spark)}/warehouse"
    )
