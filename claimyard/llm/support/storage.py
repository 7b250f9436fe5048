"""Intermediate tables on shared storage, and size-limited broadcasts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from claimyard.session import setting
from claimyard.sources.scratch import checkpoint_as_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it survives executor loss, and clean up upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return checkpoint_as_table(df)


def materialise_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """:func:`materialise` ``df`` and evaluate the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialised = materialise(df.observe(observation, metric.alias("measure")))
    return materialised, observation.get["measure"]


def scan_in_passes(
    docs: DataFrame,
    lookup: DataFrame,
    row_bytes: Column,
    limit_bytes: int,
    scan_fn: Callable[[DataFrame, pa.Table, bool], DataFrame],
) -> DataFrame:
    """Call ``scan_fn(docs, partition, is_last)`` with each partition of ``lookup`` to broadcast.

    The lookup table is measured first, and usually fits in one partition. Above ``limit_bytes``,
    its distinct rows are hash-partitioned at about half that size each, and the documents are
    materialised between passes so that a worker holds one partition at a time.
    """
    lookup, total_bytes = materialise_with_metric(
        lookup.distinct(), coalesce(F.sum(row_bytes), lit(0))
    )
    num_passes = 1 if total_bytes <= limit_bytes else -(-2 * total_bytes // limit_bytes)
    for pass_index in range(num_passes):
        partition = lookup.filter(
            pmod(xxhash64(*lookup.columns), lit(num_passes)) == pass_index
        )
        docs = scan_fn(
            materialise(docs) if pass_index else docs,
            partition.toArrow(),
            pass_index == num_passes - 1,
        )
    return docs
