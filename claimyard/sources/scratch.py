"""Intermediate results on the shared storage named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from claimyard.functions.sql import to_aliased_columns
from claimyard.session import parquet_codec, setting

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
            if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="claimyard-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to storage that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, resetting size statistics between iterations.

    :func:`checkpoint` inherits Spark's size estimate, and every join multiplies these estimates.
    After a few iterations the estimate has millions of digits, and planning alone takes minutes.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path, compression=parquet_codec(rows.sparkSession))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` on ``rows`` and evaluate SQL aggregates in the same pass."""
    observation = Observation()
    return (
        checkpoint(rows.observe(observation, *to_aliased_columns(**aggregates))),
        observation.get,
    )


@contextmanager
def shared_shuffle(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache shuffled ``rows`` so that all actions in the block reuse the same shuffle.

    The cache is memory-only: partitions that do not fit are reread from the shuffle files.
    """
    cached_partitioning_key = (
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    )
    with setting(rows.sparkSession, cached_partitioning_key, "true"):
        rows.persist(StorageLevel.MEMORY_ONLY)
    try:
        # Downstream plans only see the output partitioning once the cache is materialized.
        rows.count()
        yield rows
    finally:
        rows.unpersist()
