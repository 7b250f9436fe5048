"""SparkSession creation and configuration, tuned for this library's jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints only hold intermediate results, so let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketch aggregates fall back to sort-based aggregation at this many groups per task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Jobs have more stages than fit in the default codegen cache, and many of them recur.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Registry cleaning generates a huge method that is slow to JIT-compile, so have Spark split it.
    "spark.sql.codegen.hugeMethodLimit": "6000",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local files are cheap to open, and the driver lists month partitions faster than a job can start.
_LOCAL_DISK = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

_CONF_OVERRIDE_LOCK = threading.Lock()
_override_counts: Counter = Counter()
_original_conf: dict = {}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, local with ``cores`` threads or as configured by ``spark-submit``.

    Results do not depend on these settings, so any existing session works as well.
    """
    config = dict(_DEFAULTS)
    if cores is not None:
        config |= _LOCAL_DISK
        config["spark.master"] = f"local[{cores}]"
        config["spark.sql.shuffle.partitions"] = str(cores)
    config.update(settings or {})
    return SparkSession.builder.appName("claimyard").config(map=config).getOrCreate()


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark tuning config, restoring it when the last overlapping context exits."""
    key = (spark, name)
    with _CONF_OVERRIDE_LOCK:
        _original_conf.setdefault(key, spark.conf.get(name))
        _override_counts[key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                spark.conf.set(name, _original_conf.pop(key))
