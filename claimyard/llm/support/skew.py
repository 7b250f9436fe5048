"""Salted joins for skewed data, where one key, such as a duplicate group, may dominate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from claimyard.llm.support.columns import make_unique_column_name
from claimyard.llm.support.storage import materialise_with_metric

ROWS_PER_SALT_SETTING = "spark.claimyard.llm.sliceRows"
DEFAULT_ROWS_PER_SALT = 4096

_MAX_HOT_KEYS = 10_000
# Several salts may hash to the same partition, so allow more salts than shuffle partitions.
_SALTS_PER_PARTITION = 4


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the files behind ``rows`` are within Spark's broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _hot_keys(sizes: DataFrame, key_hash: Column) -> DataFrame:
    """Return the ``hash`` and number of salts (``slices``) for each of the most frequent keys."""
    conf = sizes.sparkSession.conf
    rows_per_salt = int(conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))
    max_salts = _SALTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(F.max("count") / rows_per_salt), lit(max_salts)).cast("int")
    return (
        sizes.filter(col("count") > rows_per_salt)
        .select(key_hash.alias("hash"), "count")
        .orderBy(desc("count"), "hash")
        .limit(_MAX_HOT_KEYS)
        .groupBy("hash")
        .agg(num_salts.alias("slices"))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    sizes: DataFrame | None = None,
    keep_unmatched: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Inner join on ``keys``, or left join if ``keep_unmatched`` is set, salting hot keys.

    The ``rows`` of a hot key are salted with a hash of ``spread_by``, which is deterministic across
    task retries, and its rows in ``lookup`` are replicated for every salt. ``sizes`` optionally
    provides a precomputed ``count`` of rows per key.

    Only the hashes of the 10,000 most frequent keys are broadcast. Any other key has less than a
    ten-thousandth of the rows and is not salted. With ``may_broadcast``, a side within Spark's
    broadcast threshold is broadcast instead, since skew does not matter without a shuffle.
    """

    def join_sides(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        right = right if may_broadcast else right.hint("merge")
        return left.join(right, on, "left" if keep_unmatched else "inner")

    unsalted = join_sides(rows, lookup, list(keys))
    if may_broadcast and any(
        map(_is_broadcastable, [lookup] if keep_unmatched else [lookup, rows])
    ):
        return unsalted
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    hot_keys, num_hot_keys = materialise_with_metric(
        _hot_keys(sizes, key_hash), count("*")
    )
    if not num_hot_keys:
        return unsalted
    hash_column, num_salts_column, salt_column = (
        make_unique_column_name(unsalted, name) for name in ("hash", "slices", "salt")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hot_keys_broadcast = broadcast(hot_keys.toDF(hash_column, num_salts_column))
        joined = df.join(hot_keys_broadcast, key_hash == col(hash_column), "left")
        return joined.withColumn(salt_column, salt).drop(hash_column, num_salts_column)

    num_salts = coalesce(num_salts_column, lit(1))
    salted_rows = with_salt(rows, pmod(F.hash(*spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_sides(salted_rows, replicated_lookup, [*keys, salt_column]).drop(
        salt_column
    )
