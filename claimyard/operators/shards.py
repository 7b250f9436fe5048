"""Range-based sharding for co-partitioning two tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, expr, get, lit, when

SHARD_COLUMN = "_shard"

_SAMPLES_PER_SHARD = 100


class RangeShards:
    """Split rows into shards of roughly equal size at the quantiles of a string key.

    Unlike with ``repartitionByRange``, a row's candidate shards are known before the shuffle. The
    range bounds are sampled, which only affects how balanced the shards are. A hot key that spans
    several bounds is salted across all the shards between them.
    """

    def __init__(self, rows: DataFrame, text: str, size: int, num_shards: int) -> None:
        """Shard ``rows`` by the SQL key expression ``text``; ``size`` is the input row count."""
        self._columns = rows.columns
        self._count = num_shards
        keyed = rows.withColumn("_text", expr(text))
        bounds = _sample_range_bounds(keyed.select("_text"), size, num_shards)
        first_shard, last_shard = (
            _bisect_bounds(bounds, keyed["_text"], op)
            for op in (operator.lt, operator.le)
        )
        self._spans = keyed.withColumns({"_first": first_shard, "_last": last_shard})

    def rows(self) -> DataFrame:
        """Assign each row to a single shard and repartition by shard ID."""
        salt = f"bigint(hash({', '.join(self._columns)})) + spark_partition_id()"
        shard_expr = f"_first + int(pmod({salt}, _last - _first + 1)) AS {SHARD_COLUMN}"
        return self.gather(self._spans.selectExpr(*self._columns, shard_expr))

    def candidates(self) -> DataFrame:
        """Replicate each row once per candidate shard, without a shuffle."""
        shard_expr = f"explode(sequence(_first, _last)) AS {SHARD_COLUMN}"
        return self._spans.selectExpr(*self._columns, shard_expr)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by their existing shard ID column."""
        # Use at least two partitions, since Spark may reshuffle a single partition for a join.
        return rows.repartitionById(max(self._count, 2), col(SHARD_COLUMN))


def _sample_range_bounds(keys_df: DataFrame, size: int, num_shards: int) -> list[str]:
    if num_shards == 1:
        return []
    sample_df = keys_df.dropna().sample(
        fraction=min(_SAMPLES_PER_SHARD * num_shards / size, 1.0), seed=0
    )
    sample = sorted(key for (key,) in sample_df.collect())
    return (
        [sample[len(sample) * i // num_shards] for i in range(1, num_shards)]
        if sample
        else []
    )


def _bisect_bounds(bounds: Sequence[str], text: Column, is_before: Callable) -> Column:
    """Count the sorted ``bounds`` that precede ``text`` using binary search."""
    if not bounds:
        return lit(0)

    def advance(offset: Column, stride: Column) -> Column:
        bound = get(lit(bounds), offset + stride - 1)
        return when(is_before(bound, text), offset + stride).otherwise(offset)

    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
