"""Join a lookup table onto a much larger table whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from claimyard.functions.sql import to_aliased_columns
from claimyard.operators.shards import SHARD_COLUMN, RangeShards
from claimyard.sources.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.claimyard.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 64
_FIELD_OVERHEAD_BYTES = 16
# Keep salt buckets smaller than an average shuffle partition, as several may hash to the same one.
_SALT_BUCKETS_PER_PARTITION = 4


class Lookup:
    """A checkpointed lookup table with one row per key and an estimated size.

    A table within the broadcast limit is broadcast to avoid a shuffle. A larger one is pruned to
    the referenced keys. If it is still too large, a shuffle join is used, with each hot key
    salted across a number of buckets proportional to its row count.
    """

    def __init__(self, df: DataFrame, key: str, **aggregates: str) -> None:
        """Checkpoint ``df``, collecting any extra ``aggregates`` as metrics in ``measured``."""
        self.key = key
        self.rows, self.measured = checkpoint_with_metrics(
            df.filter(f"{key} IS NOT NULL"),
            _bytes=f"sum({_estimate_row_bytes(df)})",
            **aggregates,
        )
        limit = df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        self.fits = (self.measured["_bytes"] or 0) <= int(limit)
        self._hot_keys: DataFrame | None = None

    def trimmed_to(self, df: DataFrame, *join_keys: str) -> Lookup:
        """Prepare to join ``df`` on each expression in ``join_keys``, in a single pass.

        A lookup too large to broadcast is pruned to the referenced keys, and hot keys are recorded.
        """
        if self.fits or self._hot_keys is not None:
            return self
        keys = df.selectExpr(f"explode(array({', '.join(join_keys)})) AS _used")
        counts = keys.groupBy("_used").agg(*to_aliased_columns(_uses="count(*)"))
        key_counts, metrics = checkpoint_with_metrics(counts, total="sum(_uses)")
        referenced = self.rows.join(
            key_counts.hint("merge"), expr(f"{self.key} = _used"), "left_semi"
        )
        pruned = Lookup(referenced, self.key)
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket_size = (metrics["total"] or 0) // (
            len(join_keys) * n_partitions * _SALT_BUCKETS_PER_PARTITION
        ) + 1
        pruned._hot_keys = key_counts.filter(f"_uses > {bucket_size}").select(
            *to_aliased_columns(
                _hot="_used", _slices=f"int(ceil(_uses / {bucket_size}))"
            )
        )
        return pruned

    def attach(self, df: DataFrame, on: str, **columns: str) -> DataFrame:
        """Left-join on the expression ``on``, adding ``name=sql`` columns (default: all)."""
        all_columns = {name: name for name in self.rows.columns if name != self.key}
        return self.attach_each(df, {on: columns or all_columns})

    def attach_each(
        self, df: DataFrame, mappings: Mapping[str, Mapping[str, str]]
    ) -> DataFrame:
        """Join like :meth:`attach` for each join key in ``mappings``, e.g. each provider role."""
        lookup = self.trimmed_to(df, *mappings)
        for on, columns in mappings.items():
            lookup_df = lookup.rows.select(
                *to_aliased_columns(_key=self.key, **columns)
            )
            if lookup.fits:
                df = _broadcast_join(df, lookup_df, on)
            else:
                df = _salted_join(df, lookup_df, on, lookup._hot_keys)
        return df

    def attach_within(
        self,
        shards: RangeShards,
        df: DataFrame,
        mappings: Mapping[str, Mapping[str, str]],
    ) -> DataFrame:
        """Join like :meth:`attach_each` without reshuffling a ``df`` partitioned by ``shards``.

        Each shard receives the lookup entries it references once and hash-joins them. Row order is
        preserved, and a hot key needs only one entry per shard regardless of its row count.
        """
        key_expr = f"explode(array({', '.join(mappings)})) AS {self.key}"
        keys_by_shard = (
            shards.candidates().selectExpr(SHARD_COLUMN, key_expr).distinct()
        )
        entries = shards.gather(keys_by_shard.join(self.rows.hint("merge"), self.key))
        for on, columns in mappings.items():
            lookup_df = entries.select(
                *to_aliased_columns(_home=SHARD_COLUMN, _key=self.key, **columns)
            )
            condition = expr(f"{SHARD_COLUMN} = _home AND {on} = _key")
            df = df.join(lookup_df.hint("shuffle_hash"), condition, "left").drop(
                "_home", "_key"
            )
        return df


def _estimate_row_bytes(df: DataFrame) -> str:
    """Return a SQL expression that conservatively estimates a row's size in a hash table.

    Supports strings, fixed-width types and arrays of fixed-width types.
    """
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(df.columns)
    string_sizes = [
        f"octet_length({name})" for name, dtype in df.dtypes if dtype == "string"
    ]
    array_sizes = [
        f"8L * array_size({name})"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    return " + ".join(
        [
            f"{fixed_bytes}L",
            *(f"coalesce({size}, 0)" for size in string_sizes + array_sizes),
        ]
    )


def _broadcast_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    return df.join(broadcast(lookup_df), expr(f"{on} = _key"), "left").drop("_key")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, hot_keys: DataFrame
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, across ``_slices`` buckets.

    The number of hot keys is bounded by the total bucket count, so they are safe to broadcast. The
    salt is based on the input partition ID, which can spread even identical rows and, unlike a
    random salt, is deterministic across task retries.
    """

    def add_salt(input_df: DataFrame, key: str, salt_expr: str) -> DataFrame:
        with_buckets = input_df.join(
            broadcast(hot_keys), expr(f"{key} <=> _hot"), "left"
        )
        return with_buckets.selectExpr("*", salt_expr).drop("_hot", "_slices")

    left = add_salt(df, on, "spark_partition_id() % coalesce(_slices, 1) AS _salt")
    right = add_salt(
        lookup_df, "_key", "explode(sequence(0, coalesce(_slices, 1) - 1)) AS _copy"
    )
    joined = left.join(
        right.hint("merge"), expr(f"{on} = _key AND _salt = _copy"), "left"
    )
    return joined.drop("_key", "_salt", "_copy")
