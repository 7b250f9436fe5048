"""Tests for size-aware lookup joins on skewed data: a hot key and null each cover 1/3 of rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from claimyard.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from claimyard.operators.shards import SHARD_COLUMN, RangeShards
from tests.compare import assert_same_result, get_query_plan

_ROW_COUNT = 24_000


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN NULL ELSE string(id % 1000 - 100) END AS ref"
    return spark.range(0, _ROW_COUNT, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    entries = spark.range(20_000).selectExpr(
        "string(id) AS key", "concat('v', id) AS value"
    )
    return entries.union(spark.sql("SELECT NULL, 'matches nothing'"))


@pytest.mark.parametrize(
    ("limit", "fits", "shuffles"),
    [(10**9, True, False), (10**6, False, False), (0, False, True)],
)
def test_every_join_strategy_matches_plain_left_join(
    configure, rows, table, limit, fits, shuffles
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    lookup = Lookup(table, "key")
    joined = lookup.attach(rows, "ref", found="value")

    assert lookup.fits == fits
    assert ("SortMergeJoin" in get_query_plan(joined)) == shuffles
    expected = rows.join(table, expr("ref = key"), "left").selectExpr(
        "ref", "value AS found"
    )
    assert_same_result(joined, expected)


@pytest.mark.usefixtures("no_broadcast")
def test_identical_hot_key_rows_are_spread_across_partitions(configure, rows, table):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    joined = Lookup(table, "key").attach(rows, "ref", found="value")
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(F.count("*"), F.max("found")).collect()
    )
    assert max(row[1] for row in partition_stats) < _ROW_COUNT / 10


def test_size_estimate_accounts_for_long_values(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 100_000)
    assert not Lookup(
        spark.range(2).selectExpr("id", "repeat('x', 60000) AS text"), "id"
    ).fits


@pytest.mark.parametrize("count", [1, 2, 13])
def test_sharded_join_matches_left_join_and_balances_partitions(rows, table, count):
    shards = RangeShards(rows, "nvl(ref, '')", _ROW_COUNT, count)
    joined = Lookup(table, "key").attach_within(
        shards, shards.rows(), {"ref": {"found": "value"}}
    )

    expected = rows.join(table, expr("ref = key"), "left").selectExpr(
        "ref", "value AS found"
    )
    assert_same_result(joined.drop(SHARD_COLUMN), expected)
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(F.count("*"), F.max("found")).collect()
    )
    assert max(row[1] for row in partition_stats) < 2 * _ROW_COUNT / count
