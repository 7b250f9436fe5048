"""Test warehouse file layout, partial write detection and recovery of interrupted revisions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from claimyard.plans.layers import Layers
from claimyard.sources.scratch import new_scratch_path
from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse
from tests.compare import collect_sorted_rows
from tests.stops import SimulatedFailure, stop_when_writing

_PARTITIONED_TABLE = Table(
    "parts", {"part": "string", "key": "bigint"}, partition="part", order="key"
)
_UNPARTITIONED_TABLE = Table("plain", _PARTITIONED_TABLE.columns)


@pytest.fixture
def rows(spark):
    return spark.sql("VALUES ('a', 1L), ('b', 2L), ('c', 3L) AS rows(part, key)")


def test_replace_ignores_session_partition_overwrite_mode(configure, warehouse, rows):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace(_PARTITIONED_TABLE, rows)
    assert collect_sorted_rows(
        warehouse.replace(_PARTITIONED_TABLE, rows.filter("part = 'a'"))
    ) == [("a", 1)]
    assert (
        collect_sorted_rows(warehouse.replace(_PARTITIONED_TABLE, rows.limit(0))) == []
    )


def test_partitions_can_be_replaced_and_emptied(warehouse, rows):
    warehouse.replace(_PARTITIONED_TABLE, rows)
    updates_df = rows.filter("part = 'a'").selectExpr("part", "9L AS key")
    warehouse.replace_partitions(_PARTITIONED_TABLE, updates_df, emptied=["b"])
    assert collect_sorted_rows(warehouse.read(_PARTITIONED_TABLE)) == [
        ("a", 9),
        ("c", 3),
    ]


def test_large_partition_files_cover_consecutive_key_ranges(
    spark, configure, warehouse
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 24)
    skewed_df = spark.range(60_000).selectExpr(
        "'a' AS part", "if(id % 3 = 0, 0, xxhash64(id)) AS key"
    )
    with warehouse.revision() as revision:
        revision.write(_PARTITIONED_TABLE, skewed_df)
    files = Path(_PARTITIONED_TABLE.path(warehouse.root)).glob("part=a/*.parquet")
    keys_per_file = sorted(pq.read_table(file)["key"].to_pylist() for file in files)
    all_keys = [key for keys in keys_per_file for key in keys]
    assert all_keys == sorted(all_keys)
    assert max(map(len, keys_per_file)) < len(all_keys) / 6


def test_read_fails_on_partially_written_table(warehouse, rows):
    warehouse.replace(_UNPARTITIONED_TABLE, rows)
    with stop_when_writing(warehouse, _UNPARTITIONED_TABLE):
        warehouse.replace(_UNPARTITIONED_TABLE, rows)
    with pytest.raises(FileNotFoundError):
        warehouse.read(_UNPARTITIONED_TABLE)


def test_failed_audit_rolls_back_revision(warehouse, rows):
    stored_df = warehouse.replace(_UNPARTITIONED_TABLE, rows)
    with pytest.raises(SimulatedFailure), warehouse.revision() as revision:
        revision.write(_UNPARTITIONED_TABLE, stored_df.limit(0))
        raise SimulatedFailure
    assert (
        Warehouse.open(warehouse.spark, warehouse.root)
        .read(_UNPARTITIONED_TABLE)
        .count()
        == 3
    )
    assert list(Path(warehouse.root, "_drafts").iterdir()) == []


def test_interrupted_revision_is_recovered_exactly_once(spark, warehouse, rows):
    unpartitioned_df = warehouse.replace(_UNPARTITIONED_TABLE, rows)
    partitioned_df = warehouse.replace(_PARTITIONED_TABLE, rows)
    with stop_when_writing(
        warehouse, _UNPARTITIONED_TABLE
    ), warehouse.revision() as revision:
        revision.write(_UNPARTITIONED_TABLE, unpartitioned_df.filter("key > 1"))
        revision.write(
            _PARTITIONED_TABLE, partitioned_df.filter("part = 'a'"), ["a", "b"]
        )
    assert not warehouse.has(_UNPARTITIONED_TABLE)
    with pytest.raises(RuntimeError, match="run it again"):
        Layers(spark, warehouse.root)

    Warehouse.open(spark, warehouse.root)
    assert collect_sorted_rows(warehouse.read(_UNPARTITIONED_TABLE)) == [
        ("b", 2),
        ("c", 3),
    ]
    assert collect_sorted_rows(warehouse.read(_PARTITIONED_TABLE)) == [
        ("a", 1),
        ("c", 3),
    ]

    warehouse.replace(_UNPARTITIONED_TABLE, rows)
    assert Warehouse.open(spark, warehouse.root).read(_UNPARTITIONED_TABLE).count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(
    ("master", "settings", "expected"),
    [
        ("yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, "hdfs:///shared/"),
        ("local", {}, "/"),
    ],
)
def test_scratch_path_uses_checkpoint_dir_or_local_default(master, settings, expected):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf=settings)
    assert new_scratch_path(session, "test").startswith(expected)


def test_compression_defaults_to_zstd_unless_session_sets_codec(
    configure, warehouse, rows
):
    def write_and_get_codecs() -> set[str]:
        warehouse.replace(_PARTITIONED_TABLE, rows)
        files = Path(_PARTITIONED_TABLE.path(warehouse.root)).glob("*/*.parquet")
        return {
            pq.read_metadata(file).row_group(0).column(0).compression for file in files
        }

    assert write_and_get_codecs() == {"ZSTD"}
    configure("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs() == {"SNAPPY"}


def test_large_table_is_read_with_one_task_per_file(spark, configure, warehouse):
    configure("spark.sql.files.minPartitionNum", 1)
    large_df = spark.range(2_400_000).selectExpr(
        "string(id % 6) AS part", "xxhash64(id) AS key"
    )
    warehouse.replace(
        _PARTITIONED_TABLE, large_df.repartition(6, "part"), clustered=True
    )
    with warehouse.file_by_file(_PARTITIONED_TABLE):
        assert warehouse.read(_PARTITIONED_TABLE).rdd.getNumPartitions() == 6


def test_revision_limits_rows_per_staged_file(spark, warehouse):
    large_df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "'a' AS part", "id AS key"
    )
    with warehouse.revision() as revision:
        revision.write(_PARTITIONED_TABLE, large_df, clustered=True)
        files = Path(_PARTITIONED_TABLE.path(revision.tables.root)).glob("*/*.parquet")
        assert sorted(pq.read_metadata(file).num_rows for file in files) == [
            100_000,
            500_000,
        ]
    assert warehouse.read(_PARTITIONED_TABLE).count() == 600_000
