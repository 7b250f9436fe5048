"""Tests for reading corpus tables."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimyard.llm.recipe import read_table


@pytest.mark.parametrize(("rows", "tasks"), [(10, 1), (3000, 8)])
def test_single_row_group_is_repartitioned_unless_small(spark, tmp_path, rows, tasks):
    texts = [random.Random(seed).randbytes(1024) for seed in range(rows)]
    pq.write_table(pa.table({"text": texts}), tmp_path / "documents.parquet")
    partition_ids_df = read_table(spark, str(tmp_path), "documents").selectExpr(
        "spark_partition_id()"
    )
    assert (partition_ids_df.count(), len(set(partition_ids_df.collect()))) == (
        rows,
        tasks,
    )
