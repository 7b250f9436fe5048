"""Tests that salting distributes hot keys across tasks without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimyard.llm import line_dedup, pii, simhash, warc
from claimyard.llm.support.skew import ROWS_PER_SALT_SETTING, salted_join
from tests.llm.corpora import make_documents, prose


@pytest.fixture
def tiny_slices(configure) -> None:
    configure(ROWS_PER_SALT_SETTING, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    keys = [7] * 40 + [None] * 20 + [99] * 20 + list(range(12))
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "salt bigint, key bigint")
    lookup_rows = [
        (7, "hot"),
        (7, "twice"),
        (3, "rare"),
        (None, "none"),
        (50, "unused"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key int, slices string")
    actual_df = salted_join(
        skewed_df, lookup_df, ["key"], spread_by=["salt"], keep_unmatched=how == "left"
    )
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salted_join_distributes_hot_key_across_partitions(
    spark, tiny_slices, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df, spark.range(9000).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2000


def test_small_lookup_table_is_broadcast_despite_hot_keys(spark, configure, capsys):
    configure(ROWS_PER_SALT_SETTING, 2)
    skewed_df = spark.range(10**7).selectExpr("id", "id % 3 AS key")
    lookup_df = spark.range(3).toDF("key")
    salted_join(
        skewed_df, lookup_df, ["key"], spread_by=["id"], keep_unmatched=True
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_salted_line_dedup_matches_duplicates_to_first_occurrence(spark, tiny_slices):
    line = prose(1, 60)
    rows = [
        (doc_id, line if doc_id < 12 else f"{line} extra{doc_id}")
        for doc_id in range(24)
    ]
    result = line_dedup.dedup_lines(make_documents(spark, rows)).collect()
    matched_doc_ids = {
        row.doc_id: [removal.partner_doc for removal in row.removed] for row in result
    }
    assert matched_doc_ids == {doc_id: [0] if doc_id else [] for doc_id in range(24)}


def test_salted_simhash_assigns_duplicates_to_same_group(spark, tiny_slices):
    rows = [(doc_id, prose(1 if doc_id < 20 else doc_id)) for doc_id in range(24)]
    result = simhash.find_near_duplicate_groups(make_documents(spark, rows)).collect()
    groups = sorted((row.doc_id, row.component_id) for row in result)
    assert groups == [(doc_id, 0 if doc_id < 20 else doc_id) for doc_id in range(24)]


def test_frequent_entity_is_counted_across_all_salt_buckets(spark, tiny_slices):
    # The email address and name are synthetic.
    rows = [
        (doc_id, f"note{doc_id} ask zorblat at desk@example.org")
        for doc_id in range(12)
    ]
    rows += [(doc_id, f"note{doc_id % 12} ask at home") for doc_id in range(12, 36)]
    terms = pii.find_revealing_terms(make_documents(spark, rows)).collect()
    assert [(row.term, row.disclosure) for row in terms] == [
        ("zorblat", pytest.approx(1))
    ]


def test_salted_warc_revisits_refer_to_first_occurrence(spark, tiny_slices, tmp_path):
    htmls = ["long enough " * 20] * 12 + ["short"] * 12
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    records_df = warc.read_records(
        warc.read_index(warc.write_packages(pages_df, str(tmp_path / "new")))
    )
    id_columns = map(warc.page_id_of, ("record_id", "refers_to"))
    resolved_df = warc.resolve_revisits(records_df).select(
        *id_columns, col("payload").cast("string")
    )
    expected = [
        (page_id, 0 if 0 < page_id < 12 else None, html)
        for page_id, html in enumerate(htmls)
    ]
    assert sorted(map(tuple, resolved_df.collect())) == expected
