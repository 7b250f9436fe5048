"""Tests for the built-in corpus reports and the pipeline on generated and empty tables."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimyard.llm import queries
from claimyard.llm.support.storage import materialise
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)

_TABLES = ("documents", "pages", "benchmark")
_REPORTS = [
    queries.archived_pages,
    queries.benchmark_overlap,
    queries.deduplicated_lines,
    queries.document_licences,
    queries.document_tokens,
    queries.near_duplicates,
    queries.page_texts,
    queries.personal_data,
    queries.quality_rule_ablations,
    queries.quality_verdicts,
    queries.source_mix,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("report", [queries.archived_pages, queries.benchmark_overlap])
def test_report_matches_reference_sql(spark, corpus_dir, tmp_path, report):
    duplicates_sql = (
        "UNION ALL SELECT -page_id - 1, url, html FROM given WHERE page_id % 7 = 0"
    )
    with duckdb.connect() as connection:
        for name in _TABLES:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").to_view("given")
            connection.sql(
                f"CREATE TABLE {name} AS FROM given {duplicates_sql if name == 'pages' else ''}"
            )
            connection.table(name).to_parquet(str(tmp_path / f"{name}.parquet"))
        expected = connection.sql(queries.get_reference_sql(report.__name__))
        actual_df = report(spark, str(tmp_path))
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(list(map(tuple, actual_df.collect())), expected.fetchall())


@pytest.mark.parametrize("report", _REPORTS)
def test_empty_tables_produce_empty_result(spark, corpus_dir, tmp_path, report):
    for name in _TABLES:
        empty_table = pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_drops_only_expected_documents(spark, corpus_dir):
    benchmark_text = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"][0].as_py()
    short_text = prose(1, 200)
    long_text = prose(2, 30_000)
    footer = prose(3, 60)
    rows = [
        (1, f"{short_text}\n{footer}", "en", "web"),
        (1, f"{short_text}\n{footer}", "en", "web"),
        (2, f"{long_text}\n{footer} too", None, None),
        (None, prose(4), "en", "web"),
        (5, short_text, "en", "web"),
        (6, f"{short_text} {footer}".replace(" the ", "\nthe "), "en", "web"),
        (7, f"{prose(7)} {benchmark_text}", "en", "web"),
        *((10 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = input_df = with_colliding_columns(
        make_documents(spark, rows), "n_words", "removed", "rate", "topic"
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [0, 1, 1, 2, 5, 6, 7],
        [0, 1, 1, 2, 6, 7],
        [0, 1, 2, 7],
        [0, 1, 2],
    ]
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = materialise(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        assert sorted(row.doc_id or 0 for row in docs.collect()) == expected_ids, name
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        long_text,
        len(long_text),
    )

    replicated_df = docs.selectExpr("*", "explode(sequence(1, 20)) AS id").drop(
        "doc_id"
    )
    sampled_rows = mix_stage(
        spark, replicated_df.withColumnRenamed("id", "doc_id"), corpus_dir
    ).collect()
    assert_colliding_columns_preserved(sampled_rows)
    assert (
        sum(row.source == "web" for row in sampled_rows)
        > 40
        > 2 * sum(not row.source for row in sampled_rows)
    )
