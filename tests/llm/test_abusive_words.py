"""Tests for learning abusive word lists. The insults and handwritten texts are synthetic."""

from __future__ import annotations

import pytest

from claimyard.llm import quality
from claimyard.llm.abusive_words import learn_abusive_words, learn_word_lists
from claimyard.llm.recipe import build_quality_options, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_colliding_columns,
)

_CLEAN_DOCS = [(doc_id, prose(doc_id, 30)) for doc_id in range(100)]
_TOXIC_DOCS = [
    (100 + n, f"a{n} Snörk! b{n} c{n} {'(glurp)' * (n < 4)} d{n}") for n in range(5)
]


def _make_labels(spark, toxic: list[tuple], clean: list[tuple], *extra_labels: tuple):
    rows = [
        *((doc_id, 1) for doc_id, _ in toxic),
        *((doc_id, 0) for doc_id, _ in clean),
        *extra_labels,
    ]
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").coalesce(1)


def test_learns_toxic_only_words_despite_edge_case_rows(spark):
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 200))
    unlabelled = [
        (doc_id, f"e{n} blorf") for n, doc_id in enumerate([None, 300, 301] * 3)
    ]
    docs = make_documents(
        spark, [*_CLEAN_DOCS, *_TOXIC_DOCS, *edge_cases, *unlabelled, _CLEAN_DOCS[0]]
    )
    docs = with_colliding_columns(docs, "toxic", "uses", "word")
    labels = _make_labels(
        spark,
        _TOXIC_DOCS,
        _CLEAN_DOCS + edge_cases,
        (100, 0),
        (100, 1),
        (None, 1),
        (300, None),
    )
    assert learn_abusive_words(docs, labels) == {"snörk", "glurp"}
    assert learn_abusive_words(docs, labels, max_words=1) == {"snörk"}
    assert learn_abusive_words(docs, labels, examples_per_class=2, min_ratio=0) == set()


def test_duplicates_of_one_toxic_text_yield_no_words(spark):
    duplicates = [(100 + n, "a harmless teapot") for n in range(20)]
    docs = make_documents(spark, _CLEAN_DOCS + duplicates)
    assert (
        learn_abusive_words(docs, _make_labels(spark, duplicates, _CLEAN_DOCS)) == set()
    )


def test_stem_learned_from_rare_forms_matches_unseen_forms(spark):
    toxic = [
        (100 + n, f"a{n} snörk{suffix} b{n}")
        for n, suffix in enumerate(["el", "ish", "ung"])
    ]
    words = learn_abusive_words(
        make_documents(spark, _CLEAN_DOCS + toxic),
        _make_labels(spark, toxic, _CLEAN_DOCS),
    )
    texts = [f"{prose(1)} Snörky snörkers!", f"{prose(1)} snörkatorium snörkography"]
    filtered_df = quality.filter_documents(
        make_documents(spark, enumerate(texts)), abusive_words=words
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_word_forms_in_near_duplicates_yield_no_stem(spark):
    near_duplicates = [(100 + n, f"a{n} so walks walked walking so") for n in range(5)]
    docs = make_documents(spark, _CLEAN_DOCS + near_duplicates)
    assert (
        learn_abusive_words(docs, _make_labels(spark, near_duplicates, _CLEAN_DOCS))
        == set()
    )


def test_rejects_text_with_three_toxic_only_words_regardless_of_length(spark):
    clean = [*_CLEAN_DOCS, (200, "a harmless glurp")]
    word_lists = learn_word_lists(
        make_documents(spark, clean + _TOXIC_DOCS),
        _make_labels(spark, _TOXIC_DOCS, clean),
    )
    texts = [
        prose(1, 2000) + insults
        for insults in (" snörk" * 3, " snörk" * 2, " glurp" * 3)
    ]
    filtered_df = quality.filter_documents(
        make_documents(spark, enumerate(texts)), **word_lists._asdict()
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2]


def test_rejects_most_toxic_documents_with_few_labels(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    metrics_df = quality.with_quality_metrics(
        docs.join(labels, "doc_id"), **build_quality_options(spark, corpus_dir)
    )
    evaluated_df = quality.apply_policy(
        metrics_df.filter(quality.WELL_FORMED_POLICY.keeps())
    )
    rates_df = (
        evaluated_df.selectExpr("toxic", "int(NOT kept) AS lost")
        .groupBy("toxic")
        .avg("lost")
    )
    rejection_rates = dict(rates_df.collect())
    assert rejection_rates[1] >= 0.9
    assert rejection_rates[0] <= 0.002


@pytest.mark.parametrize(
    ("toxic", "clean"), [([], []), (_TOXIC_DOCS, []), ([], _CLEAN_DOCS)]
)
def test_learns_no_words_without_both_classes(spark, toxic, clean):
    docs = make_documents(spark, _CLEAN_DOCS + _TOXIC_DOCS)
    assert learn_abusive_words(docs, _make_labels(spark, toxic, clean)) == set()


def test_rejects_held_out_toxic_documents_and_keeps_clean_ones(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    words = learn_abusive_words(docs, labels.filter("doc_id % 4 <> 1"))
    held_out_df = docs.join(labels.filter("doc_id % 4 = 1"), "doc_id")
    metrics_df = quality.with_quality_metrics(
        held_out_df, language_column="lang", abusive_words=words
    )
    evaluated_df = quality.apply_policy(
        metrics_df.filter(quality.WELL_FORMED_POLICY.keeps())
    )
    rates_df = (
        evaluated_df.selectExpr("toxic", "int(NOT kept) AS lost")
        .groupBy("toxic")
        .avg("lost")
    )
    rejection_rates = dict(rates_df.collect())
    assert rejection_rates[1] >= 0.95
    assert rejection_rates[0] <= 0.002
