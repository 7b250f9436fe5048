"""Tests for raking against a NumPy reference, and for sampling invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimyard.llm.mixing import (
    TemperatureTarget,
    assign_keyword_topic,
    sample_mix,
    with_sampling_rates,
    word_count,
)
from tests.compare import get_query_plan, collect_sorted_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_numbered_documents,
    with_colliding_columns,
)

_TARGET_MARGINALS = {
    "source": TemperatureTarget(0.5),
    "lang": {"en": 5, "fr": 3, None: 2},
    "topic": TemperatureTarget(0),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus skewed towards one source, with language and topic correlated with source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "concat('s', if(id % 2 = 0, 0, id % 5)) AS source",
        "elt(pmod(hash(id), if(id % 2 = 0, 4, 6)) + 1, 'en', 'en', 'fr', NULL, 'fr', 'xx') AS lang",
        "pmod(hash(id, 1), 4 + id % 2) % 3 AS topic",
        "pmod(hash(id, 2), 200) AS n_tokens",
    )


def test_rates_match_reference_and_sample_meets_target_marginals(skewed):
    rates_df = with_sampling_rates(skewed, _TARGET_MARGINALS, budget=0.8)
    assert "Python" not in get_query_plan(rates_df)
    pdf = rates_df.toPandas().fillna({"lang": "none"})
    source_weights = pdf.groupby("source").n_tokens.sum() ** 0.5
    targets = {
        "source": (source_weights / source_weights.sum()).to_dict(),
        "lang": {"en": 0.5, "fr": 0.3, "none": 0.2, "xx": 0},
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    token_budget = 0.8 * pdf.n_tokens.sum()
    expected_rates = np.ones(len(pdf))
    for column, target_shares in list(targets.items()) * 30:
        marginal_tokens = (
            (pdf.n_tokens * expected_rates).groupby(pdf[column]).transform("sum")
        )
        expected_rates *= (
            token_budget * pdf[column].map(target_shares) / marginal_tokens
        ).fillna(0)
    assert np.allclose(pdf.rate, expected_rates, rtol=1e-4)
    assert (abs(pdf.n_copies - pdf.rate) < 1).all()
    for column, target_shares in targets.items():
        sampled_shares = (pdf.n_tokens * pdf.n_copies).groupby(
            pdf[column]
        ).sum() / token_budget
        assert sampled_shares.to_dict() == pytest.approx(target_shares, abs=0.01)


def test_sampling_is_deterministic_across_local_and_distributed_fits(skewed):
    marginals = {"source": TemperatureTarget(0.5), "topic": TemperatureTarget(0)}
    local_df = with_sampling_rates(skewed, marginals)
    distributed_df = with_sampling_rates(skewed.repartition(5), marginals, few_cells=0)
    assert collect_sorted_rows(
        local_df.select("doc_id", "n_copies")
    ) == collect_sorted_rows(distributed_df.select("doc_id", "n_copies"))
    assert local_df.agg(F.max("rate"), F.max("n_copies")).first() == (1, 1)


def test_sample_mix_handles_edge_case_rows_and_upsampling(spark):
    docs = spark.sql(
        """SELECT * FROM VALUES (1, 'a', 10), (1, 'a', 10), (NULL, NULL, 10), (4, 'b', NULL),
        (5, 'b', -3), (6, 'c', 30) AS docs(doc_id, source, n_tokens)"""
    )
    weights = {"source": {"a": 1, None: 2, "b": 5, "absent": 9}}
    rows = sample_mix(
        with_colliding_columns(docs, "rate", "copy"), weights, budget=1
    ).collect()
    actual = sorted((row.doc_id or 0, row.rate, row["copy"]) for row in rows)
    assert actual == [(0, 4, 0), (0, 4, 1), (0, 4, 2), (0, 4, 3), (1, 1, 0), (1, 1, 0)]
    assert_colliding_columns_preserved(rows)


def test_conflicting_targets_satisfy_last_marginal_and_log_warning(spark, caplog):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "id AS a", "id AS b", "10 AS n_tokens"
    )
    rates_df = with_sampling_rates(
        docs, {"a": {0: 1, 1: 1}, "b": {0: 1, 1: 4}}, max_sweeps=5
    )
    assert collect_sorted_rows(rates_df.select("doc_id", "rate")) == [(0, 0.25), (1, 1)]
    assert "cannot all be met" in caplog.text


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "Volcanoes and volcanoes, or glaciers",
        "volcanoes",
        "glaciers",
        "a b",
        "",
        None,
    ]
    result_df = make_numbered_documents(spark, texts).select(
        assign_keyword_topic("text", 1000), word_count("text")
    )
    topics, word_counts = zip(*result_df.collect())
    assert topics[0] == topics[1] != topics[2]
    assert topics[3:] == (None, None, None)
    assert word_counts == (5, 1, 1, 2, 0, 0)
