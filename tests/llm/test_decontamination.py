"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from claimyard.llm import decontamination
from claimyard.llm.decontamination import Decontaminator
from tests.compare import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_numbered_documents,
    with_colliding_columns,
)


def _make_benchmark(spark, items: list[tuple]):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _reference_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = _tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = _tokenize(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[k : k + size]
            for k in range(len(item_words) - size + 1)
            if item_words
        ]
        for start in (k for k in range(len(words)) if words[k : k + size] in ngrams):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("case", ["one pass", "several passes", "colliding hashes"])
def test_hits_match_brute_force_search(spark, monkeypatch, case):
    rng = random.Random(1)

    def generate_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "7", "c_d"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "-"]) for word in words)

    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(14)]
    items += [
        items[0],
        (0, generate_text(5)),
        (None, "one"),
        (20, None),
        (21, "..."),
        (22, "two words"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two",
        "words",
        *(generate_text(rng.randint(1, 60)) for _ in range(200)),
    ]
    if case == "colliding hashes":
        monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    max_bytes = 600 if case == "several passes" else 10**6
    decontaminator = Decontaminator(
        _make_benchmark(spark, items), 5, benchmark_bytes=max_bytes
    )

    marked_rows = decontaminator.mark(make_numbered_documents(spark, texts)).collect()
    actual = {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in marked_rows}
    assert actual == {
        doc_id: _reference_overlap(text, items, 5) for doc_id, text in enumerate(texts)
    }
    assert 30 < sum(row.n_hit > 0 for row in marked_rows) < 180


def test_spans_and_documents_are_removed_without_a_shuffle(spark):
    decontaminator = Decontaminator(
        _make_benchmark(spark, [(1, "Was ist größer, 😀 oder 2?")])
    )
    contaminated_text = (
        "é😀 was IST größer 😀 oder 2! Middle. Was ist größer: 😀 oder 2"
    )
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (None, "was ist größer"),
        (3, None),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "n_hit", "spans")

    cleaned_df = decontaminator.cut_spans(docs)
    filtered_df = decontaminator.drop_documents(docs)
    assert [row.text for row in cleaned_df.collect()] == ["é😀 ! Middle. "] * 2 + [
        "was ist größer",
        None,
    ]
    assert [row.doc_id for row in filtered_df.collect()] == [None, 3]
    assert [row.n_hit for row in decontaminator.mark(docs).collect()] == [12, 12, 0, 0]
    for result_df in (cleaned_df, filtered_df):
        assert result_df.dtypes == docs.dtypes
        assert_colliding_columns_preserved(result_df.collect())
        assert "Exchange" not in get_query_plan(result_df)
        assert get_query_plan(result_df, "simple").count("ArrowEvalPython") == 1


def test_empty_benchmark_produces_no_hits(spark):
    assert (
        Decontaminator(_make_benchmark(spark, []))
        .mark(make_numbered_documents(spark, ["a b"]))
        .first()
        .n_hit
        == 0
    )
