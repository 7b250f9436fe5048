"""Tests for token counts against full-text encoding by the tokenizer libraries."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimyard.llm import queries, recipe
from claimyard.llm.token_counts import (
    Encoder,
    TokenLengthCache,
    count_tokens,
    find_frequent_pre_tokens,
)
from tests.compare import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)


def _tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _reference_token_counts(path: Path, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    tokenizer = Tokenizer.from_file(str(path))
    return list(map(len, tokenizer.encode_batch(texts, add_special_tokens=False)))


def _make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [" ", " ", " ", "\n", "\t", "\r", "\x0b", "\x1c", " ", " ", "▁", "́"]
    fragments += [
        "the",
        "The",
        "a",
        "é",
        "İ",
        "ΟΣ",
        "7",
        "42",
        "²",
        ".",
        ",",
        "!",
        "'",
        "'s",
        "'LL",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "<s>",
        "😀",
        "字",
        "\x00",
        "̸",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(6000)]
    return [*EDGE_CASE_TEXTS[1:], *texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_summed_pre_token_lengths_match_full_text_count(name):
    texts = _make_edge_case_texts()
    encoder = Encoder(name)
    assert len(encoder.split([b"one two three"])[0]) == 3
    cache = TokenLengthCache(encoder, [b" the", b" a", b" 42"], cache_entries=700)
    batches = (
        [text.encode() for text in texts[i : i + 300]]
        for i in range(0, len(texts), 300)
    )
    counts = [count for batch in batches for count in cache.count(batch)]
    assert counts == _reference_token_counts(_tokenizer_path(name), texts)


def test_unrecognised_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(_tokenizer_path(recipe.TOKENIZER).read_bytes())
    path = tmp_path / "joining.json"
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    path.write_text(json.dumps(config))
    cache = TokenLengthCache(Encoder(str(path)), [], 10)
    assert (
        cache.count([b"to get her"])
        == _reference_token_counts(path, ["to get her"])
        == [1]
    )


def test_encodes_only_pre_tokens_missing_from_both_cache_tiers(monkeypatch):
    encoder = Encoder(recipe.TOKENIZER)
    cache_misses = []
    cache = TokenLengthCache(encoder, [b" the"], 100)
    original_lengths = encoder.lengths
    monkeypatch.setattr(
        encoder,
        "lengths",
        lambda pre_tokens: cache_misses.extend(pre_tokens)
        or original_lengths(pre_tokens),
    )
    cache.count([b" the cat the cat"])
    cache.count([b" the cat sat"])
    assert cache_misses == [b" cat", b" sat"]


def test_frequent_pre_tokens_are_merged_across_partitions(spark):
    text_expr = "concat(' a a a b b', if(id < 8, ' c c', ''), ' only', id) AS text"
    docs = spark.range(0, 20, 1, 20).selectExpr(text_expr)
    assert find_frequent_pre_tokens(docs, Encoder(recipe.TOKENIZER), 3) == [
        b" a",
        b" b",
        b" c",
    ]


def test_count_tokens_handles_edge_case_rows_without_shuffle(spark):
    texts = [*EDGE_CASE_TEXTS, "one", " ".join([prose(1, 1000)] * 30)]
    docs = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts_df = count_tokens(docs, Encoder(recipe.TOKENIZER))
    rows = counts_df.collect()
    assert [row.n_tokens for row in rows] == _reference_token_counts(
        _tokenizer_path(recipe.TOKENIZER), texts
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    assert_colliding_columns_preserved(rows)
    assert "Exchange" not in get_query_plan(counts_df)


def test_document_tokens_report_matches_reference(spark, corpus_dir, corpus_texts):
    expected_counts = _reference_token_counts(
        _tokenizer_path(recipe.TOKENIZER), list(corpus_texts.values())
    )
    actual = {
        row[0]: row[2:] for row in queries.document_tokens(spark, corpus_dir).collect()
    }
    assert actual == {
        doc_id: (count, count > 2048)
        for doc_id, count in zip(corpus_texts, expected_counts)
    }
