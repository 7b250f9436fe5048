"""Tests for quality metrics and filtering. All low-quality and abusive texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimyard.llm import quality, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_numbered_documents,
    prose,
    with_colliding_columns,
)

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_TEXT_BY_FAILED_RULE = {
    "": prose(0, 50),
    "too_short": prose(0, 49),
    "repeated_phrases": f"{prose(1, 40)} {prose(1, 40)}",
    "word_length": "the of " + " ".join(f"incomprehensible{n}" for n in range(60)),
    "symbols": prose(2).replace(" ", "# ", 9),
    "letterless_words": f"{prose(3)} " + " ".join(map(str, range(1000, 1030))),
    "few_stop_words": " ".join(f"word{n}" for n in range(60)),
    "repeated_lines": "\n".join(f"{'x' * 20}\n{prose(n, 5)}" for n in range(12)),
    "bullet_list": "\n".join(f"• {prose(n, 12)}" for n in range(6)),
    "teasers": "\n".join(f"{prose(n, 12)}..." for n in range(6)),
    "placeholder": f"{prose(4)} Lorem Ipsum",
    "shouting": prose(5).upper(),
    "abusive": f"{prose(6)} Stupid, pathetic idiot!",
}


def _reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "A ",
        "é ",
        "b\n",
        "\n",
        " ",
        "#",
        "<\r\n",
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join([prose(1, 1000)] * 250)]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 50))) for _ in range(500)]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = (
        quality.with_quality_metrics(make_numbered_documents(spark, texts))
        .select("doc_id", *columns)
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == dict(
        enumerate(map(_reference_quality_metrics, texts))
    )


def test_policies_and_ablations_require_only_stored_metrics(spark, tmp_path):
    texts = [*_TEXT_BY_FAILED_RULE.values(), prose(7, 30).upper()]
    metrics_df = quality.write_quality_metrics(
        make_numbered_documents(spark, texts), str(tmp_path / "ledger")
    )
    verdicts = quality.apply_policy(metrics_df).orderBy("doc_id").collect()
    assert [row.reasons for row in verdicts] == [
        *_TEXT_BY_FAILED_RULE,
        "too_short,shouting",
    ]
    assert [row.doc_id for row in verdicts if row.kept] == [0]

    ablations = {
        row[:2]: row[2:] for row in quality.compute_ablations(metrics_df).collect()
    }
    assert ablations["v3", "shouting"] == (2, 1, 1, 2, 50, 130)
    assert ablations["v2", "too_short"][:4] == (2, 2, 3, 5)
    assert ablations["v1", "repeated_phrases"][:4] == (1, 1, 11, 12)

    rule = quality.QualityRule(40, "wordy", "n_words > 100")
    reevaluated_df = quality.with_failed_rules(metrics_df, [rule])
    assert (
        reevaluated_df.filter(~quality.QualityPolicy("trial", (rule,)).keeps()).count()
        == 1
    )
    with pytest.raises(ValueError, match="bit of its own"):
        quality.with_failed_rules(metrics_df, [rule, rule])


def test_filter_returns_valid_rows_unchanged(spark):
    russian_text = " ".join(f"слово{n}" for n in range(60))
    valid_rows = [
        (1, prose(1), "en"),
        (1, prose(1), "en"),
        (None, prose(2), None),
        (3, russian_text, "ru"),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [*valid_rows, (4, russian_text, "en"), (5, None)]),
        "failed_rules",
    )
    filtered_df = quality.filter_documents(docs, language_column="lang")
    assert filtered_df.dtypes == docs.dtypes
    assert [row[:3] for row in filtered_df.collect()] == valid_rows
    assert_colliding_columns_preserved(filtered_df.collect())


def test_verdicts_match_ground_truth_labels(spark, corpus_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    labels = [label for label in labels if not verdicts[label["doc_id"]].base_failed]
    clean_verdicts = [
        verdicts[x["doc_id"]].kept for x in labels if x["quality"] and not x["toxic"]
    ]
    low_quality_verdicts = [
        verdicts[x["doc_id"]].kept for x in labels if not x["quality"]
    ]
    assert sum(clean_verdicts) >= 0.99 * len(clean_verdicts)
    assert sum(low_quality_verdicts) <= 0.05 * len(low_quality_verdicts)
