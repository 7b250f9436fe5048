"""Tests for line deduplication against a brute-force pairwise reference."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from claimyard.llm import line_dedup, set_join
from claimyard.llm.line_dedup import dedup_lines, drop_repeated_lines
from claimyard.llm.support.arrays import pack_binary_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_numbered_documents,
    prose,
    with_colliding_columns,
)


def _token_sets(texts: list[str | None]) -> dict[tuple[int, int], frozenset]:
    return {
        (doc_id, line_no): frozenset(line.lower().split())
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").encode().split(b"\n"))
        if line.split()
    }


def _assert_matches_reference(
    spark, texts: list[str | None], threshold: float = 0.8, **options
) -> int:
    token_sets, (numerator, denominator) = (
        _token_sets(texts),
        Fraction(str(threshold)).as_integer_ratio(),
    )

    def is_similar(left: tuple, right: tuple) -> bool:
        overlap = len(token_sets[left] & token_sets[right])
        return (
            overlap * denominator
            >= (len(token_sets[left]) + len(token_sets[right]) - overlap) * numerator
        )

    line_keys = list(token_sets)
    expected = {
        key
        for i, key in enumerate(line_keys)
        if any(is_similar(key, prev) for prev in line_keys[:i])
    }
    rows = dedup_lines(
        make_numbered_documents(spark, texts), threshold, **options
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert sorted(
        (row.doc_id, removal.line) for row in rows for removal in row.removed
    ) == sorted(expected)
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        retained_lines = [
            line for i, line in enumerate(lines) if (row.doc_id, i) not in expected
        ]
        assert row.text == (texts[row.doc_id] and "\n".join(retained_lines))
        assert row.n_removed == len(lines) - len(retained_lines)
        for line_no, *match_key, similarity in row.removed:
            tokens = token_sets[row.doc_id, line_no]
            match_tokens = token_sets[tuple(match_key)]
            assert tuple(match_key) < (row.doc_id, line_no)
            assert (
                similarity
                == len(tokens & match_tokens) / len(tokens | match_tokens)
                >= threshold
            )
    return len(expected)


def _make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate documents with lines of about 1 to 300 words, above and below the similarity threshold."""
    rng, lines = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(900)]
    for size in [*range(1, 13), 20, 40, 60, 64, 70, 125, 135, 250, 300]:
        base_words = rng.sample(vocabulary[: 3 * size + 5], size)
        for _ in range(25):
            words = rng.sample(base_words, size - rng.randint(0, size // 5))
            words += rng.sample(vocabulary, rng.randint(0, 1 + size // 12))
            lines.append(
                " ".join(w.upper() if rng.random() < 0.1 else w for w in words)
            )
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


@pytest.mark.parametrize(
    ("threshold", "cell_size"), [(0.8, 2048), (0.8, 3), (0.45, 2048)]
)
def test_dedup_lines_matches_brute_force_reference(
    spark, configure, threshold, cell_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    long_line = " ".join(f"word{i}" for i in range(20_000))
    texts = [
        *_make_near_duplicate_texts(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_line,
        f"{long_line} more",
    ]
    assert _assert_matches_reference(spark, texts, threshold, cell_size=cell_size) > 200


def test_later_passes_find_match_after_many_false_positives(spark, monkeypatch):
    def signatures_with_zero_sketches(tokens, sizes, threshold):
        zero_sketches = pack_binary_array(
            np.zeros(len(sizes), np.int64), 8 * np.arange(len(sizes) + 1)
        )
        return original_signatures(tokens, sizes, threshold) | {"sketch": zero_sketches}

    original_signatures = set_join.signatures
    monkeypatch.setattr(line_dedup, "signatures", signatures_with_zero_sketches)
    rng = random.Random(2)
    common_words = [f"c{i}" for i in range(30)]
    candidate_lines = [
        " ".join(["rare", *rng.sample(common_words, 9)]) for _ in range(100)
    ]
    texts = [
        " ".join(common_words * 200),
        *candidate_lines,
        candidate_lines[-1] + " c0 c1",
    ]
    assert _assert_matches_reference(spark, texts) == 1


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = set_join._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    docs = make_numbered_documents(
        spark, [f"{prose(3, 40)} variant{i}" for i in range(3000)]
    )
    assert dedup_lines(docs, cell_size=200).filter("n_removed = 0").count() == 1
    assert sum(candidate_counts) < 3 * 3000


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    line, other_line = prose(4, 30), prose(5, 30)
    rows = [
        (1, line),
        (1, line),
        (1, other_line),
        (None, line),
        (2, f"{line} x\n\nnew"),
        (2, other_line),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "n_removed", "removed")
    result = dedup_lines(docs).collect()
    assert_colliding_columns_preserved(result)
    assert sorted(
        ((r.doc_id, r.text, r.n_lines, r.n_removed) for r in result), key=repr
    ) == sorted(
        [(*row, 1, 0) for row in rows[:4]] + [(2, "\nnew", 3, 1), (2, "", 1, 1)],
        key=repr,
    )


def test_filter_drops_only_documents_emptied_by_dedup(spark):
    docs = make_numbered_documents(spark, ["a b", "A  b\n ", "b a\nc", None, ""])
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "a b",
        2: "c",
        3: None,
        4: "",
    }
