"""Tests for SimHash fingerprints, Hamming pairs and connected components against Python references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimyard.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_numbered_documents,
    prose,
    with_colliding_columns,
)

_ALL_BITS = 2**64 - 1


def _reference_simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    digests = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in shingle_starts],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (digests >> bit & 1).sum() > len(digests)
    )


def _reference_component_labels(fingerprints: dict[int, int]) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1), " ".join([prose(2, 1000)] * 270)]
    fingerprints_df = simhash.with_fingerprint(
        make_numbered_documents(spark, texts), width
    ).select("doc_id", "fingerprint")
    actual = {
        doc_id: fingerprint & _ALL_BITS
        for doc_id, fingerprint in fingerprints_df.collect()
    }
    assert actual == {
        doc_id: _reference_simhash(text, width) for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 256), (2, 2), (3, 16), (5, 30), (0, 9)]
)
def test_finds_all_hamming_pairs_regardless_of_bucket_size(
    spark, distance, bucket_size
):
    rng, fingerprints = random.Random(distance), set()
    for variable_bits in (
        range(64),
        range(8),
        range(28, 36),
        [0, 1, 15, 16, 31, 32, 47, 48, 62, 63],
    ):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(120):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 4))
            fingerprints.add(
                (base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    all_pairs = combinations(sorted(fingerprints), 2)
    expected = [
        (a, b) for a, b in all_pairs if ((a ^ b) & _ALL_BITS).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        np.array(list(fingerprints)), ["fingerprint"]
    )
    pairs_df = simhash.find_hamming_pairs(fingerprints_df, distance, bucket_size)
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_near_duplicates_report_matches_reference(spark, corpus_dir, corpus_texts):
    fingerprints = {
        doc_id: _reference_simhash(text) for doc_id, text in corpus_texts.items()
    }
    component_ids = _reference_component_labels(fingerprints)
    actual = sorted(map(tuple, queries.near_duplicates(spark, corpus_dir).collect()))
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(component_ids)
    ]


def test_near_duplicates_are_grouped_transitively(spark):
    words = prose(5, 1200).split()
    texts = [" ".join(words[start : start + 1000]) for start in range(150)]
    fingerprints = dict(enumerate(map(_reference_simhash, texts)))
    component_ids = _reference_component_labels(fingerprints)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a, b in component_ids.items()
    )
    groups_df = simhash.find_near_duplicate_groups(
        make_numbered_documents(spark, texts)
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == component_ids


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = map(prose, range(4))
    rows = [(5, a, "fr"), (5, a, "de"), (5, a, "de"), (7, a.upper()), (None, a), (5, b)]
    rows += [(None, c), (None, c), (-3, d), (9, None), (8, " ")]
    docs = with_colliding_columns(
        make_documents(spark, rows), "fingerprint", "component_id"
    )

    groups = (
        simhash.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    expected = (
        [(5, 5)] * 4
        + [(7, 5), (None, 5), (-3, -3), (9, 8), (8, 8)]
        + [(None, None)] * 2
    )
    assert sorted(map(tuple, groups), key=repr) == sorted(expected, key=repr)

    deduped_rows = simhash.drop_near_duplicates(docs).collect()
    assert_colliding_columns_preserved(deduped_rows)
    expected = [
        (5, a, "de"),
        (5, b, None),
        (None, c, None),
        (-3, d, None),
        (8, " ", None),
    ]
    assert sorted((row[:3] for row in deduped_rows), key=repr) == sorted(
        expected, key=repr
    )
