"""Tests for PII detection and redaction. All names, addresses, numbers and diagnoses are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from claimyard.llm import queries
from claimyard.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from claimyard.llm.pii import DisclosurePolicy, find_revealing_terms, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    make_numbered_documents,
    prose,
    with_colliding_columns,
)

_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IDENTIFYING_TEXTS = [
    "Write to ann@example.org about the Quenby harpist.",
    "Our harpist in Quenby is ANN@example.org, they say.",
    "The Quenby harpist, ann@example.org, is away.",
    "The harpist is away.",
]
_GENERIC_TEXT = "Write to our harbour about the way in, they say the boat is away."
_BACKGROUND_TEXTS = [f"{_GENERIC_TEXT} {prose(seed, 5)}" for seed in range(96)]


def _is_valid(kind: str, candidate: str) -> bool:
    digits = [int(char) for char in candidate if char.isdigit()]
    luhn_sum = sum(digits[::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in _PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_valid(kind, match[0])
    ]


def test_find_identifiers_matches_regex_reference():
    rng, kinds_seen = random.Random(1), set()
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        "1.",
        "0255.",
        "256",
        "7",
        " ",
        "-",
        "+1",
        "(55)",
        "😀",
        "٣",
    ]
    fragments += ["4111 1111 1111 1111", "555-0100"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        actual = [mention[:3] for mention in find_identifiers(text)]
        assert actual == _reference_pii_spans(text), text
        kinds_seen.update(kind for kind, *_ in actual)
    assert kinds_seen == set(IDENTIFIER_KINDS)


def test_long_digit_sequences_are_scanned_in_linear_time():
    assert not list(find_identifiers("@ " + "7" * 500_000 + " 1.1.1." + "9" * 5000))


def test_disclosure_is_pmi_normalised_by_entity_information_content(spark):
    docs = make_numbered_documents(spark, _IDENTIFYING_TEXTS + _BACKGROUND_TEXTS)
    actual = {
        row[0]: row[1:]
        for row in find_revealing_terms(docs, DisclosurePolicy(0.9)).collect()
    }
    partial_disclosure = math.log((3 / 4) / (3 / 100)) / -math.log(3 / 100)
    assert actual == {
        "quenby": ("[REMOVED]", pytest.approx(1)),
        "harpist": ("har*", partial_disclosure),
    }


@pytest.mark.parametrize("broadcast_bytes", [10**6, 300])
def test_revealing_terms_are_generalised_or_redacted_in_all_documents(
    spark, broadcast_bytes
):
    policy = DisclosurePolicy(0.9, taxonomy={"harpist": "person", "they": "person"})
    docs = make_numbered_documents(spark, _IDENTIFYING_TEXTS + _BACKGROUND_TEXTS)
    rows = (
        sanitise(docs, policy, broadcast_bytes=broadcast_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].text == "Write to [EMAIL] about the [REMOVED] person."
    assert [span[:3] for span in rows[0].spans] == [
        ("email", 9, 24),
        ("term", 35, 41),
        ("term", 42, 49),
    ]
    assert rows[3].text == "The person is away."
    assert [(row.text, row.spans) for row in rows[4:]] == [
        (text, []) for text in _BACKGROUND_TEXTS
    ]


def test_protected_terms_are_entities_and_duplicate_texts_count_once(spark):
    texts = [
        "Zorvex is about Glumpox",
        "glumpox, they say: Zorvex",
        *[_IDENTIFYING_TEXTS[0]] * 3,
    ]
    policy = DisclosurePolicy(protected_terms=frozenset({"glumpox"}))
    rows = (
        sanitise(make_numbered_documents(spark, texts + _BACKGROUND_TEXTS), policy)
        .orderBy("doc_id")
        .take(3)
    )
    assert rows[0].text == "[REMOVED] is about [PROTECTED]"
    assert rows[2].text == "Write to [EMAIL] about the Quenby harpist."


@pytest.mark.parametrize("far_from", [2, 4])
def test_cooccurrence_with_recurring_entity_ignores_distance(spark, far_from):
    gaps = [f"{_GENERIC_TEXT} " * 20 * (i < far_from) for i in range(4)]
    texts = [f"Zorvex {gap}{'say ' * i}ann@example.org" for i, gap in enumerate(gaps)]
    terms = find_revealing_terms(
        make_numbered_documents(spark, texts + _BACKGROUND_TEXTS)
    ).collect()
    assert [tuple(row) for row in terms] == [("zorvex", "[REMOVED]", pytest.approx(1))]


def test_name_inside_email_address_does_not_lower_disclosure(spark):
    texts = ["Zorvex is away: zorvex@example.org", "Write to zorvex@example.org"]
    terms = find_revealing_terms(
        make_numbered_documents(spark, texts + _BACKGROUND_TEXTS)
    ).collect()
    assert [tuple(row) for row in terms] == [("zorvex", "[REMOVED]", pytest.approx(1))]


def test_term_exactly_at_threshold_is_not_pruned(spark):
    texts = [
        "Zorvex is ann@example.org",
        "Zorvex, say ann@example.org",
        *["Zorvex"] * 12,
    ]
    docs = make_numbered_documents(spark, texts + _BACKGROUND_TEXTS[:84])
    terms = find_revealing_terms(docs, DisclosurePolicy(0.5)).collect()
    assert [tuple(row) for row in terms] == [
        ("zorvex", "[REMOVED]", pytest.approx(0.5))
    ]


def test_rare_term_is_redacted_after_single_cooccurrence_at_any_distance(spark):
    text = "Write to Quenby: ann@example.org about the boat in our harbour, Zorvex"
    row = sanitise(
        make_numbered_documents(spark, [text, *_BACKGROUND_TEXTS]),
        DisclosurePolicy(rare_bits=6),
    ).first()
    assert (
        row.text
        == "Write to [REMOVED]: [EMAIL] about the boat in our harbour, [REMOVED]"
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_rare_names_are_redacted_unless_also_seen_without_entity(spark, copies):
    listing = (
        "Zorvex Quenby is away in Orley, write to ann@example.org, bob@example.org"
    )
    texts = [listing] * copies + ["Glurp is away, write to cy@example.org", "Orley"]
    docs = make_numbered_documents(spark, texts + [_GENERIC_TEXT] * 1024)
    assert [row.text for row in sanitise(docs).orderBy("doc_id").take(len(texts))] == [
        *["[REMOVED] [REMOVED] is away in Orley, write to [EMAIL], [EMAIL]"] * copies,
        "[REMOVED] is away, write to [EMAIL]",
        "Orley",
    ]


def test_sanitise_handles_edge_case_rows_and_overlapping_identifiers(spark):
    overlapping_text = "😀 x@10.0.0.1 or +4222222222222."
    texts = [
        *EDGE_CASE_TEXTS,
        overlapping_text,
        overlapping_text,
        "mail a@b.c now " * 3000,
    ]
    docs = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts]), "spans"
    )
    rows = sanitise(docs).collect()
    redacted_texts = ["😀 [EMAIL] or [PHONE]."] * 2 + ["mail [EMAIL] now " * 3000]
    assert [row.text for row in rows] == EDGE_CASE_TEXTS + redacted_texts
    assert [span[:3] for span in rows[-2].spans] == _reference_pii_spans(
        overlapping_text
    )
    assert_colliding_columns_preserved(rows)


def test_report_lists_identifier_spans_first(spark, corpus_dir, corpus_texts):
    rows = queries.personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts)
    for row in rows:
        spans = _reference_pii_spans(corpus_texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
    assert any(row.n_term for row in rows)
    assert sum(row.n_term > 0 and sum(row[1:5]) == 0 for row in rows) <= 0.01 * len(
        rows
    )
