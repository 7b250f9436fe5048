"""Document quality rules, with failures recorded as a bitmask.

The corpus is read once: :func:`with_quality_metrics` computes text metrics and stores each rule's
result as one bit of ``failed_rules``. A :class:`QualityPolicy` is a mask over those bits, so changing
the policy or running rule ablations only reads the small metrics table, not the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct, when

from claimyard.llm.support.arrays import parent_indices, sum_segments
from claimyard.llm.support.batches import annotate
from claimyard.llm.support.stop_words import LANGUAGES, STOP_WORDS
from claimyard.llm.support.words import WHITE_SPACE, WordBatch

SYMBOLS = b"#*$%&|<>"
# Line prefixes that mark list items, and line suffixes that mark truncated previews.
BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•", "‣", "◦", "▪"))
ELLIPSES = (b"...", "…".encode())
# Common English insults and profanities. The abusive_words module learns more from labelled texts.
ABUSIVE_WORDS = frozenset(
    """asshole bastard bitch clown cretin disgusting dumb dumbass fuck fucking idiot idiots imbecile
    jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless""".split()
)
# A word list entry ending in this wildcard matches the stem plus an optional short suffix.
STEM_WILDCARD = "*"

_LEAST_STEM_LETTERS, _MOST_ENDING_LETTERS = 4, 4
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_PUNCTUATION = f"{punctuation} ".encode()
_NOT_LETTERS = bytes(code for code in range(128) if chr(code) not in ascii_letters)


class Measurements(NamedTuple):
    """Per-document metrics available to quality rules. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters in SYMBOLS
    n_worded_lines: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    dup_line_chars: int  # code points in the words of duplicate lines
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_placeholders: int  # occurrences of "lorem ipsum"
    n_repeat_words: int  # words in trigrams that occur more than once in the text
    n_letterless_words: int
    n_upper_words: int
    n_stop_words: int | None  # null if the language has no stop word list
    n_abusive_words: int
    n_flagrant_words: int  # abusive words with no known benign use


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate over the metrics. A rule's ``bit`` must never change."""

    bit: int
    name: str
    fails_when: str

    @property
    def mask(self) -> int:
        """The bitmask with only this rule's bit set."""
        return 1 << self.bit


# Most thresholds follow Rae et al. (2021), appendix A, and Raffel et al. (2020), section 2.2.
RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(
        2, "word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    QualityRule(3, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(4, "letterless_words", "100 * n_letterless_words > 20 * n_words"),
    QualityRule(5, "few_stop_words", "n_stop_words < 2"),
    QualityRule(6, "repeated_lines", "100 * dup_line_chars > 30 * word_chars"),
    QualityRule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_worded_lines"),
    QualityRule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_worded_lines"),
    QualityRule(9, "placeholder", "n_placeholders > 0"),
    QualityRule(10, "shouting", "100 * n_upper_words > 50 * n_words"),
    QualityRule(
        11,
        "abusive",
        "(n_abusive_words >= 2 AND 100 * n_abusive_words >= n_words) OR n_flagrant_words >= 3",
    ),
    QualityRule(12, "book_length", "n_words > 100000"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules. A document is rejected if it fails any of them."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        """The combined bitmask of the policy's rules."""
        return sum({rule.mask for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate on ``failed_rules`` that is true for rows passing this policy."""
        return col("failed_rules").bitwiseAND(self.mask) == 0

    def extended(self, version: str, *rule_names: str) -> QualityPolicy:
        """Return a new policy version that also enforces the named rules from ``RULES``."""
        rules_by_name = {rule.name: rule for rule in RULES}
        return QualityPolicy(
            version, (*self.rules, *(rules_by_name[name] for name in rule_names))
        )


MINIMAL_POLICY = QualityPolicy("v0", ()).extended("v1", "too_short", "repeated_phrases")
WELL_FORMED_POLICY = MINIMAL_POLICY.extended(
    "v2",
    "word_length",
    "symbols",
    "letterless_words",
    "few_stop_words",
    "repeated_lines",
    "bullet_list",
    "teasers",
    "placeholder",
)
CURRENT_POLICY = WELL_FORMED_POLICY.extended("v3", "shouting", "abusive")
POLICIES = (MINIMAL_POLICY, WELL_FORMED_POLICY, CURRENT_POLICY)


def bare_word(word: bytes) -> bytes:
    """Normalise a word for word list lookup: strip surrounding punctuation and lowercase A-Z."""
    return word.strip(_PUNCTUATION).lower()


def list_entries(bare: bytes) -> list[str]:
    """Return the entries that would match a normalised word: the word and its wildcard stems."""
    word = bare.decode(errors="replace")
    min_length = max(_LEAST_STEM_LETTERS, len(word) - _MOST_ENDING_LETTERS)
    return [
        word,
        *(word[:end] + STEM_WILDCARD for end in range(min_length, len(word) + 1)),
    ]


def _match_word_list(bare: list[bytes], entries: frozenset[str]) -> list[bool]:
    """Flag normalised words that match ``entries``. Stems are generated only on a prefix match."""
    encoded = frozenset(map(str.encode, entries))
    prefixes = {
        entry[:_LEAST_STEM_LETTERS]
        for entry in encoded
        if entry.endswith(STEM_WILDCARD.encode())
    }
    return [
        word in encoded
        or (
            word[:_LEAST_STEM_LETTERS] in prefixes
            and not entries.isdisjoint(list_entries(word))
        )
        for word in bare
    ]


def _flag_repeated_trigrams(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    """Flag each word that belongs to a trigram occurring more than once in its text.

    N-grams are extended one word at a time and pruned once they are unique within their text.
    """
    text_indices = parent_indices(words.counts)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for offset in range(3):
        ngram_keys = pa.array(
            ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        )
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    flags = np.zeros(len(word_ids), bool)
    flags[starts[:, None] + np.arange(3)] = True
    return flags


def _count_word_chars(text: bytes) -> int:
    return len(text.translate(None, WHITE_SPACE).decode(errors="replace"))


def _measure_layout(text: bytes) -> dict[str, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    dup_counts = {
        line: count - 1 for line, count in Counter(lines).items() if count > 1
    }
    return {
        "word_chars": _count_word_chars(text),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_worded_lines": len(lines),
        "n_dup_lines": sum(dup_counts.values()),
        "dup_line_chars": sum(
            _count_word_chars(line) * count for line, count in dup_counts.items()
        ),
        "n_bullet_lines": sum(line.lstrip().startswith(BULLETS) for line in lines),
        "n_ellipsis_lines": sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        "n_placeholders": text.lower().count(b"lorem ipsum"),
    }


def _measure_words(
    texts: list[bytes], word_lists: dict[str, frozenset[str]]
) -> list[dict[str, int]]:
    """Compute word-level metrics for each text, classifying each distinct word only once."""
    words = WordBatch(texts, _WHITESPACE_TO_SPACE)
    word_ids, vocabulary = words.encode()
    normalised = list(map(bare_word, vocabulary))
    vocab_flags = {
        name: _match_word_list(normalised, entries)
        for name, entries in word_lists.items()
    }
    vocab_flags["n_letterless_words"] = [
        not word.strip(_NOT_LETTERS) for word in vocabulary
    ]
    vocab_flags["n_upper_words"] = list(map(bytes.isupper, vocabulary))
    word_flags = {
        name: np.array(flags, bool)[word_ids] for name, flags in vocab_flags.items()
    }
    word_flags["n_repeat_words"] = _flag_repeated_trigrams(words, word_ids)
    counts = {
        name: sum_segments(flags, words.bounds) for name, flags in word_flags.items()
    }
    return pa.table(counts | {"n_words": words.counts}).to_pylist()


def with_failed_rules(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute ``failed_rules`` from the metrics. Can also backfill a new rule on stored metrics.

    A rule whose condition evaluates to null passes.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_exprs = [f"if({rule.fails_when}, {rule.mask}L, 0L)" for rule in rules]
    return metrics_df.withColumn(
        "failed_rules", expr(" | ".join(["0L", *failure_exprs]))
    )


def with_quality_metrics(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text_column: str = "text",
    language_column: str | None = None,
    abusive_words: frozenset[str] = ABUSIVE_WORDS,
    flagrant_words: frozenset[str] = frozenset(),
) -> DataFrame:
    """Add :class:`Measurements` columns for each full text and the ``failed_rules`` bitmask.

    Rows are evaluated independently, so ids are not used and duplicate rows get identical results.
    Null or empty text has all-zero metrics and fails ``too_short``. Stop words are not counted if
    the language in ``language_column`` has no stop word list; a null language uses all lists.

    ``abusive_words`` are thresholded on their share of the text, ``flagrant_words`` on count alone.
    """
    word_lists = {
        "n_stop_words": frozenset(STOP_WORDS),
        "n_abusive_words": frozenset(abusive_words),
        "n_flagrant_words": frozenset(flagrant_words),
    }

    def compute_metrics(texts: list[bytes], languages: list[str | None]):
        for text, language, counts in zip(
            texts, languages, _measure_words(texts, word_lists)
        ):
            if language is not None and language not in LANGUAGES:
                counts["n_stop_words"] = None
            yield Measurements(**counts, **_measure_layout(text))

    language = col(language_column) if language_column else lit(None)
    schema = ", ".join(f"{name} bigint" for name in Measurements._fields)
    metrics_df = annotate(
        docs, compute_metrics, schema, text_column, language.cast("string")
    )
    return with_failed_rules(metrics_df, rules)


def write_quality_metrics(
    docs: DataFrame, path: str, id_column: str = "doc_id", **options
) -> DataFrame:
    """Write ids, metrics and the failure bitmask to a new Parquet table, and return that table.

    ``options`` are passed to :func:`with_quality_metrics`.
    """
    metrics_df = with_quality_metrics(docs, **options).select(
        id_column, *Measurements._fields, "failed_rules"
    )
    metrics_df.write.parquet(path)
    return docs.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept``, the ``policy`` version, and the names of its failed rules as ``reasons``."""
    failures = [
        when(col("failed_rules").bitwiseAND(r.mask) != 0, r.name) for r in policy.rules
    ]
    reasons = concat_ws(",", *failures)
    return metrics_df.withColumns(
        {"kept": policy.keeps(), "policy": lit(policy.version), "reasons": reasons}
    )


def filter_documents(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    *,
    text_column: str = "text",
    language_column: str | None = None,
    abusive_words: frozenset[str] = ABUSIVE_WORDS,
    flagrant_words: frozenset[str] = frozenset(),
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Does not trigger a shuffle."""
    language = col(language_column) if language_column else lit(None)
    packed_df = docs.select(struct("*"), text_column, language).toDF(
        "row", "text", "lang"
    )
    word_lists = {"abusive_words": abusive_words, "flagrant_words": flagrant_words}
    metrics_df = with_quality_metrics(
        packed_df, policy.rules, language_column="lang", **word_lists
    )
    return metrics_df.filter(policy.keeps()).select("row.*")


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy in a single pass over the metrics table.

    For each ``policy`` and ``rule``, counts the documents that fail the rule, those rejected by
    that rule alone, and the documents and words kept with and without it. The metrics are
    pre-aggregated by ``failed_rules``, which has low cardinality.
    """
    bitmask_counts = metrics_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(*map(lit, (policy.version, rule.name, policy.mask, rule.mask)))
        for policy in policies
        for rule in policy.rules
    ]
    exploded_rules = inline(array(*policy_rules)).alias(
        "policy", "rule", "enforced", "bit"
    )
    with_rule = "failed_rules & enforced = 0"
    without_rule = "failed_rules & enforced & ~bit = 0"
    agg_specs = {
        "docs_failing": ("docs", "failed_rules & bit <> 0"),
        "docs_only": ("docs", "failed_rules & enforced = bit"),
        "docs_kept": ("docs", with_rule),
        "docs_kept_without": ("docs", without_rule),
        "words_kept": ("words", with_rule),
        "words_kept_without": ("words", without_rule),
    }
    agg_exprs = [
        expr(f"sum(if({condition}, {column}, 0)) AS {name}")
        for name, (column, condition) in agg_specs.items()
    ]
    return (
        bitmask_counts.select("*", exploded_rules)
        .groupBy("policy", "rule")
        .agg(*agg_exprs)
    )
