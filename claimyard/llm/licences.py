"""Detect licences by sentence matching (based on German, Manabe and Inoue, 2010).

Licence-related sentences are normalised and mapped to known sentence ids. The resulting sequence
is then matched against an ordered list of rules. Only row-level, built-in Spark expressions are
used, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimyard.functions.sql import case_when, literal, apply_replacements
from claimyard.llm.licence_rules import (
    CATEGORIES,
    FALLBACK_RULES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_WORDS,
    SENTENCES,
    UNKNOWN,
    LicenceRule,
    SentencePattern,
)
from claimyard.llm.support.columns import with_struct_fields

UNRECOGNISED = "Unrecognised"

# Notices are line-wrapped, so a single newline ends a sentence only before a common opening phrase.
_COMMENT_PREFIX = r"[ \t\r#*/;!%-]*+"
_SENTENCE_STARTS = "Copyright|©|SPDX|All [Rr]ights|Licen[sc]e[d:]|Released|This|Permission|Redistribution"
_SENTENCE_END = "|".join(
    [
        r"[.!?](?<!\b[vV]\.)[\"')]?\s",
        r":(?<=met:|conditions:)\s",
        r"\n(?<=License-Identifier:[^\n]{1,80}\n)",
        rf"\n{_COMMENT_PREFIX}(?:\n|(?={_SENTENCE_STARTS}))",
    ]
)
_NORMALISATION = (
    ("©", " copyright "),
    (r"(?<=[0-9])\+", " or later"),
    ("licenc", "licens"),
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^\p{L}0-9.]+", " "),
)


def _has_stem(text_sql: str, stems: Mapping[str, str | None]) -> str:
    """Build a SQL predicate matching any of ``stems``. Substring checks avoid most regex calls."""
    conditions = (
        f"contains(t, {literal(stem)})"
        + (f" AND t RLIKE {literal(pattern)}" if pattern else "")
        for stem, pattern in stems.items()
    )
    return f"exists(array(lower({text_sql})), t -> {' OR '.join(conditions)})"


def _sentence_ids_sql(
    text_sql: str,
    sentences: Sequence[SentencePattern],
    stems: Mapping[str, str | None],
    keywords: Sequence[str],
) -> str:
    """Build SQL for the ids of a text's known and unrecognised licence sentences, in order."""
    filter_stems = {**stems, **dict.fromkeys(keywords)}
    split_sql = f"split(if({_has_stem(text_sql, filter_stems)}, {text_sql}, ''), {literal(_SENTENCE_END)})"
    candidates_sql = f"filter({split_sql}, s -> {_has_stem('s', filter_stems)})"
    normalised_sql = f"trim({apply_replacements('lower(written)', *_NORMALISATION)})"
    conditions = {name: f"s RLIKE {literal(pattern)}" for name, pattern in sentences}
    label_sql = case_when(conditions | {UNRECOGNISED: _has_stem("written", stems)})
    id_sql = f"transform(array({normalised_sql}), s -> {label_sql})[0]"
    return f"array_compact(transform({candidates_sql}, written -> {id_sql}))"


def _matched_rules_sql(rules: Sequence[LicenceRule]) -> str:
    """Build SQL for the rules matching ``sentence_ids``. Each rule consumes the ids it matches."""

    def sequence_to_regex(sequence: str) -> str:
        steps = (step.partition("?") for step in sequence.split())
        return "".join(
            f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in steps
        )

    rule_structs = ", ".join(
        f"struct({literal(licence)}, {literal(category)}, {literal(sequence_to_regex(sequence))})"
        for licence, category, sequence in rules
    )
    rules_schema = "array<struct<licence: string, category: string, pattern: string>>"
    return f"""aggregate(
        cast(array({rule_structs}) AS {rules_schema}),
        named_struct(
            'rest', '<' || array_join(sentence_ids, '><') || '>',
            'found', cast(array() AS {rules_schema})),
        (state, rule) -> if(
            state.rest RLIKE rule.pattern,
            named_struct(
                'rest', regexp_replace(state.rest, rule.pattern, '<>'),
                'found', array_append(state.found, rule)),
            state),
        state -> state.found)"""


def scan_licences(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sentences: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenceRule] = RULES,
    fallback_rules: Sequence[LicenceRule] = FALLBACK_RULES,
    legal_stems: Mapping[str, str | None] = LEGAL_STEMS,
    sentence_words: Sequence[str] = SENTENCE_WORDS,
) -> DataFrame:
    """Scan each document's full text and add ``sentence_ids``, ``licences`` and ``category``.

    Licences are deduplicated and listed in rule order, and the category is the most restrictive
    among them. It is ``unknown`` if there are licence-related sentences but no rule matches, and
    ``none`` if there are no such sentences, as with null or empty text. Rows are processed
    independently, so document ids are ignored and duplicates get the same result.

    Sentences are prefiltered by ``legal_stems`` and ``sentence_words``, which together must cover
    every pattern in ``sentences``. An empty string as a keyword disables the prefilter.
    """
    ids_sql = _sentence_ids_sql(
        f"`{text_column}`", sentences, legal_stems, sentence_words
    )
    tagged_df = with_struct_fields(
        docs, expr(f"named_struct('sentence_ids', {ids_sql})")
    )
    matches_sql = f"""if(size(sentence_ids) = 0, array(),
        coalesce(nullif({_matched_rules_sql(rules)}, array()), {_matched_rules_sql(fallback_rules)}))"""
    conditions = {
        name: f"array_contains(found.category, '{name}')" for name in CATEGORIES
    }
    category_sql = case_when(conditions | {UNKNOWN: "size(sentence_ids) > 0"}, "none")
    result_sql = f"named_struct('licences', array_distinct(found.licence), 'category', {category_sql})"
    return with_struct_fields(
        tagged_df, expr(f"transform(array({matches_sql}), found -> {result_sql})[0]")
    )
