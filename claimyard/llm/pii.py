"""Redact personally identifiable information (PII) and the terms that could reveal it.

Masking an address is not enough if a nearby word only ever co-occurs with that address.
Following Sánchez and Batet (2016), the *disclosure* of a protected entity by a term is the fraction
of the entity's information content that the term conveys::

    PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

The score is 1 if the term always co-occurs with the entity, and 0 or less if it gives no evidence
for it. All probabilities are document frequencies divided by the corpus size.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from claimyard.llm.identifiers import IDENTIFIER_KINDS, Mention, find_identifiers
from claimyard.llm.support.batches import annotate, iter_chunks
from claimyard.llm.support.columns import make_unique_column_name, encode_utf8
from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import scan_in_passes, materialise

SPAN_KINDS = (*IDENTIFIER_KINDS, "protected", "term")
REMOVED = "[REMOVED]"

_TERM = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_CONTEXT_WORDS = 5
_STEM_LETTERS = 3
_DISCLOSURE_DIGITS = 9
_COUNTS_PER_FLUSH = 1 << 19
_TERM_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class DisclosurePolicy:
    """Defines the protected entities and how much a term may disclose about them.

    The policy protects all direct identifiers in the corpus plus ``protected_terms``, which are
    single lowercase words such as a diagnosis. A term co-occurs with an entity if both appear in
    the same document. They must co-occur in at least ``min_support`` distinct contexts, so duplicate
    texts add no support. A single context is enough only for a likely name: a term that never
    occurs without the entity and has at least ``rare_bits`` of information content. Distance is
    ignored, so any word unique to a document with an entity is treated as a name.

    A term whose disclosure reaches ``threshold`` is replaced by its generalisation, or removed if
    that also reaches the threshold. Generalisations come from ``taxonomy``, falling back to a
    prefix of the term followed by ``*``.
    """

    threshold: float = 0.95
    min_support: int = 2
    rare_bits: float = 9
    protected_terms: frozenset[str] = frozenset()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def generalisation(self, term: str) -> str:
        """Return the taxonomy's broader term for ``term``, or a wildcard prefix if it has none."""
        return (
            self.taxonomy.get(term) or term[: min(_STEM_LETTERS, len(term) // 2)] + "*"
        )

    def mentions(self, text: str) -> list[Mention]:
        """Find all mentions of protected entities in ``text``."""
        matches = list(find_identifiers(text))
        if self.protected_terms:
            words = (
                Mention("protected", *m.span(), m[0].lower())
                for m in _TERM.finditer(text)
            )
            matches += [word for word in words if word.value in self.protected_terms]
        return matches


def _extract_terms(text: str) -> Iterator[str]:
    return map(str.lower, _TERM.findall(text))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    for batch in batches:
        for (chunk,) in iter_chunks(batch[0]):
            yield [text.decode(errors="replace") for text in chunk]


def _signed_hash(*parts: str) -> int:
    return xxh3_64_intdigest(" ".join(parts).encode()) - 2**63


def _extract_entities_and_terms(text: str, policy: DisclosurePolicy) -> Iterator[tuple]:
    """Yield each entity with the context hash of its first mention, then the text's terms.

    Yields nothing for a text without entities. A term that occurs only within one entity's
    mentions has ``part_of`` set to that entity.
    """
    mentions = policy.mentions(text)
    if not mentions:
        return
    terms = list(_extract_terms(text))
    starts, ends = np.fromiter(
        map(re.Match.span, _TERM.finditer(text)), (np.int32, 2)
    ).T
    contexts, owners = {}, [None] * len(terms)
    for mention in mentions:
        entity = _signed_hash(mention.kind, mention.value)
        start = bisect_right(ends, mention.start)
        stop = bisect_left(starts, mention.end)
        owners[start:stop] = [entity] * (stop - start)
        preceding = terms[max(start - _CONTEXT_WORDS, 0) : start]
        contexts.setdefault(
            entity, _signed_hash(*preceding, *terms[stop : stop + _CONTEXT_WORDS])
        )
    for entity, context_hash in contexts.items():
        yield (entity, context_hash), None

    term_owners, general_owners = {}, {}
    for term, owner in zip(terms, owners):
        term_owners[term] = owner if term_owners.get(term, owner) == owner else None
    for term, owner in term_owners.items():
        general = policy.generalisation(term)
        general_owners[general] = (
            owner if general_owners.get(general, owner) == owner else None
        )
        if term not in policy.protected_terms:
            yield None, (term, False, general, owner)
    for term, owner in general_owners.items():
        yield None, (term, True, term, owner)


def _build_mention_and_term_tables(
    texts: DataFrame, policy: DisclosurePolicy
) -> list[DataFrame]:
    """Build mention and term tables for each ``doc`` with entities. Only entity hashes are stored."""
    mention_type = "struct<entity: bigint, phrasing: bigint>"
    term_type = (
        "struct<term: string, is_general: boolean, general: string, part_of: bigint>"
    )
    ddl = f"contents array<struct<mention: {mention_type}, cue: {term_type}>>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def extract_records(batches):
        for chunk in _decode_batches(batches):
            if records := list(
                filter(
                    None,
                    (list(_extract_entities_and_terms(text, policy)) for text in chunk),
                )
            ):
                yield pa.record_batch({"contents": records}, schema=schema)

    docs = texts.mapInArrow(extract_records, ddl).withColumn(
        "doc", monotonically_increasing_id()
    )
    df = materialise(docs.select("doc", inline("contents")))
    return [
        df.where(isnotnull(name)).select("doc", f"{name}.*")
        for name in ("mention", "cue")
    ]


def _count_document_frequencies(
    texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the documents containing each term and generalisation, pre-aggregating in each task."""

    def flush_counts(counts: Counter, is_general: bool) -> pa.RecordBatch:
        terms = pa.array(counts, pa.string())
        doc_counts = pa.array(counts.values(), pa.int64())
        counts.clear()
        general_flags = pa.repeat(is_general, len(terms))
        return pa.record_batch(
            {"term": terms, "is_general": general_flags, "docs": doc_counts}
        )

    def count_partition(batches):
        term_counts, general_counts = Counter(), Counter()
        for chunk in _decode_batches(batches):
            term_sets = [set(_extract_terms(text)) for text in chunk]
            generalised = {
                term: policy.generalisation(term) for term in set().union(*term_sets)
            }
            for terms in term_sets:
                term_counts.update(terms)
                general_counts.update(set(map(generalised.get, terms)))
            if len(term_counts) > _COUNTS_PER_FLUSH:
                yield from (
                    flush_counts(term_counts, False),
                    flush_counts(general_counts, True),
                )
        yield from (
            flush_counts(term_counts, False),
            flush_counts(general_counts, True),
        )

    partial_df = texts.mapInArrow(
        count_partition, "term string, is_general boolean, docs bigint"
    )
    return partial_df.groupBy("term", "is_general").agg(
        F.sum("docs").alias("term_docs")
    )


def _aggregate_entities(
    mentions: DataFrame, corpus_size: int, policy: DisclosurePolicy
) -> DataFrame:
    """Compute ``entity_docs`` per ``entity``, and whether it ``recurs`` in enough distinct contexts.

    Non-recurring entities with the same document set are revealed by the same terms, so they are
    deduplicated to one representative flagged as ``several``. This avoids joining every address in
    a long list to every word in it.
    """
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("entity_docs"),
        (count_distinct("phrasing") >= policy.min_support).alias("recurs"),
        bit_xor(xxhash64("doc")).alias("doc_set"),
    )
    return (
        entity_stats.where(col("entity_docs") < corpus_size)
        .groupBy("entity_docs", "recurs", expr("if(recurs, entity, doc_set) AS alike"))
        .agg(F.min("entity").alias("entity"), (count("*") > 1).alias("several"))
        .drop("alike")
    )


def _max_document_frequency(corpus_size: int, policy: DisclosurePolicy) -> Column:
    """Return the document frequency above which a term cannot reach the disclosure threshold."""
    exponent = 1 - policy.threshold + 10**-_DISCLOSURE_DIGITS
    return col("entity_docs") * (corpus_size / col("entity_docs")) ** exponent


def find_revealing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return each revealing ``term`` with its maximum ``disclosure`` and its ``replacement``.

    Terms are lowercased runs of letters and digits. Entities present in every document carry no
    information and are skipped. A term within an entity's own mentions counts only if it also
    co-occurs with the entity outside those mentions.
    """
    texts = docs.select(encode_utf8(text_column).alias("text"))
    corpus_size = docs.count()
    mentions, terms = _build_mention_and_term_tables(texts, policy)
    entities = materialise(_aggregate_entities(mentions, corpus_size, policy))
    key_sizes = entities.withColumnRenamed("entity_docs", "count")
    frequencies = materialise(_count_document_frequencies(texts, policy))
    is_rare = log2(corpus_size / col("term_docs")) >= policy.rare_bits
    is_name_candidate = is_rare & (col("term_docs") <= col("entity_docs"))
    cooccurrences = (
        salted_join(terms, frequencies, ["term", "is_general"], spread_by=["doc"])
        .join(
            salted_join(
                mentions, entities, ["entity"], spread_by=["doc"], sizes=key_sizes
            ),
            "doc",
        )
        .where(col("term_docs") <= _max_document_frequency(corpus_size, policy))
        .where(col("recurs") | is_name_candidate)
        .groupBy("entity", "entity_docs", "term", "term_docs", "is_general", "general")
        .agg(
            count("*").alias("docs"),
            count_distinct("phrasing").alias("support"),
            expr("bool_or(several OR part_of IS DISTINCT FROM entity) AS apart"),
        )
    )

    prior = col("entity_docs") / corpus_size
    posterior = col("docs") / col("term_docs")
    revealing_df = materialise(
        cooccurrences.where("apart")
        .where((col("support") >= policy.min_support) | ((posterior == 1) & is_rare))
        .withColumn("disclosure", log(posterior / prior) / -log(prior))
        .where(F.round("disclosure", _DISCLOSURE_DIGITS) >= policy.threshold)
    )
    overrides = revealing_df.where("is_general").select(
        "general", lit(REMOVED).alias("instead")
    )
    return (
        revealing_df.where("NOT is_general")
        .join(overrides.distinct(), "general", "left")
        .groupBy("term", coalesce("instead", "general").alias("replacement"))
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _find_term_spans(text: str, replacements: dict[str, str]) -> list[tuple]:
    if not replacements or replacements.keys().isdisjoint(_extract_terms(text)):
        return []
    matches = (
        (match, replacements.get(match[0].lower())) for match in _TERM.finditer(text)
    )
    return [
        ("term", *match.span(), replacement)
        for match, replacement in matches
        if replacement
    ]


def _mask_spans(
    text: str, mentions: list[Mention], term_spans: list[tuple]
) -> tuple[list, str]:
    """Return the ordered spans and the masked text. Overlapping spans share a single mask."""
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
    ]
    parts, position = [], 0
    for span in sorted([*spans, *term_spans], key=itemgetter(1)):
        kind, start, end, replacement = span
        if start >= position:
            parts += [text[position:start], replacement]
        if kind == "term" and end > position:
            spans.append(span)
        position = max(position, end)
    return spans, "".join([*parts, text[position:]])


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    terms: DataFrame | None = None,
    *,
    text_column: str = "text",
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Mask identifiers and revealing terms throughout each text, and add the masked ``spans``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points of the original text, and
    a ``replacement``. Spans are ordered by ``SPAN_KINDS``, then by start. Revealing terms are
    replaced everywhere, including in documents that do not mention the entity.

    ``terms`` defaults to :func:`find_revealing_terms` on ``docs``. At most ``broadcast_bytes`` are
    broadcast at a time, so a larger table takes multiple passes. Document ids are not used. Null
    text stays null and has no spans, and duplicate rows produce identical output.
    """
    if terms is None:
        terms = find_revealing_terms(docs, policy, text_column=text_column)
    spans_column = make_unique_column_name(docs, "found")
    masked_column = make_unique_column_name(docs, "masked")

    def run_pass(df: DataFrame, chunk: pa.Table, is_last: bool) -> DataFrame:
        replacement_map = dict(
            zip(chunk["term"].to_pylist(), chunk["replacement"].to_pylist())
        )
        replacements = df.sparkSession.sparkContext.broadcast(replacement_map)

        def redact(texts: list[bytes], previous_spans: list[list[dict]]):
            for raw_text, row_spans in zip(texts, previous_spans):
                text = raw_text.decode(errors="replace")
                masked_text = None
                spans = [tuple(span.values()) for span in row_spans]
                spans += _find_term_spans(text, replacements.value)
                if is_last:
                    spans, masked_text = _mask_spans(text, policy.mentions(text), spans)
                yield spans, masked_text if spans else None

        return annotate(
            df,
            redact,
            f"{spans_column} {_SPANS_SCHEMA}, {masked_column} string",
            text_column,
            spans_column,
        )

    initial_df = docs.withColumn(spans_column, array().cast(_SPANS_SCHEMA))
    row_bytes = (
        octet_length("term") + octet_length("replacement") + _TERM_OVERHEAD_BYTES
    )
    terms = terms.select("term", "replacement")
    scanned_df = scan_in_passes(initial_df, terms, row_bytes, broadcast_bytes, run_pass)
    outputs = {
        text_column: coalesce(masked_column, text_column),
        "spans": col(spans_column),
    }
    return scanned_df.withColumns(outputs).drop(spans_column, masked_column)
