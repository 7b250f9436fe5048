"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimyard.llm.set_join import (
    MATCH_KEY_COLUMNS,
    LINE_KEY_COLUMNS,
    SIGNATURE_SCHEMA,
    find_earlier_matches,
    signatures,
)
from claimyard.llm.support.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    flag_run_starts,
    sum_segments,
)
from claimyard.llm.support.batches import iter_chunks, summarise
from claimyard.llm.support.columns import (
    get_bound_columns,
    evaluate_once,
    make_unique_column_name,
    encode_utf8,
)
from claimyard.llm.support.hashing import mix64
from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import materialise
from claimyard.llm.support.words import WHITESPACE_TRANSLATION, WORD_PATTERN, WordBatch
from claimyard.operators.lookup import Lookup

_NUM_COUNTERS = 1 << 20
_LINES_PER_BATCH = 1 << 16
_ADDED_COLUMNS = ("n_lines", "n_removed", "removed")


def _get_counter_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (_NUM_COUNTERS - 1)


def _estimate_token_frequencies(texts: DataFrame) -> np.ndarray:
    """Estimate log-scaled token frequencies across the corpus using hashed counters.

    Hash collisions inflate the estimates. This weakens prefix filtering but does not affect the
    result, since the join is exact under any token ordering shared by all sets.
    """

    def count_tokens(text_chunks):
        counts = np.zeros(_NUM_COUNTERS, np.int64)
        for chunk in text_chunks:
            np.add.at(
                counts,
                _get_counter_indices(WordBatch(chunk, WHITESPACE_TRANSLATION).hashes()),
                1,
            )
        return counts

    totals = summarise(
        texts, "text", count_tokens, lambda partials: sum(partials, count_tokens([]))
    )
    return (5 * np.log2(1 + totals)).clip(max=255).astype(np.uint8)


def _sort_tokens_by_frequency(
    lines: list[bytes], frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct token hashes, rarest first, and the distinct count per line."""
    words = WordBatch(lines, WHITESPACE_TRANSLATION)
    tokens = words.hashes()
    line_indices = parent_indices(words.counts)
    # Packed sort key: 16 bits of line index, 8 bits of frequency and 40 bits of token hash.
    sort_keys = (line_indices << 8 | frequencies[_get_counter_indices(tokens)]) << 40
    tokens = tokens[np.argsort(sort_keys.view(np.uint64) | tokens >> 24)]
    distinct_mask = flag_run_starts(line_indices, tokens)
    return tokens[distinct_mask], sum_segments(distinct_mask, words.bounds)


def _hash_token_sets(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a 128-bit fingerprint for each non-empty token set."""
    halves = [
        np.add.reduceat(half, lengths_to_offsets(sizes)[:-1])
        for half in (tokens, mix64(tokens))
    ]
    return pack_binary_array(
        np.stack(halves, axis=1).ravel(), 16 * np.arange(len(sizes) + 1)
    )


def _compute_line_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the position, token set hash (``key``) and join signature of each line with tokens."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_token_frequencies(texts)
    )

    def process_chunk(chunk: list[bytes], docs: list[int], variants: list[int]):
        lines = b"\n".join(chunk).split(b"\n")
        line_counts = np.array([text.count(b"\n") + 1 for text in chunk])
        line_keys = {
            "doc": np.repeat(docs, line_counts),
            "line": concat_ranges(0, line_counts).astype(np.int32),
            "variant": np.repeat(variants, line_counts),
        }
        for start in range(0, len(lines), _LINES_PER_BATCH):
            tokens, sizes = _sort_tokens_by_frequency(
                lines[start : start + _LINES_PER_BATCH], frequencies.value
            )
            non_empty = np.flatnonzero(sizes)
            columns = {
                name: values[start + non_empty] for name, values in line_keys.items()
            }
            columns["key"] = _hash_token_sets(tokens, sizes[non_empty])
            yield pa.record_batch(
                columns | signatures(tokens, sizes[non_empty], threshold)
            )

    def process_partition(batches):
        for batch in batches:
            for chunk in iter_chunks(*batch.columns):
                yield from process_chunk(*chunk)

    return texts.select(encode_utf8("text").alias("text"), "doc", "variant").mapInArrow(
        process_partition,
        f"doc bigint, line int, variant bigint, key binary, {SIGNATURE_SCHEMA}",
    )


def _with_line_content(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Join line content onto the line keys in ``places``, exploding only the referenced documents."""
    doc_lookup = Lookup(places.select("doc").distinct(), "doc")
    return (
        doc_lookup.attach(texts, "doc", wanted="true")
        .filter("wanted")
        .select(
            "doc", "variant", posexplode(split("text", "\n")).alias("line", "content")
        )
        .join(places, LINE_KEY_COLUMNS)
        .distinct()
    )


def _tokenise_line(line: bytes) -> set[bytes]:
    return set(line.translate(WHITESPACE_TRANSLATION).split())


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, cell_size: int
) -> DataFrame:
    """Return each duplicate line with the earlier line it matches.

    Only the first occurrence of each token set enters the similarity join.
    """
    lines_df = materialise(_compute_line_signatures(texts, threshold))
    first_line = F.min(struct(*LINE_KEY_COLUMNS, "size", "prefix", "sketch")).alias(
        "first"
    )
    grouped_df = lines_df.groupBy("key").agg(first_line, count("*").alias("count"))
    token_sets_df = materialise(
        grouped_df.select(expr("if(count > 1, key, NULL) AS key"), "count", "first.*")
    )

    duplicate_sets_df = token_sets_df.filter("key IS NOT NULL")
    first_lines_df = duplicate_sets_df.select("key", *LINE_KEY_COLUMNS).toDF(
        "key", *MATCH_KEY_COLUMNS
    )
    exact_matches_df = (
        salted_join(
            lines_df,
            first_lines_df,
            ["key"],
            spread_by=LINE_KEY_COLUMNS,
            sizes=duplicate_sets_df,
            may_broadcast=False,
        )
        .filter("doc <> partner_doc OR line <> partner_line")
        .select(
            *LINE_KEY_COLUMNS,
            "variant",
            *MATCH_KEY_COLUMNS,
            lit(1.0).alias("similarity"),
        )
    )
    fetch_content = partial(_with_line_content, texts)
    return exact_matches_df.unionByName(
        find_earlier_matches(
            token_sets_df, fetch_content, _tokenise_line, threshold, cell_size
        )
    )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_size: int = 2048,
) -> DataFrame:
    """Remove every line whose token set is similar to that of any earlier line.

    Lines are split on ``\\n`` and ordered by integer document id, then line number. A line's tokens
    are its distinct words, split on ASCII whitespace with A-Z lowercased. A line is removed if its
    Jaccard similarity to any earlier line, retained or not, is at least ``threshold``. There are no
    false negatives.

    Returns every input row with the remaining lines as its text, plus ``n_lines`` (the original
    count), ``n_removed`` and ``removed``. Each entry in ``removed`` holds the zero-based ``line``
    number, the matching ``partner_doc`` and ``partner_line``, and their ``similarity``.
    ``cell_size`` limits how many lines are compared at once and does not affect which are removed.

    Lines without tokens are retained. Null text stays null and, like empty text, has no lines. Rows
    with a null id cannot be ordered, so they are left intact and excluded from matching. Lines with
    the same id and line number never match each other, so duplicate rows get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    text = docs[text_column]
    doc_id = docs[id_column].cast("bigint")
    text_hash = xxhash64(text)
    texts = docs.select(
        doc_id.alias("doc"), text_hash.alias("variant"), text.alias("text")
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    duplicates_df = _find_duplicate_lines(
        texts.filter("doc IS NOT NULL"), exact_threshold, cell_size
    )
    entries = sort_array(collect_set(struct("line", *MATCH_KEY_COLUMNS, "similarity")))
    removals_df = materialise(
        duplicates_df.groupBy("doc", "variant").agg(entries.alias("removed"))
    )

    def rebuild_text(lines):
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removals_df["removed.line"]
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    removed = coalesce(removals_df["removed"], array())
    cleaned_column = make_unique_column_name(docs, "cleaned")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return (
        docs.join(
            removals_df,
            (doc_id == removals_df["doc"]) & (text_hash == removals_df["variant"]),
            "left",
        )
        .select(
            *get_bound_columns(docs, without=_ADDED_COLUMNS),
            when(text != "", newline_count + 1).otherwise(0).alias("n_lines"),
            size(removed).alias("n_removed"),
            removed.alias("removed"),
            when(
                removals_df["doc"].isNotNull(),
                evaluate_once(split(text, "\n"), rebuild_text),
            ).alias(cleaned_column),
        )
        .withColumn(text_column, coalesce(cleaned_column, text_column))
        .drop(cleaned_column)
    )


def drop_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply :func:`dedup_lines` without adding columns, dropping rows that lose all their words."""
    packed_df = docs.select(struct("*"), id_column, text_column).toDF(
        "row", "doc_id", "text"
    )
    has_content = (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    cleaned_row = col("row").withField(text_column, col("text")).alias("row")
    return (
        dedup_lines(packed_df, threshold)
        .filter(has_content)
        .select(cleaned_row)
        .select("row.*")
    )
