"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each document's windows are looked
up within its partition, and every hash match is verified word by word. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from claimyard.llm.support.arrays import (
    parent_indices,
    slice_by_weight,
    concat_ranges,
    flag_run_starts,
)
from claimyard.llm.support.batches import annotate, broadcast_object
from claimyard.llm.support.columns import (
    make_unique_column_name,
    encode_utf8,
    with_struct_fields,
)
from claimyard.llm.support.storage import scan_in_passes
from claimyard.llm.support.words import ALPHANUMERIC_TRANSLATION, WordBatch

DEFAULT_BENCHMARK_BYTES = 16 << 20

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
_MATCHES_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
# An odd multiplier for the rolling hash: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_HITS_PER_BATCH = 1 << 17
_ITEM_OVERHEAD_BYTES = 32


def _hash_windows(
    codes: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length in ``lengths`` with the rolling hash at every start position."""
    target_lengths = set(lengths)
    codes = codes.astype(np.uint64)
    hashes = np.zeros(len(codes) + 1, np.uint64)
    for length in range(1, max(target_lengths, default=0) + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * _MULTIPLIER
        if length in target_lengths:
            yield length, hashes


class WindowIndex:
    """Hash index of benchmark item windows, with the encoded words needed to verify matches."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_size: int
    ) -> None:
        words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
        word_ids, vocabulary = words.encode()
        # Code 0 is reserved for out-of-vocabulary words.
        self._code_of = {word: code for code, word in enumerate(vocabulary, 1)}
        self._codes = word_ids + 1
        self.item_ids = item_ids

        window_lengths = np.minimum(words.counts, window_size)
        self._tables = {}
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        for length, hashes in _hash_windows(
            self._codes, window_lengths[window_lengths > 0].tolist()
        ):
            window_counts = np.where(
                window_lengths == length, words.counts - length + 1, 0
            )
            starts = concat_ranges(words.bounds[:-1], window_counts)
            order = np.argsort(hashes[starts])
            starts = starts[order].astype(np.int32)
            item_indices = parent_indices(window_counts)[order].astype(np.int32)
            bucket_starts = np.flatnonzero(flag_run_starts(hashes[starts]))
            keys = hashes[starts[bucket_starts]]
            self._tables[length] = (
                pd.Index(keys),
                np.append(bucket_starts, len(starts)),
                starts,
                item_indices,
            )
            self._filter[keys >> (64 - _FILTER_BITS)] = True

    def occurrences(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield verified matches in ``words`` as (start positions, window length, item indices)."""
        word_ids, vocabulary = words.encode()
        codes = np.fromiter(map(self._code_of.get, vocabulary, repeat(0)), np.int32)[
            word_ids
        ]
        for length, hashes in _hash_windows(codes, self._tables):
            keys, bucket_bounds, starts, item_indices = self._tables[length]
            positions = np.flatnonzero(self._filter[hashes >> (64 - _FILTER_BITS)])
            text_ends = words.bounds[np.searchsorted(words.bounds, positions, "right")]
            buckets = keys.get_indexer(hashes[positions])
            is_candidate = (buckets >= 0) & (positions + length <= text_ends)
            positions = positions[is_candidate]
            buckets = buckets[is_candidate]
            bucket_sizes = bucket_bounds[buckets + 1] - bucket_bounds[buckets]
            offsets = np.arange(length)
            for batch in slice_by_weight(bucket_sizes, _HITS_PER_BATCH):
                candidate_starts = positions[batch].repeat(bucket_sizes[batch])
                window_indices = concat_ranges(
                    bucket_bounds[buckets[batch]], bucket_sizes[batch]
                )
                is_equal = (
                    codes[candidate_starts[:, None] + offsets]
                    == self._codes[starts[window_indices, None] + offsets]
                )
                is_match = is_equal.all(axis=1)
                yield candidate_starts[is_match], length, item_indices[
                    window_indices[is_match]
                ]


def _spans(
    text: bytes, text_idx: int, words: WordBatch, hit_mask: np.ndarray
) -> Iterator[tuple]:
    """Yield each span of consecutive matched words in text ``text_idx``, with code point offsets."""
    word_offset = int(words.bounds[text_idx])
    span_bounds = np.flatnonzero(
        np.diff(hit_mask, prepend=False, append=False)
    ).tolist()
    byte_position = char_position = 0
    for start_word, end_word in zip(span_bounds[::2], span_bounds[1::2]):
        start_byte, end_byte = words.byte_range(
            text_idx, word_offset + start_word, word_offset + end_word - 1
        )
        start_char = char_position + len(
            text[byte_position:start_byte].decode(errors="replace")
        )
        char_position = start_char + len(
            text[start_byte:end_byte].decode(errors="replace")
        )
        byte_position = end_byte
        yield start_char, char_position, start_word, end_word - start_word


def _find_matches(
    index: WindowIndex, texts: list[bytes], previous_matches: list
) -> Iterator[tuple]:
    """Match each text against ``index`` and merge in ``previous_matches`` from earlier passes."""
    words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
    hit_mask = np.zeros(words.bounds[-1], bool)
    item_ids_by_text = {}
    for starts, length, item_indices in index.occurrences(words):
        hit_mask[starts[:, None] + np.arange(length)] = True
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_idx, item_idx in set(
            zip(text_indices.tolist(), item_indices.tolist())
        ):
            item_ids_by_text.setdefault(text_idx, set()).add(index.item_ids[item_idx])

    for text_idx, (text, previous) in enumerate(zip(texts, previous_matches)):
        text_mask = hit_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        if previous and previous["spans"]:
            item_ids_by_text.setdefault(text_idx, set()).update(previous["item_ids"])
            for span in previous["spans"]:
                text_mask[span["first_word"] :][: span["n_words"]] = True
        if text_idx in item_ids_by_text:
            spans = list(_spans(text, text_idx, words, text_mask))
            yield len(text_mask), int(text_mask.sum()), sorted(
                item_ids_by_text[text_idx] - {None}
            ), spans
        else:
            yield len(text_mask), 0, [], []


class Decontaminator:
    """Detect and remove n-gram overlap between documents and a benchmark.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window_size`` consecutive words of a benchmark item. Shorter items form a single
    window, and items that are null or have no words produce none. A document word is a *hit* if it
    falls within a matching window. Each row is evaluated independently on its full text, so document
    IDs are ignored, duplicate rows get identical results, and null text has no words. Duplicate items
    count once. Items with a null ID still match but are omitted from ``item_ids``.

    At most ``benchmark_bytes`` of items are broadcast at a time, using about ten times that much
    worker memory. Larger benchmarks are processed in multiple passes with the same result.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_size: int = 10,
        *,
        id_column: str = "item_id",
        text_column: str = "text",
        benchmark_bytes: int = DEFAULT_BENCHMARK_BYTES,
    ) -> None:
        self._items = benchmark.select(
            col(id_column).cast("string").alias("id"),
            encode_utf8(text_column).alias("text"),
        )
        self._window_words = window_size
        self._benchmark_bytes = benchmark_bytes

    def _scanned(self, docs: DataFrame, text_column: str) -> tuple[DataFrame, str]:
        """Return ``docs`` with a new struct column of match results, and that column's name."""
        matches_column = make_unique_column_name(docs, "findings")

        def scan(df: DataFrame, items: pa.Table, _is_last: bool) -> DataFrame:
            index = WindowIndex(*items.to_pydict().values(), self._window_words)
            broadcast_index = broadcast_object(df.sparkSession, index)

            def match_batch(texts, previous_matches):
                return zip(
                    _find_matches(broadcast_index.value, texts, previous_matches)
                )

            return annotate(
                df,
                match_batch,
                f"{matches_column} {_MATCHES_SCHEMA}",
                text_column,
                matches_column,
            )

        initial_df = docs.withColumn(matches_column, lit(None).cast(_MATCHES_SCHEMA))
        item_bytes = (
            F.length("text") + F.length(encode_utf8("id")) + _ITEM_OVERHEAD_BYTES
        )
        return (
            scan_in_passes(
                initial_df, self._items, item_bytes, self._benchmark_bytes, scan
            ),
            matches_column,
        )

    def mark(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_hit``, the sorted matching ``item_ids`` and the matched ``spans``.

        Each span is a half-open range [``start``, ``end``) of zero-based code point offsets.
        """
        scanned_df, matches_column = self._scanned(docs, text_column)
        return with_struct_fields(scanned_df, col(matches_column)).drop(matches_column)

    def drop_documents(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Drop documents with any benchmark match and return the remaining rows unchanged."""
        scanned_df, matches_column = self._scanned(docs, text_column)
        hit_counts_df = with_struct_fields(
            scanned_df, struct(col(matches_column)["n_hit"].alias(matches_column))
        )
        return hit_counts_df.where(col(matches_column) == 0).drop(matches_column)

    def cut_spans(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Remove every matched span from the text, preserving all rows and the remaining text."""
        scanned_df, matches_column = self._scanned(docs, text_column)
        text = col(text_column)
        spans = col(matches_column)["spans"]
        unmatched_segments = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(text)),
            lambda start, end: text.substr(start + 1, end - start),
        )
        cleaned_text = when(
            size(spans) > 0, array_join(unmatched_segments, "")
        ).otherwise(text)
        return scanned_df.withColumn(text_column, cleaned_text).drop(matches_column)
