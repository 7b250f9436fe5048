"""Compute exact token counts without encoding every word of the corpus.

A tokenizer encodes each pre-token independently, so a text's token count is the sum over its
pre-tokens. These counts come from a two-tier, map-side lookup: a broadcast table of frequent
pre-tokens, then a per-worker cache. Only misses in both tiers are encoded, and pre-tokens are never
shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import repeat
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimyard.llm.support.arrays import (
    pack_binary_array,
    lengths_to_offsets,
    slice_by_weight,
    sum_segments,
)
from claimyard.llm.support.batches import annotate, broadcast_object, summarise
from claimyard.llm.support.hashing import hashes
from claimyard.llm.support.words import WHITE_SPACE

TABLE_ENTRIES = 1 << 17
CACHE_ENTRIES = 1 << 19

_MAX_CACHED_PIECE_BYTES = 64
_ENCODE_BATCH_BYTES = 1 << 16
# Pre-tokenizer pattern used by word-level BPE vocabularies. It drops all whitespace.
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_ALPHANUMERIC = (ascii_letters + digits).encode()
_BOUNDARY_PUNCTUATION = b".,;:!?"
_WORD_LEVEL_BOUNDARIES = [
    (bytes(range(256)), WHITE_SPACE),
    (_ALPHANUMERIC, _BOUNDARY_PUNCTUATION),
]
_PIECE_COUNTS_SCHEMA = pa.schema({"piece": pa.binary(), "uses": pa.int64()})


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, which may be absent, single or a sequence."""
    return stage.get(steps_key, [stage]) if stage else []


def _infer_pre_token_boundaries(config: dict) -> list[tuple[bytes, bytes]]:
    """Return the (before, after) byte classes between which the tokenizer always ends a pre-token."""
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    signatures = [
        (s["type"], s.get("use_regex"), s.get("add_prefix_space"))
        for s in pre_tokenizers
    ]
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        content = token["content"].encode()
        if (
            is_context_sensitive
            or content.isalpha()
            or set(content) & set(WHITE_SPACE + _BOUNDARY_PUNCTUATION)
        ):
            return []
    if (
        signatures == [("Split", None, None), ("ByteLevel", False, False)]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_LEVEL_PATTERN}
        and (pre_tokenizers[0]["behavior"], pre_tokenizers[0]["invert"])
        == ("Removed", True)
        and all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
    ):
        return _WORD_LEVEL_BOUNDARIES
    if signatures == [("ByteLevel", True, False)] and not normalizers:
        return [
            (_ALPHANUMERIC + _BOUNDARY_PUNCTUATION, WHITE_SPACE),
            (_ALPHANUMERIC, _BOUNDARY_PUNCTUATION),
        ]
    return []


class Encoder:
    """Wrap a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file and its pre-token boundaries.

    Texts are split only at guaranteed boundaries, so a piece may contain several pre-tokens. For an
    unrecognized tokenizer configuration, the whole text is one piece, which is slow but exact.
    """

    def __init__(self, name: str, folder: str | None = None) -> None:
        """Load ``name``, either a path or a file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix == ".json":
            self._model = Tokenizer.from_file(str(path))
            self._model.no_truncation()
            self._model.no_padding()
            boundaries = _infer_pre_token_boundaries(json.loads(path.read_bytes()))
        elif path.suffix == ".model":
            self._model = SentencePieceProcessor(model_file=str(path))
            vocab = self._model.id_to_piece(list(range(self._model.get_piece_size())))
            splits_on_spaces = all("▁" not in piece.lstrip("▁") for piece in vocab)
            preserves_spaces = self._model.normalize("a  b ") == "▁a▁▁b▁"
            boundaries = (
                [(_ALPHANUMERIC + _BOUNDARY_PUNCTUATION, b" ")]
                if splits_on_spaces and preserves_spaces
                else []
            )
        else:
            raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
        # SentencePiece prepends a space to each text. Adding it here lets all pieces be handled uniformly.
        self._lead = b" " if path.suffix == ".model" else b""
        self._is_word_level = boundaries == _WORD_LEVEL_BOUNDARIES
        self._ends_between = np.zeros((256, 256), bool)
        for before, after in boundaries:
            self._ends_between[np.ix_(list(before), list(after))] = True

    def split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat, ordered array of all pieces and each text's offsets into that array."""
        texts = [self._lead + text if text else text for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_between.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        if self._lead:
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        return pack_binary_array(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def lengths(self, pieces: list[bytes]) -> Iterator[int]:
        """Yield the token count of each piece, as encoded by the tokenizer library."""
        # An alphabetic word is a single pre-token, and calling the model directly is four times as fast.
        word_mask = [
            self._is_word_level and piece.lstrip().isalpha() for piece in pieces
        ]
        fallback_lengths = self._lengths_in_full(
            [piece for piece, is_word in zip(pieces, word_mask) if not is_word]
        )
        tokenize = self._model.model.tokenize if self._is_word_level else None
        for piece, is_word in zip(pieces, word_mask):
            yield (
                len(tokenize(piece.lstrip().lower().decode()))
                if is_word
                else next(fallback_lengths)
            )

    def _lengths_in_full(self, pieces: list[bytes]) -> Iterator[int]:
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch_slice in slice_by_weight(
            np.fromiter(map(len, pieces), np.int64), _ENCODE_BATCH_BYTES
        ):
            strings = [
                piece[len(self._lead) :].decode(errors="replace")
                for piece in pieces[batch_slice]
            ]
            if isinstance(self._model, Tokenizer):
                encodings = self._model.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            else:
                encodings = self._model.encode(strings, num_threads=1)
            yield from map(len, encodings)


def _merge_top_counts(count_tables: Iterable[pa.Table], max_entries: int) -> pa.Table:
    """Merge counts into the top ``max_entries`` repeated pieces, buffering a few times that many."""

    def aggregate_top_k(tables: list[pa.Table], k: int) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("piece", use_threads=False)
        totals = grouped.aggregate([("uses", "sum")]).rename_columns(
            _PIECE_COUNTS_SCHEMA.names
        )
        return totals.take(np.argsort(-totals["uses"].to_numpy())[:k])

    buffer = [_PIECE_COUNTS_SCHEMA.empty_table()]
    for counts in count_tables:
        buffer.append(counts)
        if sum(map(len, buffer)) > 6 * max_entries:
            buffer = [aggregate_top_k(buffer, 2 * max_entries)]
    return aggregate_top_k(buffer, max_entries).filter(pc.field("uses") > 1)


def find_frequent_pre_tokens(
    docs_df: DataFrame,
    encoder: Encoder,
    max_entries: int = TABLE_ENTRIES,
    *,
    text_column: str = "text",
) -> list[bytes]:
    """Return up to ``max_entries`` of the most frequent pre-tokens across all texts.

    Each task reduces its input to one heavy-hitter summary of that size.
    """

    def count_pieces(texts: list[bytes]) -> pa.Table:
        counts = pa.table(
            pc.value_counts(encoder.split(texts)[0]).flatten(),
            schema=_PIECE_COUNTS_SCHEMA,
        )
        return counts.filter(
            pc.binary_length(pc.field("piece")) <= _MAX_CACHED_PIECE_BYTES
        )

    top_counts = summarise(
        docs_df,
        text_column,
        lambda text_chunks: _merge_top_counts(
            map(count_pieces, text_chunks), max_entries
        ),
        lambda count_tables: _merge_top_counts(count_tables, max_entries),
    )
    return top_counts["piece"].to_pylist()


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    _, offsets, data = pieces.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(pieces) + 1, 4 * pieces.offset)
    return hashes(np.frombuffer(data, np.uint8), offsets.astype(np.int64))


class TokenLengthCache:
    """Look up token counts in a fixed hash table (nine bytes per entry), then in a bounded cache.

    Workers reuse broadcast values across tasks, so the cache also persists between tasks.
    """

    def __init__(
        self, encoder: Encoder, frequent_pieces: list[bytes], cache_entries: int
    ) -> None:
        frequent_pieces = [
            piece for piece in frequent_pieces if len(piece) <= _MAX_CACHED_PIECE_BYTES
        ]
        keys = _hash_pieces(pa.array(frequent_pieces, pa.binary()))
        lengths = pd.Series(list(encoder.lengths(frequent_pieces)), keys, np.int64)
        self._table = lengths[~lengths.index.duplicated() & (lengths < 256)].astype(
            np.uint8
        )
        self._encoder = encoder
        self._cache = {}
        self._cache_entries = cache_entries

    def _from_cache(self, pieces: np.ndarray) -> np.ndarray:
        lengths = np.fromiter(
            map(self._cache.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        cache_misses = pieces[lengths < 0].tolist()
        lengths[lengths < 0] = computed_lengths = list(
            self._encoder.lengths(cache_misses)
        )
        if len(self._cache) + len(cache_misses) > self._cache_entries:
            self._cache.clear()
        new_entries = zip(cache_misses[: self._cache_entries], computed_lengths)
        self._cache.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_PIECE_BYTES
        )
        return lengths

    def count(self, texts: list[bytes]) -> list[int]:
        """Return the token count of each text."""
        pieces, offsets = self._encoder.split(texts)
        dict_encoded = pieces.dictionary_encode()
        slots = self._table.index.get_indexer(_hash_pieces(dict_encoded.dictionary))
        table_misses = dict_encoded.dictionary.filter(slots < 0).to_numpy(
            zero_copy_only=False
        )
        lengths = np.empty(len(slots), np.int64)
        lengths[slots >= 0] = self._table.to_numpy()[slots[slots >= 0]]
        lengths[slots < 0] = self._from_cache(table_misses)
        return sum_segments(lengths[dict_encoded.indices.to_numpy()], offsets).tolist()


def count_tokens(
    docs_df: DataFrame,
    encoder: Encoder,
    frequent_pieces: list[bytes] | None = None,
    *,
    text_column: str = "text",
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, computed over each full text.

    Counts match the tokenizer library without BOS/EOS tokens, truncation or padding. Special token
    strings inside a text get the library's default handling. Null and empty texts count as 0. Rows
    are counted independently, so duplicate rows get identical counts.

    ``frequent_pieces`` populates the broadcast table and affects only performance. It defaults to
    :func:`find_frequent_pre_tokens` on ``docs_df``; pass an earlier run's result to skip that scan.
    """
    if frequent_pieces is None:
        frequent_pieces = find_frequent_pre_tokens(
            docs_df, encoder, text_column=text_column
        )
    broadcast_cache = broadcast_object(
        docs_df.sparkSession, TokenLengthCache(encoder, frequent_pieces, cache_entries)
    )

    def count_batch(texts: list[bytes]):
        return zip(map(len, texts), broadcast_cache.value.count(texts))

    return annotate(
        docs_df, count_batch, "n_bytes bigint, n_tokens bigint", text_column
    )
