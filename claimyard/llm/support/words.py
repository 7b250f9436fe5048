"""Vectorised word tokenisation of UTF-8 texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from claimyard.llm.support import hashing
from claimyard.llm.support.arrays import pack_binary_array, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
# The equivalent Spark regular expression: a run of characters not in WHITE_SPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = make_translation_table(WHITE_SPACE)
ALPHANUMERIC_TRANSLATION = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class WordBatch:
    """The words of a batch of texts, indexed in reading order.

    Text ``i`` contains the words from ``bounds[i]`` up to ``bounds[i + 1]``. ``packed`` holds every
    word followed by one space, with word ``k`` starting at offset ``packed_at[k]``.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes) -> None:
        data = np.frombuffer(b" ".join([*texts, b""]).translate(rule), np.uint8)
        word_mask = data != _SPACE
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        word_mask[self._ends] = True
        self.packed = data[word_mask]
        self.packed_at = lengths_to_offsets(self._ends - self._starts + 1)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return hashing.hashes(self.packed, self.packed_at)

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = pack_binary_array(self.packed, self.packed_at).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return encoded.indices.to_numpy(), vocabulary

    def byte_range(
        self, text_index: int, first_word: int, last_word: int
    ) -> tuple[int, int]:
        """Return the byte range of ``first_word`` through ``last_word`` within their text."""
        text_start = self._text_starts[text_index]
        return int(self._starts[first_word] - text_start), int(
            self._ends[last_word] - text_start
        )
