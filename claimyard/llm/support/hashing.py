"""Vectorised 64-bit hashing of short strings; a Python call per string costs ten times as much."""

from __future__ import annotations

import numpy as np

from claimyard.llm.support.arrays import lengths_to_offsets, concat_ranges

# The shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        values ^= values >> shift
        values *= multiplier
    return values


def spark_murmur3_hash(values: np.ndarray) -> np.ndarray:
    """Hash the bytes of 32-bit values as Spark's ``hash`` does: MurmurHash3 with seed 42."""
    mixed = values.view(np.uint32) * 0xCC9E2D51
    mixed = (mixed << 15 | mixed >> 17) * 0x1B873593 ^ 42
    mixed = ((mixed << 13 | mixed >> 19) * 5 + 0xE6546B64) ^ 4
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        mixed = (mixed ^ mixed >> shift) * multiplier
    return mixed


def hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an unsigned hash of each byte string in ``data``, as delimited by ``offsets``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = uint64_windows[positions] & _LOW_BYTES.take(
            remaining_bytes, mode="clip"
        )
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64))

    digests = hash_blocks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) >> 3
    string_indices = long_indices.repeat(tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = hash_blocks(
        starts[string_indices] + block_offsets, lengths[string_indices] - block_offsets
    )
    digests[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
    )
    return digests
