"""Near-duplicate detection with SimHash, using multi-index hashing for exact Hamming search.

If two fingerprints are within a given Hamming distance, one of their halves is within half that
distance (Norouzi, Punjani and Fleet, 2012). Each half is indexed in a hash table. A fingerprint
probes it with the small Hamming ball around its own half, and candidates are verified on all 64
bits. An oversized bucket is re-indexed by the halves of the remaining bits instead of being
searched pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from claimyard.llm.support.arrays import parent_indices, concat_ranges
from claimyard.llm.support.batches import annotate
from claimyard.llm.support.columns import get_bound_columns, make_unique_column_name
from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import materialise, materialise_with_metric
from claimyard.llm.support.words import WHITESPACE_TRANSLATION, WordBatch
from claimyard.operators.lookup import Lookup
from claimyard.operators.networks import with_connected_component

HASH_SEED = 42
_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 1 << 18
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = WordBatch(texts, WHITESPACE_TRANSLATION)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_indices = parent_indices(shingle_counts)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    starts = words.packed_at[first_words]
    ends = words.packed_at[first_words + widths[text_indices]] - 1

    # Build a histogram for each of the eight hash bytes first, then expand it into bit counts.
    packed = words.packed.tobytes()
    histograms = np.zeros((8, len(texts) * 256))
    for chunk_start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        digests = np.array(
            [xxh64_intdigest(packed[a:b], HASH_SEED) for a, b in spans], "<u8"
        )
        bin_offsets = text_indices[chunk] * 256
        for histogram, values in zip(
            histograms, digests.view(np.uint8).reshape(-1, 8).T
        ):
            histogram += np.bincount(bin_offsets + values, minlength=len(histogram))
    bit_counts = np.hstack(histograms.reshape(8, -1, 256) @ _BITS_OF_BYTE)
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, *, text_column: str = "text"
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each whole text, as a signed integer.

    Texts are split on ASCII whitespace and A-Z is lower-cased. Each shingle of ``shingle_words``
    consecutive words is joined by spaces and hashed with XXH64; a shorter text is one shingle. A
    bit is set if it is set in more than half of the hashes, so a tie gives 0. A text that is null
    or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]):
        return zip(_compute_fingerprints(texts, shingle_words).tolist())

    return annotate(docs, fingerprint_batch, "fingerprint bigint", text_column)


def _enumerate_hamming_ball(width: int, radius: int) -> Iterator[int]:
    """Yield every ``width``-bit mask with at most ``radius`` bits set."""
    for weight in range(radius + 1):
        yield from (
            sum(1 << bit for bit in bits) for bits in combinations(range(width), weight)
        )


def _index_by_halves(
    df: DataFrame, width: int, flips: list[tuple[int, int]]
) -> DataFrame:
    """Refine each row's ``bucket`` by each ``width``-bit half of its remaining bits (``rest``).

    Emits one row per (half, flip) pattern and adds the number of flipped bits to ``spent``.
    """
    patterns = ", ".join(
        f"named_struct('half', {half}, 'flip', {flip}L)" for half, flip in flips
    )
    mask = f"{(1 << width) - 1}L"
    return df.selectExpr("*", f"inline(array({patterns}))").selectExpr(
        "fingerprint",
        f"xxhash64(bucket, half, (shiftright(rest, half * {width}) & {mask}) ^ flip) AS bucket",
        f"shiftright(rest, (1 - half) * {width}) & {mask} AS rest",
        "spent + bit_count(flip) AS spent",
        # If this half is the closer one, the other differs by at least as much (more for half 1).
        "spent + 2 * bit_count(flip) + half AS least_distance",
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = 256
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Buckets are split until they have at most ``bucket_size`` entries, which bounds the number of
    comparisons per probe. The result does not depend on ``bucket_size``.
    """
    if not 0 <= max_distance <= 7 or bucket_size < 2:
        raise ValueError("max_distance must be from 0 to 7, and bucket_size at least 2")
    entries = probes = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest", "0 AS spent"
    )
    pairs_by_level = []
    for level in count(1):
        width = _FINGERPRINT_BITS >> level
        probe_flips = [
            (half, f)
            for half in (0, 1)
            for f in _enumerate_hamming_ball(width, (max_distance - half) // 2)
        ]
        entries = _index_by_halves(entries, width, [(0, 0), (1, 0)])
        probes = _index_by_halves(probes, width, probe_flips).filter(
            f"least_distance <= {max_distance}"
        )
        bucket_counts = entries.groupBy("bucket").count()
        oversized_buckets = Lookup(
            bucket_counts.filter(col("count") > bucket_size), "bucket", n="count(*)"
        )
        entries, probes = (
            oversized_buckets.attach(df, "bucket", crowded="true")
            for df in (entries, probes)
        )

        probe_side = probes.filter("crowded IS NULL").selectExpr(
            "bucket", "fingerprint AS a"
        )
        index_side = entries.filter("crowded IS NULL").selectExpr(
            "bucket", "fingerprint AS b"
        )
        candidates = probe_side.join(index_side, "bucket").select("a", "b")
        pairs_by_level.append(
            candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
        )
        if not oversized_buckets.measured["n"]:
            return reduce(DataFrame.union, pairs_by_level).distinct()
        entries, probes = (
            materialise(df.filter("crowded")) for df in (entries, probes)
        )


def _cluster_fingerprints(
    members: DataFrame, max_distance: int, sort_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's ``component``, and each component's minimum ``sort_key`` (``least``).

    ``count`` is the number of members per fingerprint in the first DataFrame, and the number of
    fingerprints per component in the second.
    """

    def aggregate_min_and_count(
        df: DataFrame, key: str, value: Column | str
    ) -> DataFrame:
        return df.groupBy(key).agg(
            F.min(value).alias("least"), F.count("*").alias("count")
        )

    nodes = materialise(aggregate_min_and_count(members, "fingerprint", sort_key))
    nodes = materialise(
        with_connected_component(
            nodes, "fingerprint", materialise(find_hamming_pairs(nodes, max_distance))
        )
    )
    return nodes.drop("least"), aggregate_min_and_count(nodes, "component", "least")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints that differ by at most ``max_distance``
    bits. Equal fingerprints are searched once, so exact duplicates add no search cost. Texts that
    are null or have no words all have fingerprint 0 and form one group. Duplicate rows are
    preserved. Null ids sort last, so ``component_id`` is null only if all ids in the group are.
    """
    texts = docs.select(id_column, text_column).toDF("doc", "text")
    members = materialise(with_fingerprint(texts, shingle_words).drop("text"))
    nodes, groups = _cluster_fingerprints(members, max_distance, col("doc"))
    groups = materialise(groups)
    labels = salted_join(
        nodes,
        groups.drop("count"),
        ["component"],
        spread_by=["fingerprint"],
        sizes=groups,
    )
    labels = materialise(labels.select("fingerprint", "least"))
    return salted_join(
        members, labels, ["fingerprint"], spread_by=["doc"], sizes=nodes
    ).select(
        col("doc").alias(id_column), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by a hash of
    the text and then by the other columns, so the choice does not depend on row order.
    """
    doc_id = docs[id_column]
    text_hash = xxhash64(docs[text_column])
    texts = docs.select(
        doc_id.alias("doc"), text_hash.alias("variant"), docs[text_column].alias("text")
    )
    members = (
        with_fingerprint(texts, shingle_words)
        .groupBy("fingerprint", "doc", "variant")
        .count()
    )
    sort_key = struct(isnull("doc").alias("unnamed"), "doc", "variant", "count")
    _, groups = _cluster_fingerprints(members, max_distance, sort_key)
    canonical_keys, num_duplicate_keys = materialise_with_metric(
        groups.select("least.*"), count_if(col("count") > 1)
    )

    def filter_docs(keys: DataFrame) -> DataFrame:
        join_condition = doc_id.eqNullSafe(keys["doc"]) & (text_hash == keys["variant"])
        return docs.join(keys, join_condition, "left_semi")

    if not num_duplicate_keys:
        return filter_docs(canonical_keys)
    rank_column = make_unique_column_name(docs, "turn")
    dedup_window = Window.partitionBy(doc_id, text_hash).orderBy(
        to_json(struct(*get_bound_columns(docs)))
    )
    ranked = filter_docs(canonical_keys.filter("count > 1")).withColumn(
        rank_column, row_number().over(dedup_window)
    )
    return filter_docs(canonical_keys.filter("count = 1")).union(
        ranked.filter(col(rank_column) == 1).drop(rank_column)
    )
