"""An exact set-similarity self-join that finds an earlier similar set for each set.

Uses the PPJoin filters (Xiao, Wang, Lin and Yu, 2008). With all tokens in one global order, two
similar sets share a token within a short *prefix* of each, their *lengths* are close, and the
*position* of their first shared token leaves room for the required overlap. A parity sketch
(Sandes, Teodoro and Melo, 2020) then gives a lower bound on their symmetric difference, so full
sets are fetched only for pairs that are almost certain to match.

One match resolves a set, so a group of near-duplicates is never expanded into all its pairs. Each
pass verifies a limited number of the closest candidates. Unresolved sets continue to the next pass,
and the last pass has no limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimyard.llm.set_parcels import NUM_SLOTS, build_packed_postings, unpack_postings
from claimyard.llm.support.arrays import (
    pack_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    flag_run_starts,
)
from claimyard.llm.support.batches import annotate
from claimyard.llm.support.columns import encode_utf8
from claimyard.llm.support.skew import salted_join
from claimyard.llm.support.storage import materialise, materialise_with_metric
from claimyard.operators.lookup import Lookup

LINE_KEY_COLUMNS = ["doc", "line"]
MATCH_KEY_COLUMNS = ["partner_doc", "partner_line"]
# Packed 32-bit tokens and 64-bit words. Spark copies binary in bulk, but arrays element by element.
SIGNATURE_SCHEMA = "size int, prefix binary, sketch binary"

_UNLIMITED = 2**31 - 1
_CANDIDATE_LIMITS = (2, 64, _UNLIMITED)
_MAX_SKETCH_WORDS = 32
_PAIRS_PER_BATCH = 1 << 18
_SLOT_EXPR = f"(token & {NUM_SLOTS - 1})"

FetchFn = Callable[[DataFrame], DataFrame]
TokeniseFn = Callable[[bytes], set]


def signatures(
    tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    """Compute the ``SIGNATURE_SCHEMA`` columns for non-empty sets of 64-bit tokens.

    Each set must be sorted in the global token order. Prefixes truncate tokens to 32 bits; any
    resulting collisions only add candidates.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = sizes - min_overlap + 1
    prefixes = tokens[
        concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_sizes)
    ].astype(np.int32)

    # About one bit per token. Widths are powers of two, so a sketch can be XOR-folded to a smaller one.
    widths = np.minimum(
        1 << np.ceil(np.log2(-(-sizes // 64))).astype(int), _MAX_SKETCH_WORDS
    )
    offsets = lengths_to_offsets(widths)
    bits = (tokens >> 32).view(np.int64) & np.repeat(widths * 64 - 1, sizes)
    bit_counts = np.bincount(
        bits + np.repeat(offsets[:-1] * 64, sizes), minlength=offsets[-1] * 64
    )
    sketches = np.packbits(bit_counts.astype(np.uint8) & 1).view(np.int64)
    return {
        "size": pa.array(sizes, pa.int32()),
        "prefix": pack_binary_array(
            prefixes, lengths_to_offsets(prefix_sizes) * prefixes.itemsize
        ),
        "sketch": pack_binary_array(sketches, offsets * sketches.itemsize),
    }


class _CellPostings:
    """The postings of one or more complete cells. A posting is one prefix token of one set.

    Postings are compared within a cell. ``asks`` flags the probe side and ``offers`` the index side.
    """

    def __init__(self, postings: pa.RecordBatch, threshold: Fraction) -> None:
        def get_column(name: str) -> np.ndarray:
            return postings[name].to_numpy(zero_copy_only=False)

        self.threshold = threshold
        self.doc = get_column("doc")
        self.line = get_column("line")
        self.asks = get_column("asks")
        self.offers = get_column("offers")
        self.size = get_column("size").astype(np.int64)
        self.cell = np.cumsum(flag_run_starts(get_column("cell")))
        self.sketches, self.widths = unpack_binary_array(postings["sketch"], np.uint64)
        self.sketch_at = lengths_to_offsets(self.widths)
        # Positional filter: the overlap cannot exceed the number of tokens from this position on,
        # which caps the size of a matching set.
        remaining, numerator, denominator = (
            self.size - get_column("position"),
            *threshold.as_integer_ratio(),
        )
        self.largest_partner = (
            remaining * (numerator + denominator) // numerator - self.size
        )

    def _pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-cell (larger, smaller) postings that pass the length and positional filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        cell = self.cell << 32
        index = np.flatnonzero(self.largest_partner >= self.size)
        index = index[np.argsort((cell | self.size)[index])]
        keys = (cell | self.size)[index]
        min_size = -(-self.size * numerator // denominator)
        max_size = self.largest_partner.clip(0, self.size)
        starts = np.searchsorted(keys, cell | min_size)
        counts = (np.searchsorted(keys, cell | max_size, "right") - starts).clip(0)
        for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
            x = parent_indices(counts[chunk]) + chunk.start
            y = index[concat_ranges(starts[chunk], counts[chunk])]
            is_canonical = (self.size[y] < self.size[x]) | (y < x)
            is_valid = is_canonical & (self.size[x] <= self.largest_partner[y])
            yield x[is_valid], y[is_valid]

    def _folded(self, postings: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the sketches of ``postings`` into rows of ``width`` words."""
        word_indices = self.sketch_at[postings, None] + np.arange(width)
        folded = self.sketches[word_indices]
        widths = self.widths[postings]
        for offset in range(width, widths.max(), width):
            is_wider = widths > offset
            folded[is_wider] ^= self.sketches[word_indices[is_wider] + offset]
        return folded

    def _least_difference(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return a lower bound on the symmetric difference size; each token flips one sketch bit."""
        difference = np.zeros(len(x), np.int64)
        widths = self.widths[y]
        for width in np.flatnonzero(np.bincount(widths)):
            pair_indices = np.flatnonzero(widths == width)
            differing_bits = self._folded(x[pair_indices], width) ^ self._folded(
                y[pair_indices], width
            )
            difference[pair_indices] = np.bitwise_count(differing_bits).sum(axis=1)
        return difference

    def _candidates(self) -> Iterator[np.ndarray]:
        """Yield (later posting, minimum difference, earlier posting) columns passing all filters."""
        numerator, denominator = self.threshold.as_integer_ratio()
        for x, y in self._pairs():
            difference = self._least_difference(x, y)
            is_close = difference * (denominator + numerator) <= (
                self.size[x] + self.size[y]
            ) * (denominator - numerator)
            x = x[is_close]
            y = y[is_close]
            difference = difference[is_close]
            for later, earlier in ((x, y), (y, x)):
                is_later = np.where(
                    self.doc[later] == self.doc[earlier],
                    self.line[later] > self.line[earlier],
                    self.doc[later] > self.doc[earlier],
                )
                is_candidate = is_later & self.asks[later] & self.offers[earlier]
                yield np.stack(
                    [
                        later[is_candidate],
                        difference[is_candidate],
                        earlier[is_candidate],
                    ]
                )

    def closest(self, limit: int) -> Iterator[pa.RecordBatch]:
        """Yield at least the ``limit`` closest candidates per posting; earlier ones win ties."""
        best = np.empty((3, 0), np.int64)
        for candidates in self._candidates():
            later, difference, earlier = best = np.concatenate(
                [best, candidates], axis=1
            )
            order = np.lexsort(
                (self.line[earlier], self.doc[earlier], later << 32 | difference)
            )
            best = best[:, order[concat_ranges(0, np.bincount(later)) < limit]]
            if best.shape[1] > _PAIRS_PER_BATCH:
                yield self._described(*best)
                best = best[:, :0]
        yield self._described(*best)

    def _described(self, later, difference, earlier) -> pa.RecordBatch:
        key_columns = [
            self.doc[later],
            self.line[later],
            self.doc[earlier],
            self.line[earlier],
        ]
        return pa.record_batch(
            [*key_columns, difference],
            [*LINE_KEY_COLUMNS, *MATCH_KEY_COLUMNS, "difference"],
        )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``key`` so that no key value spans two batches."""
    pending = []
    for batch in batches:
        last_group_start = np.flatnonzero(flag_run_starts(batch[key].to_numpy())).max(
            initial=0
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_top_candidates(
    cells: DataFrame, threshold: Fraction, limit: int
) -> DataFrame:
    """Return up to ``limit`` candidates per line key, from packed or one-per-row postings."""
    key = "bucket" if "bucket" in cells.columns else "cell"

    def search_partition(batches):
        for group in _rebatch_by_key(batches, key):
            for postings in unpack_postings(group) if key == "bucket" else [group]:
                yield from _CellPostings(postings, threshold).closest(limit)

    pair_schema = (
        "doc bigint, line int, partner_doc bigint, partner_line int, difference bigint"
    )
    rank_window = Window.partitionBy(*LINE_KEY_COLUMNS).orderBy(
        "difference", *MATCH_KEY_COLUMNS
    )
    return (
        cells.sortWithinPartitions(key)
        .mapInArrow(search_partition, pair_schema)
        .withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= limit)
        .select(*LINE_KEY_COLUMNS, *MATCH_KEY_COLUMNS)
        .distinct()
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    exploded = sets.selectExpr(
        "*", "posexplode(sequence(1, length(prefix), 4)) AS (position, start)"
    )
    token_expr = "hash(substring(prefix, start, 4)) AS token"
    return exploded.selectExpr(
        *LINE_KEY_COLUMNS, "size", "sketch", "position", token_expr
    )


def _compute_shard_counts(postings: DataFrame, cell_size: int) -> DataFrame:
    """Compute the number of ``shards`` per token, at about ``cell_size`` postings per shard."""
    return postings.groupBy("token").agg(ceil(count("*") / cell_size).alias("shards"))


def _assign_shard(shard_count_column: str) -> Column:
    return pmod(xxhash64(*LINE_KEY_COLUMNS), coalesce(shard_count_column, lit(1)))


def _build_cross_shard_cells(
    probe_postings: DataFrame, index_postings: DataFrame, cell_size: int
) -> DataFrame:
    """Build one cell per (probe block, index shard), so a probe sees all postings of its token."""
    block_counts = Lookup(_compute_shard_counts(probe_postings, cell_size), "token")

    def assign_cells(postings: DataFrame, is_probe: bool) -> DataFrame:
        hashed_axis, replicated_axis = (
            ("blocks", "shards") if is_probe else ("shards", "blocks")
        )
        replica_index = explode(sequence(lit(0), coalesce(replicated_axis, lit(1)) - 1))
        grid = {hashed_axis: _assign_shard(hashed_axis), replicated_axis: col("each")}
        cell = F.hash("token", grid["shards"], grid["blocks"])
        return (
            block_counts.attach(postings, "token", blocks="shards")
            .filter("blocks IS NOT NULL")
            .withColumn("each", replica_index)
            .withColumns(
                {"cell": cell, "asks": lit(is_probe), "offers": lit(not is_probe)}
            )
            .select(
                "cell",
                *LINE_KEY_COLUMNS,
                "size",
                "position",
                "asks",
                "offers",
                "sketch",
            )
        )

    return (
        assign_cells(probe_postings, is_probe=True)
        .unionByName(assign_cells(index_postings, is_probe=False))
        .repartition("cell")
    )


def _verified(
    candidates: DataFrame, fetch: FetchFn, tokenise: TokeniseFn, threshold: Fraction
) -> DataFrame:
    """Verify candidates, returning the number ``tried`` per set and its earliest ``match``, if any."""

    def compute_overlaps(contents: list[bytes], candidate_contents: list[bytes]):
        for tokens, candidate_tokens in zip(
            map(tokenise, contents), map(tokenise, candidate_contents)
        ):
            overlap = len(tokens & candidate_tokens)
            yield overlap, len(tokens) + len(candidate_tokens) - overlap

    candidate_keys = (
        candidates.select(*MATCH_KEY_COLUMNS).toDF(*LINE_KEY_COLUMNS).distinct()
    )
    fetched = materialise(
        fetch(candidates.unionByName(candidate_keys, allowMissingColumns=True))
    )
    candidate_texts = (
        fetched.filter("partner_doc IS NULL")
        .select(*LINE_KEY_COLUMNS, "content")
        .toDF(*MATCH_KEY_COLUMNS, "other")
    )
    pairs = salted_join(
        fetched.filter("partner_doc IS NOT NULL"),
        candidate_texts,
        MATCH_KEY_COLUMNS,
        spread_by=LINE_KEY_COLUMNS,
    )
    overlaps = annotate(
        pairs,
        compute_overlaps,
        "shared bigint, either bigint",
        "content",
        encode_utf8("other"),
    )
    is_similar = (
        col("shared") * threshold.denominator >= col("either") * threshold.numerator
    )
    match = struct(
        *MATCH_KEY_COLUMNS, (col("shared") / col("either")).alias("similarity")
    )
    return overlaps.groupBy(*LINE_KEY_COLUMNS, "variant").agg(
        count("*").alias("tried"),
        F.min(when(is_similar & (col("shared") > 0), match)).alias("match"),
    )


def find_earlier_matches(
    sets: DataFrame,
    fetch: FetchFn,
    tokenise: TokeniseFn,
    threshold: Fraction,
    cell_size: int,
) -> DataFrame:
    """Find every set whose Jaccard similarity to some earlier set is at least ``threshold``.

    ``sets`` is a materialised table with the ``LINE_KEY_COLUMNS`` and ``SIGNATURE_SCHEMA`` columns.
    Given rows with a line key, ``fetch`` adds the text ``content`` that ``tokenise`` turns into the
    set, and a ``variant`` that distinguishes sets with the same key. The result has the line key
    and variant, the ``MATCH_KEY_COLUMNS`` of one verified match, and the ``similarity``.

    The postings of a frequent token are split into shards of ``cell_size``. The first pass searches
    within shards, which resolves nearly all of a large group of near-duplicates. Later passes
    search across shards.
    """
    hot_tokens = Lookup(
        _compute_shard_counts(_build_postings(sets), cell_size).filter("shards > 1"),
        "token",
    )
    slots = hot_tokens.rows.groupBy(expr(f"{_SLOT_EXPR} AS slot")).agg(
        F.max("shards").alias("shards")
    )
    sharded_slots = Lookup(slots, "slot", n="count(*)")

    def build_sharded_postings(input_sets: DataFrame) -> DataFrame:
        return hot_tokens.attach(_build_postings(input_sets), "token")

    postings = build_sharded_postings(sets)
    matches = None
    unresolved = None
    for limit in _CANDIDATE_LIMITS:
        is_first_pass = unresolved is None
        if is_first_pass:
            cells = build_packed_postings(sets, sharded_slots.rows)
        else:
            probe_postings = build_sharded_postings(
                materialise(sets.join(unresolved, LINE_KEY_COLUMNS, "left_semi"))
            )
            cells = _build_cross_shard_cells(probe_postings, postings, cell_size)
        candidates = materialise(_find_top_candidates(cells, threshold, limit))
        results = materialise(_verified(candidates, fetch, tokenise, threshold))

        new_matches = results.filter("match IS NOT NULL").select(
            *LINE_KEY_COLUMNS, "variant", "match.*"
        )
        matches = new_matches if is_first_pass else matches.unionByName(new_matches)
        unresolved = results.filter(f"match IS NULL AND tried >= {limit}").select(
            *LINE_KEY_COLUMNS
        )
        if is_first_pass and sharded_slots.measured["n"]:
            sharded_keys = (
                sharded_slots.attach(_build_postings(sets), _SLOT_EXPR)
                .filter("shards > 1")
                .select(*LINE_KEY_COLUMNS)
            )
            unmatched = sharded_keys.join(results, LINE_KEY_COLUMNS, "left").filter(
                "match IS NULL"
            )
            unresolved = unresolved.union(unmatched.select(*LINE_KEY_COLUMNS))
        unresolved, num_unresolved = materialise_with_metric(unresolved, count("*"))
        if not num_unresolved:
            break
    return matches
