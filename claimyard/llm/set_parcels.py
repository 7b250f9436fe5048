"""Pack the postings of the set-similarity join so that they can be shuffled in bulk.

A corpus has about one posting for every five words, and as individual rows they cost more to sort
and convert than to compare. Cells are therefore partitioned into buckets of bounded size, and each
batch of sets packs its postings into a single row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimyard.llm.support.arrays import (
    pack_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    flag_run_starts,
)
from claimyard.llm.support.hashing import mix64, spark_murmur3_hash

NUM_SLOTS = 1 << 22

_POSTINGS_PER_BUCKET = 1 << 16
_SKETCH_WORDS_PER_BATCH = 1 << 19
_HEADER_DTYPE = np.dtype(
    {
        "names": ["cell", "position", "doc", "line", "size", "width"],
        "formats": ["<u4", "<i4", "<i8", "<i4", "<i4", "u1"],
    }
)


def _pack_postings(
    sets: pa.RecordBatch, shards_per_slot: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack the postings of ``sets`` into one row per non-empty bucket."""
    set_columns = {name: sets[name].to_numpy() for name in ("doc", "line", "size")}
    sketches, set_columns["width"] = unpack_binary_array(sets["sketch"], np.int64)
    prefixes, lengths = unpack_binary_array(sets["prefix"], np.uint32)
    tokens = spark_murmur3_hash(prefixes)
    line_key_hashes = mix64(
        mix64(set_columns["doc"]) + set_columns["line"].astype(np.uint64)
    )
    shards = line_key_hashes.repeat(lengths) % shards_per_slot[tokens & (NUM_SLOTS - 1)]
    cells = mix64(shards << 32 | tokens) >> 32

    order = np.argsort(cells)
    cells = cells[order]
    set_indices = parent_indices(lengths)[order]
    headers = np.empty(len(order), _HEADER_DTYPE)
    headers["cell"], headers["position"] = cells, concat_ranges(0, lengths)[order]
    for name, values in set_columns.items():
        headers[name] = values[set_indices]
    widths = set_columns["width"][set_indices]
    sketches = sketches[
        concat_ranges(lengths_to_offsets(set_columns["width"])[set_indices], widths)
    ]

    bucket_ids = (cells * num_buckets >> 32).astype(np.int32)
    offsets = np.append(np.flatnonzero(flag_run_starts(bucket_ids)), len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "heads": pack_binary_array(
                headers.view(np.uint8), offsets * _HEADER_DTYPE.itemsize
            ),
            "sketches": pack_binary_array(
                sketches, lengths_to_offsets(widths)[offsets] * sketches.itemsize
            ),
        }
    )


def build_packed_postings(sets: DataFrame, sharded_slots: DataFrame) -> DataFrame:
    """Build the packed postings of the materialised ``sets``, partitioned by ``bucket``.

    Postings are assigned to cells by token and shard. A token's ``slot`` is its hash modulo
    ``NUM_SLOTS``, which bounds the broadcast size of ``sharded_slots``. The postings of a token in
    one of those slots are distributed over that slot's number of ``shards``.
    """
    spark = sets.sparkSession
    num_postings = sets.selectExpr("sum(length(prefix)) DIV 4").first()[0] or 0
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        1 + num_postings // (num_partitions * _POSTINGS_PER_BUCKET)
    )
    slots_broadcast = spark.sparkContext.broadcast(sharded_slots.toArrow())

    def pack_partition(batches):
        shards_per_slot = np.ones(NUM_SLOTS, np.uint32)
        shards_per_slot[slots_broadcast.value["slot"].to_numpy()] = (
            slots_broadcast.value["shards"].to_numpy()
        )
        for batch in batches:
            sketch_word_counts = (
                unpack_binary_array(batch["prefix"], np.uint32)[1]
                * unpack_binary_array(batch["sketch"], np.int64)[1]
            )
            for chunk in slice_by_weight(sketch_word_counts, _SKETCH_WORDS_PER_BATCH):
                yield _pack_postings(batch[chunk], shards_per_slot, num_buckets)

    signatures = sets.select("doc", "line", "size", "prefix", "sketch")
    packed = signatures.mapInArrow(
        pack_partition, "bucket int, heads binary, sketches binary"
    )
    return packed.repartitionById(num_partitions, packed["bucket"])


def unpack_postings(complete_buckets: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the postings of each bucket, sorted by cell.

    Every posting is on both the probe side (``asks``) and the index side (``offers``).
    """
    starts = np.flatnonzero(
        flag_run_starts(complete_buckets["bucket"].to_numpy())
    ).tolist()
    for start, end in pairwise([*starts, len(complete_buckets)]):
        bucket = complete_buckets[start:end]
        headers, _ = unpack_binary_array(bucket["heads"], _HEADER_DTYPE)
        sketch_words, _ = unpack_binary_array(bucket["sketches"], np.int64)
        columns = {
            name: np.ascontiguousarray(headers[name]) for name in _HEADER_DTYPE.names
        }
        columns["sketch"] = pack_binary_array(
            sketch_words,
            lengths_to_offsets(columns.pop("width")) * sketch_words.itemsize,
        )
        columns["asks"] = columns["offers"] = np.ones(len(headers), bool)
        yield pa.record_batch(columns).take(np.argsort(columns["cell"]))
