"""Round-trip tests for packing and unpacking postings."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from claimyard.llm.set_join import SIGNATURE_SCHEMA, _build_postings
from claimyard.llm.set_parcels import NUM_SLOTS, build_packed_postings, unpack_postings
from claimyard.llm.support.hashing import spark_murmur3_hash

_FREQUENT_TOKEN = -7


def test_python_token_hash_matches_spark_hash(spark):
    prefix = np.random.default_rng(1).integers(2**32, size=1000, dtype=np.uint32)
    rows = [(1, 1, 5000, prefix.tobytes(), bytes(8))]
    postings_df = _build_postings(
        spark.createDataFrame(rows, f"doc bigint, line int, {SIGNATURE_SCHEMA}")
    )
    expected = spark_murmur3_hash(prefix).view(np.int32).tolist()
    assert postings_df.select("position", "token").collect() == list(
        enumerate(expected)
    )


def test_postings_round_trip_and_only_sharded_tokens_span_cells(spark):
    rng, signatures = random.Random(1), {}
    for i in range(600):
        prefix = [*rng.sample(range(1, 50), rng.randint(0, 5)), _FREQUENT_TOKEN]
        sketch = [rng.getrandbits(64) - 2**63 for _ in range(2 ** (i % 6))]
        signatures[(i // 3 - 100) * 2**40, i % 3] = (i + 1, prefix, sketch)
    rows = [
        (*line_key, size, np.int32(prefix).tobytes(), np.int64(sketch).tobytes())
        for line_key, (size, prefix, sketch) in signatures.items()
    ]
    signatures_df = spark.createDataFrame(
        rows, f"doc bigint, line int, {SIGNATURE_SCHEMA}"
    )
    shard_counts_df = spark.sql(
        f"SELECT pmod(hash({_FREQUENT_TOKEN}), {NUM_SLOTS}) AS slot, 6L AS shards"
    )
    (packed,) = (
        build_packed_postings(signatures_df, shard_counts_df)
        .toArrow()
        .sort_by("bucket")
        .combine_chunks()
        .to_batches()
    )

    posting_counts = Counter()
    cell_counts_by_token = defaultdict(Counter)
    for bucket, postings in enumerate(unpack_postings(packed)):
        assert postings["cell"].to_pylist() == sorted(postings["cell"].to_pylist())
        for posting in postings.to_pylist():
            line_key = posting["doc"], posting["line"]
            size, prefix, sketch = signatures[line_key]
            assert (posting["size"], posting["sketch"]) == (
                size,
                np.int64(sketch).tobytes(),
            )
            posting_counts[line_key, posting["position"]] += 1
            cell_counts_by_token[prefix[posting["position"]]][
                bucket, posting["cell"]
            ] += 1

    assert posting_counts == Counter(
        (line_key, k)
        for line_key in signatures
        for k in range(len(signatures[line_key][1]))
    )
    shard_sizes = cell_counts_by_token.pop(_FREQUENT_TOKEN)
    assert len(shard_sizes) == 6
    assert max(shard_sizes.values()) < 150
    assert all(len(cells) == 1 for cells in cell_counts_by_token.values())
