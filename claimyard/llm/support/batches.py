"""Run Python functions over Arrow batches, in chunks small enough to bound worker memory."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimyard.llm.support.arrays import slice_by_weight
from claimyard.llm.support.columns import encode_utf8, with_struct_fields

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_SUMMARIES_PER_MERGE = 16

Summary = TypeVar("Summary")


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include the code of its class."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_chunks(texts: pa.Array, *extra_columns: pa.Array) -> Iterator[list[list]]:
    """Yield the columns as Python lists, in chunks of whole texts totalling about ``CHUNK_BYTES``."""
    row_bytes = pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
    for chunk in slice_by_weight(row_bytes, CHUNK_BYTES):
        yield [column[chunk].to_pylist() for column in (texts, *extra_columns)]


def annotate(
    df: DataFrame,
    batch_fn: Callable[..., Iterable[Sequence[Any]]],
    schema: str,
    text_column: str | Column,
    *extra_columns: str | Column,
) -> DataFrame:
    """Add the columns in the DDL ``schema`` without a shuffle. Only the inputs are sent to Python.

    ``batch_fn`` takes a list of UTF-8 texts and a list for each of ``extra_columns``, and returns
    one tuple per row.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def evaluate(*arrays):
        results = [
            pa.array(list(batch_fn(*chunk)), arrow_type)
            for chunk in iter_chunks(*arrays)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return with_struct_fields(
        df, arrow_udf(evaluate, struct_type)(encode_utf8(text_column), *extra_columns)
    )


def summarise(
    df: DataFrame,
    text_column: str,
    summarise_fn: Callable[[Iterator[list[bytes]]], Summary],
    merge_fn: Callable[[Iterator[Summary]], Summary],
) -> Summary:
    """Reduce all texts to one summary of bounded size.

    Each task aggregates its chunks of texts with ``summarise_fn``. The summaries are tree-reduced
    with ``merge_fn``, so each process receives only a few, regardless of the number of tasks.
    """

    def serialise(summary: Summary) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"summary": [zlib.compress(pickle.dumps(summary), 1)]})

    def deserialise(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
        for batch in batches:
            yield from (
                pickle.loads(zlib.decompress(blob.as_py())) for blob in batch["summary"]
            )

    def summarise_partition(batches):
        return serialise(
            summarise_fn(
                texts for batch in batches for (texts,) in iter_chunks(batch[0])
            )
        )

    def merge_partition(batches):
        return serialise(merge_fn(deserialise(batches)))

    texts = df.select(encode_utf8(text_column).alias("text"))
    summaries = texts.mapInArrow(summarise_partition, "summary binary")
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > _SUMMARIES_PER_MERGE:
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_partition, "summary binary"
        )
    return merge_fn(deserialise(summaries.toArrow().to_batches()))
