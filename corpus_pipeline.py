"""Build a training mix from raw documents: filter, deduplicate, decontaminate and sample.

Each stage takes the session, the previous stage's output, and the directory of corpus tables.
Every stage except the last preserves its input columns, regardless of their names. All stages
accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimyard.llm import line_dedup, mixing, quality, simhash
from claimyard.llm.decontamination import Decontaminator
from claimyard.llm.recipe import (
    MIX_BUDGET,
    MIX_MARGINS,
    build_quality_options,
    read_table,
    with_mix_features,
)
from claimyard.llm.support.storage import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_documents(docs, **build_quality_options(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left with no words, and recompute ``n_chars``.

    The first occurrence of each line is kept. Null and empty texts, rows with a null ID and
    exact duplicate rows pass through unchanged.
    """
    deduplicated_df = line_dedup.drop_repeated_lines(docs)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage. Null and empty texts are kept."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions, adding ``topic``, ``n_tokens``, ``rate`` and ``copy``.

    A null source, language or topic is treated as a separate group.
    """
    return mixing.sample_mix(with_mix_features(docs), MIX_MARGINS, MIX_BUDGET)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
