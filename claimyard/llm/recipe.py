"""Production settings shared by the built-in reports and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimyard.llm.abusive_words import WordLists, learn_word_lists
from claimyard.llm.mixing import TemperatureTarget, assign_keyword_topic, word_count
from claimyard.llm.quality import ABUSIVE_WORDS
from claimyard.sources.files import Folder

TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

# Downweight large sources, languages and topics in favour of small ones.
MIX_MARGINS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.8),
}
# At this fraction of the corpus token count, only very small groups need oversampling.
MIX_BUDGET = 0.6

# Smaller files are not worth a shuffle; larger ones already have multiple row groups.
_REPARTITION_FILE_SIZE_RANGE = range(2 << 20, 128 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables.

    A table with only a few medium-sized files is repartitioned across all cores, because such
    files often have a single row group and would each be processed by a single task.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    num_files = len(df.inputFiles())
    parallelism = spark.sparkContext.defaultParallelism
    if not 0 < 2 * num_files < parallelism:
        return df
    avg_file_bytes = Folder(spark, folder).size(f"{name}.parquet") // num_files
    return (
        df.repartition(parallelism)
        if avg_file_bytes in _REPARTITION_FILE_SIZE_RANGE
        else df
    )


def build_quality_options(spark: SparkSession, folder: str) -> dict[str, object]:
    """Build quality metric options, learning extra abusive words from ``labels`` if it exists."""
    word_lists = WordLists()
    if Folder(spark, folder).has("labels.parquet"):
        docs, labels = (
            read_table(spark, folder, name) for name in ("documents", "labels")
        )
        word_lists = learn_word_lists(docs, labels)
    return {
        "language_column": "lang",
        "abusive_words": ABUSIVE_WORDS | word_lists.abusive_words,
        "flagrant_words": word_lists.flagrant_words,
    }


def with_mix_features(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns used for mixing, both estimated from the text."""
    return docs.withColumns(
        {"topic": assign_keyword_topic("text"), "n_tokens": word_count("text")}
    )
