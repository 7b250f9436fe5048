"""Learn the word list for the ``abusive`` quality rule from labelled documents.

A static list covers only one language. Learning the words that distinguish toxic from clean examples
covers every language in the corpus, and the result is still a plain list to review and edit.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    when,
    xxhash64,
)

from claimyard.llm.quality import STEM_WILDCARD, bare_word, list_entries
from claimyard.llm.support.batches import annotate
from claimyard.llm.support.storage import materialise_with_metric


class WordLists(NamedTuple):
    """Words and stems that indicate toxicity, and the subset that never occurs in clean examples."""

    abusive_words: frozenset[str] = frozenset()
    flagrant_words: frozenset[str] = frozenset()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample up to ``examples_per_class`` IDs per class by hash and return ``text`` and ``toxic``."""
    doc_labels_df = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic_df, clean_df = (
        doc_labels_df.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_df = broadcast(toxic_df.union(clean_df))
    return (
        docs.select("doc_id", "text").join(sampled_df, "doc_id").select("text", "toxic")
    )


def _extract_word_contexts(text: bytes, toxic: bool) -> list[tuple[str, int | None]]:
    """Return (word, context hash) for each distinct word. The hash is None for clean text."""
    words = text.split()
    position_by_word = dict(zip(map(bare_word, words), range(len(words))))

    def hash_context(pos: int) -> int | None:
        return crc32(b" ".join(words[max(pos - 1, 0) : pos + 2])) if toxic else None

    return [
        (word.decode(errors="replace"), hash_context(pos))
        for word, pos in position_by_word.items()
        if word
    ]


def learn_word_lists(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 5000,
    max_words: int = 2000,
    min_contexts: int = 3,
    min_ratio: float = 15,
) -> WordLists:
    """Learn words that indicate toxicity from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The list is fitted on the documents of at most ``examples_per_class`` IDs per class. A word is
    selected if its relative frequency in toxic examples is at least ``min_ratio`` times that in clean
    examples. Toxic occurrences count once per distinct context, and ``min_contexts`` are required, so
    duplicates of one text cannot add its harmless words to the list. Up to ``max_words`` entries are
    returned, ranked with whole words before stems and then by context count.

    A stem aggregates the counts of all its word forms, which may be too rare individually. It must
    meet the same ratio, with forms from at least ``min_contexts`` distinct toxic texts.

    Rows with a null ID or label are ignored, and an ID with conflicting labels is treated as toxic.
    Null and empty texts contribute no words. The lists are empty if either class has no examples.
    """
    class_counts = expr("struct(count_if(toxic), count_if(NOT toxic))")
    examples_df, (n_toxic, n_clean) = materialise_with_metric(
        _sample_examples(docs, labels, examples_per_class), class_counts
    )
    if not n_toxic or not n_clean:
        return WordLists()

    def extract_contexts(texts: list[bytes], toxic_flags: list[bool]):
        return zip(map(_extract_word_contexts, texts, toxic_flags))

    def generate_entries(words: list[bytes]):
        return zip(map(list_entries, words))

    contexts_schema = "uses array<struct<word: string, wording: bigint>>"
    word_stats_df = (
        annotate(examples_df, extract_contexts, contexts_schema, "text", "toxic")
        .select(expr("if(toxic, xxhash64(text), NULL) AS source"), inline("uses"))
        .groupBy("word")
        .agg(
            count_distinct("wording").alias("wordings"),
            count_if(isnull("wording")).alias("clean_uses"),
            F.min("source").alias("source"),
        )
    )
    is_stem = col("entry").endswith(STEM_WILDCARD)
    top_entries = (
        annotate(word_stats_df, generate_entries, "entries array<string>", "word")
        .withColumn("entry", explode("entries"))
        .groupBy("entry")
        .agg(
            *(F.sum(name).alias(name) for name in ("wordings", "clean_uses")),
            count_distinct("source").alias("sources"),
        )
        .filter(
            when(is_stem, col("sources")).otherwise(col("wordings")) >= min_contexts
        )
        # Add-one smoothing avoids overrating words that are absent from the clean sample by chance.
        .filter(
            col("wordings") / n_toxic >= min_ratio * (col("clean_uses") + 1) / n_clean
        )
        .orderBy(is_stem, desc("wordings"), "entry")
        .limit(max_words)
        .collect()
    )
    flagrant_words = frozenset(row.entry for row in top_entries if not row.clean_uses)
    return WordLists(frozenset(row.entry for row in top_entries), flagrant_words)


def learn_abusive_words(
    docs: DataFrame, labels: DataFrame, **options
) -> frozenset[str]:
    """Call :func:`learn_word_lists` with ``options`` and return only ``abusive_words``."""
    return learn_word_lists(docs, labels, **options).abusive_words
