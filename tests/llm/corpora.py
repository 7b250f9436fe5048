"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = (
    "_key a.b cell count doc draw drawn findings found key line masked row turn variant cleaned"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\n\nÉcole ÉCOLE école x İi ß 😀😀 é\n\n",
    "a\x00b \x1c\x1f c d\u0085e　f",
    "漢字だけの文章で、空白がありません。",
    "x" * 70_000,
]

_SCHEMA = pa.schema(
    zip(COLUMNS, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])
)
_SYLLABLES = "ba ce di fo gu ha ki lo mu ne pi ra so tu ve wa".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate synthetic text in which about a quarter of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(words))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame with the documents schema from (doc_id, text[, lang[, source]]) tuples."""
    table = pa.Table.from_pylist([dict(zip(COLUMNS, row)) for row in rows], _SCHEMA)
    return spark.createDataFrame(table).coalesce(num_partitions)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents(spark, enumerate(texts))


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns])
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    """Assert that the collected rows retain the values set by :func:`with_colliding_columns`."""
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert len(set(rows[0].__fields__)) == len(rows[0])
