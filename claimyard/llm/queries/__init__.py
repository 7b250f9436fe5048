"""Built-in corpus reports. Each takes a SparkSession and a folder of corpus Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and, optionally, ``labels`` (doc_id, toxic). Reports that can be
expressed in plain SQL have a reference query in this directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from claimyard.llm import (
    html_text,
    licences,
    line_dedup,
    mixing,
    pii,
    quality,
    simhash,
    token_counts,
    warc,
)
from claimyard.llm.decontamination import Decontaminator
from claimyard.llm.identifiers import IDENTIFIER_KINDS
from claimyard.llm.recipe import (
    MIX_BUDGET,
    MIX_MARGINS,
    TOKEN_LIMIT,
    TOKENIZER,
    build_quality_options,
    read_table,
    with_mix_features,
)
from claimyard.llm.support.storage import materialise
from claimyard.sources.scratch import new_scratch_path


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB query for the report ``name``."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate lines from each document and report the earlier line each one matched.

    ``matches`` lists the removed lines as line:partner_doc:partner_line.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    matches_expr = (
        "transform(removed, r -> concat_ws(':', r.line, r.partner_doc, r.partner_line))"
    )
    return line_dedup.dedup_lines(docs).selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        f"array_join({matches_expr}, ',') AS matches",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read the records back, and report how each page was stored.

    For response records, size and digest are computed from the payload. Revisit records have no
    payload, so the referenced payload's size and digest are read from their headers.
    """
    pages = read_table(spark, folder, "pages")
    packages = warc.write_packages(pages, new_scratch_path(spark, "warc"))
    is_revisit = col("record_type") == "revisit"
    declared_size = col("http_headers")["content-length"].cast("bigint")
    declared_digest = substring_index(
        col("warc_headers")["warc-payload-digest"], ":", -1
    )
    return warc.read_records(warc.read_index(packages)).select(
        warc.page_id_of("record_id").alias("page_id"),
        when(is_revisit, declared_size)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of identifiers and revealing terms in each document as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.sanitise(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        size(filter_spans("term")).cast("bigint").alias("n_term"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    overlap_df = Decontaminator(read_table(spark, folder, "benchmark")).mark(docs)
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licences detected in each document and the ids of the matching sentences."""
    return licences.scan_licences(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "array_join(licences, ',') AS licences",
        "category",
        "array_join(sentence_ids, ',') AS sentence_ids",
    )


def _build_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    options = build_quality_options(spark, folder)
    return quality.write_quality_metrics(
        docs, new_scratch_path(spark, "ledger"), **options
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics, failed rules, and whether it passes the current policy."""
    metrics_df = _build_quality_metrics(spark, folder).withColumn(
        "base_failed", ~quality.MINIMAL_POLICY.keeps()
    )
    result_df = quality.apply_policy(metrics_df)
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading += ["base_failed", "kept"]
    return result_df.select(
        *leading, *(name for name in result_df.columns if name not in leading)
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many documents and words each quality rule removes under each policy version."""
    return quality.compute_ablations(_build_quality_metrics(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = html_text.extract_text(read_table(spark, folder, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, folder, "documents")
    counts_df = token_counts.count_tokens(docs, token_counts.Encoder(TOKENIZER))
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampling rate and number of sampled copies in the target mix."""
    features = with_mix_features(read_table(spark, folder, "documents"))
    projected_df = materialise(features.select("doc_id", *MIX_MARGINS, "n_tokens"))
    return mixing.with_sampling_rates(projected_df, MIX_MARGINS, MIX_BUDGET)
