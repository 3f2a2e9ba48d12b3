"""Queries that run each operator with its production settings on a full table from a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.llm import recipe
from pulsemill.llm.decontamination import find_leaks
from pulsemill.llm.extraction.main_text import extract_main_text, fit_block_labeller
from pulsemill.llm.personal_data import PII_TYPES, detect_pii
from pulsemill.llm.repetition import score_repetition
from pulsemill.llm.simhash import find_near_duplicate_components
from pulsemill.llm.texts import word_count
from pulsemill.llm.token_files import read_token_files, write_token_files
from pulsemill.llm.url_rules import host_has_word, classify_urls, mine_url_rules
from pulsemill.llm.warc import read_archives, resolve_revisits, write_archives
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import materialize, new_work_folder
from pulsemill.sources.tables import load_table

# DuckDB SQL equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::TEXT AS bits,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    scored = score_repetition(_load_document_texts(spark, sf_dir))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return scored.select(
        "doc_id", *base_cols, "kept", "n_repeats", "covered_fraction", "longest_repeat"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the unobfuscated spans."""
    plain_spans = F.filter("spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(_load_document_texts(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files in id order, then read back each one's offset, token count and checksum."""
    folder = new_work_folder(spark, "tokens")
    write_token_files(
        load_table(spark, sf_dir, "documents"),
        folder,
        recipe.get_tokenizer_path(),
        recipe.EOS_TOKEN_ID,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, then read back each page's record metadata."""
    folder = new_work_folder(spark, "archives")
    write_archives(load_table(spark, sf_dir, "pages"), folder)
    records = resolve_revisits(
        materialize(read_archives(spark, folder, with_payloads=False).drop("url"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from labelled pages. A page is a bad example if it is toxic, is low quality, or has a blocked
    keyword in its host.
    """
    urls = load_table(spark, sf_dir, "pages").select("page_id", "url")
    examples = urls.join(
        load_table(spark, sf_dir, "labels"), F.col("page_id") == F.col("doc_id")
    )
    is_bad = (
        (F.col("toxic") == 1)
        | (F.col("quality") == 0)
        | host_has_word("url", recipe.BLOCKED_HOST_KEYWORDS)
    )
    mined_rules = mine_url_rules(examples, is_bad)
    classified = classify_urls(urls, mined_rules, recipe.STATIC_URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest LCS overlap."""
    return find_leaks(
        _load_document_texts(spark, sf_dir), load_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.lcs_share"), F.lit(0.0)).alias("lcs_share"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load_table(spark, sf_dir, "pages")
    extracted = extract_main_text(
        ensure_min_partitions(pages), fit_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first position."""
    doc_sizes = load_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    plan = recipe.plan_corpus_mix(materialize(doc_sizes), "size")
    ordered = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicate_components(_load_document_texts(spark, sf_dir))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _load_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(
        load_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
