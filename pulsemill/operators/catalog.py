"""The search catalog: one document per title, each with an embedding and the name of its encoder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.text import content_hash
from pulsemill.functions.vectors import vocabulary_position
from pulsemill.operators.embedding import WORD_ENCODER, Encoder, embed_text
from pulsemill.operators.pages import SectionRule
from pulsemill.operators.ranking import latest_per_key
from pulsemill.runtime.workspace import materialize

ENTRY_SCHEMA = (
    "doc_key string, title string, uri string, content string, written_at timestamp"
)
# Tables without an encoder_id column read it as null, meaning the encoder is unknown.
CATALOG_SCHEMA = f"{ENTRY_SCHEMA}, encoder_id string, embedding array<float>"


def build_catalog_entries(
    documents: DataFrame, rules: Sequence[SectionRule], per_crawl: bool = False
) -> DataFrame:
    """Deduplicate the output of ``build_documents`` by title, keeping the latest row overall or per crawl.

    Rows are ordered by crawl time, section order in ``rules``, listing fetch and card number. Returns
    ``(doc_key, title, uri, content, written_at)``, where ``written_at`` is the crawl time.
    """
    section_order = vocabulary_position(
        "site_section", [rule.section for rule in rules]
    )
    keyed_df = documents.withColumn("doc_key", content_hash("title"))
    keys = ["doc_key", "crawl_at"] if per_crawl else ["doc_key"]
    latest_df = latest_per_key(
        keyed_df, keys, ["crawl_at", section_order, "fetch_id", "card_no"]
    )
    return latest_df.select(
        "doc_key", "title", "uri", "content", F.col("crawl_at").alias("written_at")
    )


def with_embedding(entries: DataFrame, encoder: Encoder = WORD_ENCODER) -> DataFrame:
    """Compute ``embedding`` from the title and content, and set ``encoder_id``."""
    embedding = embed_text(["title", "content"], encoder)
    return entries.withColumns(
        {"encoder_id": F.lit(encoder.name), "embedding": embedding}
    )


def is_stale(encoder: Encoder) -> Column:
    """Return a predicate matching documents whose embedding is missing or from a different encoder."""
    return ~F.col("encoder_id").eqNullSafe(encoder.name) | F.isnull("embedding")


def reembed_stale(catalog: DataFrame, encoder: Encoder = WORD_ENCODER) -> DataFrame:
    """Re-embed stale documents and add ``was_stale``. Up-to-date documents skip the encoder."""
    flagged_df = catalog.withColumn("was_stale", is_stale(encoder))
    return flagged_df.filter(~F.col("was_stale")).unionByName(
        with_embedding(flagged_df.filter("was_stale"), encoder)
    )


def encoder_report(catalog: DataFrame) -> DataFrame:
    """Count documents with and without an embedding, as ``(encoder_id, n_embedded, n_without_vector)``."""
    return catalog.groupBy("encoder_id").agg(
        F.count("embedding").alias("n_embedded"),
        F.count_if(F.isnull("embedding")).alias("n_without_vector"),
    )


def upsert_documents(
    catalog: DataFrame, entries: DataFrame, encoder: Encoder = WORD_ENCODER
) -> DataFrame:
    """Upsert ``build_catalog_entries`` output into the catalog and add ``action``: inserted, updated or kept.

    An entry fully replaces the matching document and is re-embedded. Nothing is deleted, and unmatched
    documents keep their embeddings. Each side joins only to the other's keys, and embedding runs last,
    so the entries keep the partitioning from ``build_catalog_entries`` and no new embedding is shuffled.
    """
    existing_keys_df = catalog.select("doc_key", F.lit("updated").alias("action"))
    upserts_df = materialize(
        entries.join(existing_keys_df, "doc_key", "left").fillna({"action": "inserted"})
    )
    unchanged_df = catalog.join(upserts_df, "doc_key", "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged_df.unionByName(
        with_embedding(upserts_df, encoder).select(unchanged_df.columns)
    )
