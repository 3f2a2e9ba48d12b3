"""Queries over ``portal_pages`` (crawled pages), ``catalog_docs`` (the catalogue) and ``search_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemill.declarations import PORTAL_RULES
from pulsemill.jobs.portal import (
    run_catalog_ingest,
    run_catalog_reembed,
    run_catalog_refresh,
    run_text_search,
    run_vector_search,
)
from pulsemill.operators import pages
from pulsemill.operators.embedding import embed_text
from pulsemill.operators.profiling import vector_mean
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, table_path


def _ingest_catalog(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return run_catalog_ingest(
        spark,
        table_path(data_dir, "portal_pages"),
        folder,
        table_path(data_dir, "catalog_docs"),
    )


def _get_search_and_catalog_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "search_requests"), table_path(data_dir, "catalog_docs")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and link of every card on the listing pages."""
    links = pages.extract_links(
        load_table(spark, data_dir, "portal_pages"), PORTAL_RULES
    )
    return links.select("fetch_id", "card_no", "site_section", "title", "uri")


def page_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description of every detail page and the text of every external page."""
    return pages.extract_content(
        load_table(spark, data_dir, "portal_pages"), PORTAL_RULES
    )


def crawl_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per card from its description, falling back to the merchant's site and then its title."""
    parsed = pages.parse_pages(
        load_table(spark, data_dir, "portal_pages"), PORTAL_RULES
    )
    documents = pages.build_documents(parsed, PORTAL_RULES)
    return documents.select(
        "fetch_id", "card_no", "crawl_at", "title", "uri", "content", "content_source"
    )


def crawl_document_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the title and content of every crawled document."""
    vector = embed_text(["title", "content"]).alias("vector")
    return crawl_documents(spark, data_dir).select(
        "fetch_id", "card_no", "title", "content", vector
    )


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled documents into the catalogue by title."""
    return _ingest_catalog(spark, data_dir, new_work_folder(spark, "catalog")).drop(
        "encoder_id", "embedding"
    )


def catalog_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same catalogue as ``catalog_ingest`` by reading the crawls as a stream."""
    pages_path = table_path(data_dir, "portal_pages")
    catalog_path = table_path(data_dir, "catalog_docs")
    refreshed = run_catalog_refresh(
        spark, pages_path, new_work_folder(spark, "catalog_refresh"), catalog_path
    )
    return refreshed.drop("encoder_id", "embedding")


def catalog_reembed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages, then re-embed documents whose embedding is missing or from an external encoder."""
    folder = new_work_folder(spark, "catalog")
    _ingest_catalog(spark, data_dir, folder)
    columns = [
        "doc_key",
        "title",
        "uri",
        "content",
        "written_at",
        "was_stale",
        "encoder_id",
        "embedding",
    ]
    return run_catalog_reembed(spark, folder).select(columns)


def catalog_mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of the catalogue's embeddings."""
    return vector_mean(load_table(spark, data_dir, "catalog_docs"), "embedding")


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's exact five nearest documents with a certainty of at least 0.7."""
    return run_vector_search(spark, *_get_search_and_catalog_paths(data_dir))


def semantic_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``semantic_search`` with high recall, scanning a small fraction of the catalogue per search."""
    return run_vector_search(
        spark, *_get_search_and_catalog_paths(data_dir), approximate=True
    )


def portal_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages, re-embed the catalogue into a single vector space, and run every text query against it."""
    folder = new_work_folder(spark, "catalog")
    _ingest_catalog(spark, data_dir, folder)
    run_catalog_reembed(spark, folder)
    return run_text_search(spark, table_path(data_dir, "search_requests"), folder)
