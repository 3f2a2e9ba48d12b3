"""Build and search a document catalogue from crawled portal pages."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import PORTAL_RULES
from pulsemill.functions.text import content_hash
from pulsemill.operators.catalog import (
    CATALOG_SCHEMA,
    build_catalog_entries,
    encoder_report,
    is_stale,
    reembed_stale,
    upsert_documents,
)
from pulsemill.operators.embedding import WORD_ENCODER, Encoder, embed_text
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.pages import (
    FETCH_SCHEMA,
    SectionRule,
    build_documents,
    parse_pages,
)
from pulsemill.operators.similarity.cells import IndexSettings
from pulsemill.operators.similarity.matching import HitCriteria
from pulsemill.operators.similarity.search import (
    DEFAULT_INDEX_SETTINGS,
    DEFAULT_RECALL,
    approximate_search,
    semantic_search,
)
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import is_parquet_path, read_table, stream_table
from pulsemill.sources.versions import VersionStore, read_latest_version
from pulsemill.streaming.catalog import CatalogRefresher

logger = logging.getLogger(__name__)


def run_catalog_ingest(
    spark: SparkSession,
    pages_path: str,
    catalog_folder: str,
    initial_catalog: str | None = None,
    rules: Sequence[SectionRule] = PORTAL_RULES,
    encoder: Encoder = WORD_ENCODER,
) -> DataFrame:
    """Upsert documents from crawled pages into the catalogue and write the result as a new version.

    If the catalogue does not exist, it is created and seeded from the ``initial_catalog`` table, if given.
    Returns the new version, whose ``action`` column records the upsert outcome for each document.
    """
    version_store = _get_catalog_versions(spark, catalog_folder)
    catalog = read_latest_version(
        spark,
        catalog_folder if version_store.newest() >= 0 else initial_catalog,
        CATALOG_SCHEMA,
    )
    documents = build_documents(
        parse_pages(read_table(spark, pages_path), rules), rules
    )
    return version_store.add(
        upsert_documents(catalog, build_catalog_entries(documents, rules), encoder)
    )


def run_catalog_reembed(
    spark: SparkSession, catalog_folder: str, encoder: Encoder = WORD_ENCODER
) -> DataFrame:
    """Re-embed only the catalogue documents whose embedding is missing or came from a different encoder.

    Counts of documents per encoder and of missing embeddings are logged and added to the folder's
    ``encoder_reports``. Returns the catalogue with a ``was_stale`` flag; if nothing is stale, no version is added.
    """
    version_store = _get_catalog_versions(spark, catalog_folder)
    catalog = read_latest_version(spark, version_store.newest_path(), CATALOG_SCHEMA)
    report = (
        VersionStore(spark, f"{catalog_folder}/encoder_reports")
        .add(encoder_report(catalog))
        .collect()
    )
    logger.info("documents by encoder: %s", report)
    if all(
        row.encoder_id == encoder.name and not row.n_without_vector for row in report
    ):
        return catalog.withColumn("was_stale", F.lit(False))
    return version_store.add(reembed_stale(catalog, encoder))


def run_catalog_refresh(
    spark: SparkSession,
    pages_path: str,
    state_folder: str,
    initial_catalog: str | None = None,
    interval: str | None = None,
    rules: Sequence[SectionRule] = PORTAL_RULES,
    encoder: Encoder = WORD_ENCODER,
) -> DataFrame:
    """Update the catalogue from a stream of crawled pages, and return it once the stream stops."""
    refresher = CatalogRefresher(
        read_latest_version(spark, initial_catalog, CATALOG_SCHEMA),
        state_folder,
        rules,
        encoder,
    )
    refresher.start(
        stream_table(spark, pages_path, FETCH_SCHEMA), interval
    ).awaitTermination()
    return refresher.catalog()


def run_vector_search(
    spark: SparkSession,
    searches_path: str,
    catalog_path: str,
    hits: int = 5,
    min_certainty: float = 0.7,
    approximate: bool = False,
    index: IndexSettings = DEFAULT_INDEX_SETTINGS,
) -> DataFrame:
    """Find the nearest catalogue documents to each search's ``query_vector``, using their stored embeddings.

    Raises ``ValueError`` if the catalogue mixes encoders, since a query could then match only part of it.
    """
    searches = read_table(spark, searches_path)
    catalog = read_latest_version(spark, catalog_path, CATALOG_SCHEMA)
    if len(encoders := encoder_report(catalog).filter("n_embedded > 0").take(2)) > 1:
        raise ValueError(
            f"the catalogue mixes the encoders {[row.encoder_id for row in encoders]}; re-embed it first"
        )
    search_fn = approximate_search if approximate else semantic_search
    return search_fn(
        searches, catalog, HitCriteria(hits, min_certainty), settings=index
    )


def run_text_search(
    spark: SparkSession,
    searches_path: str,
    catalog_path: str,
    hits: int = 5,
    min_certainty: float = 0.7,
    approximate: bool = False,
    index: IndexSettings = DEFAULT_INDEX_SETTINGS,
    encoder: Encoder = WORD_ENCODER,
) -> DataFrame:
    """Find the nearest catalogue documents to each search's ``query_text``, using their stored embeddings.

    Only the distinct query texts are embedded, so stale catalogue documents raise ``ValueError``. Results are padded
    with hits below ``min_certainty``, which have ``is_certain`` set to false. With the default encoder, a certainty
    near 0.5 means there are no words in common, and a query with no words returns no hits.
    """
    catalog = read_latest_version(spark, catalog_path, CATALOG_SCHEMA)
    if not catalog.filter(is_stale(encoder)).isEmpty():
        raise ValueError(
            f"some documents have no vector of the encoder {encoder.name}; re-embed the catalogue first"
        )
    searches = read_table(spark, searches_path).withColumn(
        "text_key", content_hash("query_text")
    )
    query_texts_df = searches.select(
        F.col("text_key").alias("search_id"), "query_text"
    ).distinct()
    query_vectors_df = materialize(
        query_texts_df.select(
            "search_id", embed_text(["query_text"], encoder).alias("query_vector")
        )
    )
    hits_df = semantic_search(
        query_vectors_df,
        catalog,
        HitCriteria(hits, 0.0),
        DEFAULT_RECALL if approximate else None,
        index,
    )
    hits_by_text_df = materialize(hits_df.withColumnRenamed("search_id", "text_key"))
    results_df = join_lookup(
        searches.select("search_id", "text_key"), hits_by_text_df, ["text_key"], "inner"
    ).drop("text_key")
    return results_df.withColumn("is_certain", F.col("certainty") >= min_certainty)


def _get_catalog_versions(spark: SparkSession, folder: str) -> VersionStore:
    if is_parquet_path(folder):
        raise ValueError(
            "the catalogue is a folder of versions; pass a plain table to the ingest as initial_catalog"
        )
    return VersionStore(spark, folder)
