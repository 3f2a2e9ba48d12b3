"""Incrementally update the search catalogue from a stream of crawled pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.text import content_hash
from pulsemill.operators.catalog import (
    CATALOG_SCHEMA,
    ENTRY_SCHEMA,
    build_catalog_entries,
    with_embedding,
)
from pulsemill.operators.embedding import WORD_ENCODER, Encoder
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.pages import (
    PARSED_SCHEMA,
    SectionRule,
    build_documents,
    describe_cards,
    get_latest_fetches,
    explode_cards,
    parse_pages,
)
from pulsemill.operators.records import lookup_records
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.versions import ChangeLog
from pulsemill.streaming.runner import start_stream


class CatalogRefresher:
    """Upserts each crawl's documents into a stored catalogue, regardless of page arrival order.

    Each page is parsed once and the result is persisted. A micro-batch rebuilds only the entries of cards
    whose listing, detail or external page it contains, and rewrites only the documents whose entries changed.
    This includes deleting an entry when a later fetch of a listing page no longer contains its card.
    """

    def __init__(
        self,
        base_catalog: DataFrame,
        folder: str,
        rules: Sequence[SectionRule],
        encoder: Encoder = WORD_ENCODER,
    ):
        spark = base_catalog.sparkSession
        self._stored = base_catalog
        self._folder = folder
        self._rules = rules
        self._encoder = encoder
        self._pages = ChangeLog(spark, f"{folder}/pages", PARSED_SCHEMA, ["fetch_id"])
        # A deleted entry is kept as a tombstone row with a null title.
        self._entries = ChangeLog(
            spark, f"{folder}/entries", ENTRY_SCHEMA, ["doc_key", "written_at"]
        )
        self._written = ChangeLog(
            spark,
            f"{folder}/written",
            f"{CATALOG_SCHEMA}, n_crawls bigint",
            ["doc_key"],
        )

    def start(self, fetches: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of fetches."""
        return start_stream(
            fetches.writeStream.foreachBatch(self.take_delivery), self._folder, interval
        )

    def catalog(self) -> DataFrame:
        """Return the current catalogue, with ``n_crawls``, the number of crawls that yielded each key."""
        upserted = self._written.read().filter(F.col("n_crawls") > 0)
        unchanged = self._stored.join(upserted, "doc_key", "left_anti")
        return upserted.unionByName(unchanged.withColumn("n_crawls", F.lit(0)))

    def take_delivery(self, fetches: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. This is idempotent, so it is safe to retry after a restart."""
        self._pages.put(parse_pages(fetches, self._rules), batch_id)
        changes = materialize(self._changed_entries(fetches, batch_id))
        self._entries.put(changes.drop("n_crawls"), batch_id)
        self._written.put(self._changed_documents(changes, batch_id), batch_id)

    def _changed_entries(self, fetches: DataFrame, batch_id: int) -> DataFrame:
        """Return the entries these fetches insert, update or delete, with ``n_crawls`` of 1, 0 or -1 respectively."""
        if batch_id:
            fetched_urls = materialize(fetches.select("crawl_at", "url").distinct())
            in_crawl_range = _build_crawl_time_filter(fetched_urls)
            pages = self._pages.rows(batch_id).filter(in_crawl_range("crawl_at"))
            titles = _find_affected_titles(pages, fetched_urls)
            documents = _build_documents_for_titles(pages, titles, self._rules)
            keys = titles.select(
                content_hash("title").alias("doc_key"),
                F.col("crawl_at").alias("written_at"),
            )
            existing = self._entries.read(
                batch_id - 1,
                lambda rows: _semi_join(
                    rows.filter(in_crawl_range("written_at")), keys
                ),
            )
        else:
            documents = build_documents(self._pages.read(batch_id), self._rules)
            existing = self._entries.read(batch_id - 1)
        rebuilt = build_catalog_entries(documents, self._rules, per_crawl=True)
        text_fields = F.struct("title", "uri", "content")
        previous = existing.select("doc_key", "written_at", text_fields.alias("before"))
        changed = rebuilt.join(previous, ["doc_key", "written_at"], "full").filter(
            ~text_fields.eqNullSafe(F.col("before"))
        )
        count_delta = F.isnotnull("title").cast("bigint") - F.isnotnull(
            "before.title"
        ).cast("bigint")
        return changed.select(*rebuilt.columns, count_delta.alias("n_crawls"))

    def _changed_documents(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest crawl's entry and the total crawl count for each changed key."""
        current = self._written.read(
            batch_id - 1, lambda rows: lookup_records(rows, "doc_key", changes)
        )
        candidates = changes.withColumn("is_fresh", F.lit(True))
        deleted_keys = changes.filter(F.isnull("title")).select("doc_key").distinct()
        if batch_id and not deleted_keys.isEmpty():
            # The current text of these keys may come from the deleted entry, so consider their full history.
            current = current.join(
                deleted_keys.withColumn("in_doubt", F.lit(True)), "doc_key", "left"
            )
            current = current.withColumn(
                "title", F.when(F.isnull("in_doubt"), F.col("title"))
            )
            history = self._entries.read(
                batch_id, lambda rows: lookup_records(rows, "doc_key", deleted_keys)
            )
            candidates = candidates.unionByName(history, allowMissingColumns=True)

        precedence = F.when(F.isnotnull("title"), F.struct("written_at", "is_fresh"))
        latest_entries = (
            candidates.unionByName(current, allowMissingColumns=True)
            .groupBy("doc_key")
            .agg(
                F.max_by(
                    F.struct("title", "uri", "content", "written_at"), precedence
                ).alias("entry"),
                F.sum("n_crawls").alias("n_crawls"),
            )
        )
        return with_embedding(
            latest_entries.select("doc_key", "entry.*", "n_crawls"), self._encoder
        )


def _build_crawl_time_filter(fetches: DataFrame) -> Callable[[str], Column]:
    """Return a predicate builder for the crawl time range of these fetches. Literal bounds enable file skipping."""
    bounds = fetches.agg(
        F.unix_micros(F.min("crawl_at")), F.unix_micros(F.max("crawl_at"))
    ).first()
    return lambda time_col: F.col(time_col).between(
        *(F.timestamp_micros(F.lit(micros)) for micros in bounds)
    )


def _find_affected_titles(pages: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    """Return ``(crawl_at, title)`` of the cards that appear on a fetched URL or link to one within two hops."""
    external_links = pages.select(
        "crawl_at",
        F.col("url").alias("uri"),
        F.explode(F.map_values("external_links")).alias("url"),
    )
    targets = materialize(
        _semi_join(external_links, fetched_urls)
        .select("crawl_at", "uri")
        .union(fetched_urls)
    )
    cards = explode_cards(pages)
    return materialize(
        _semi_join(cards, fetched_urls)
        .union(_semi_join(cards, targets))
        .select("crawl_at", "title")
        .distinct()
    )


def _build_documents_for_titles(
    pages: DataFrame, titles: DataFrame, rules: Sequence[SectionRule]
) -> DataFrame:
    """Return the rows of ``build_documents`` for these titles, shuffling only the pages they depend on."""
    cards = materialize(_semi_join(explode_cards(pages), titles))
    listings = _semi_join(
        pages.select("crawl_at", "url", "fetch_id"),
        cards.select("crawl_at", "url").distinct(),
    )
    current_cards = materialize(
        cards.join(get_latest_fetches(listings), "fetch_id", "left_semi")
    )
    details = materialize(
        _semi_join(
            pages,
            current_cards.select("crawl_at", F.col("uri").alias("url")).distinct(),
        )
    )
    external_links = details.select(
        "crawl_at", F.explode(F.map_values("external_links")).alias("url")
    ).distinct()
    return describe_cards(
        current_cards,
        materialize(
            get_latest_fetches(details.union(_semi_join(pages, external_links)))
        ),
        rules,
    )


def _semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_lookup(rows, keys_df, keys_df.columns, "left_semi").select(rows.columns)
