"""Tests for the portal and search log queries whose expected results cannot be expressed in SQL."""

import re

import numpy as np
import pytest

from pulsemill.jobs.portal import (
    run_catalog_ingest,
    run_catalog_reembed,
    run_text_search,
    run_vector_search,
)
from pulsemill.jobs.search_log import run_log_merge
from pulsemill.operators.clicks import LOG_SCHEMA, click_metrics
from pulsemill.operators.embedding import WORD_ENCODER
from pulsemill.plans.clicks import queries as clicks
from pulsemill.plans.portal import queries as portal
from tests.helpers import plain
from tests.helpers.tables import (
    assert_same_rows,
    to_pandas,
    read_parquet_records,
    create_df,
    collect_tuples,
)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_parquet_records(data_dir, "portal_pages")


@pytest.fixture(scope="module")
def catalog(data_dir, fetches):
    return plain.catalog(read_parquet_records(data_dir, "catalog_docs"), fetches)


@pytest.fixture(scope="module")
def replayed(data_dir):
    return plain.replay_calls(
        read_parquet_records(data_dir, "search_log"),
        read_parquet_records(data_dir, "search_log_calls"),
    )


def words(*texts):
    return set(re.findall(r"[^\W_]+", " ".join(texts).lower()))


def test_listing_links(spark, data_dir, fetches):
    listings = [fetch for fetch in fetches if fetch["page_kind"] == "listing"]
    expected = [
        (f["fetch_id"], n, f["site_section"], *card)
        for f in listings
        for n, card in enumerate(plain.cards(f), 1)
    ]
    assert_same_rows(portal.listing_links(spark, data_dir), expected)


def test_page_descriptions(spark, data_dir, fetches):
    pages = [fetch for fetch in fetches if fetch["page_kind"] in ("detail", "external")]
    expected = [
        (page["fetch_id"], page["url"], plain.description(page)) for page in pages
    ]
    assert_same_rows(portal.page_descriptions(spark, data_dir), expected)


def test_crawl_documents(spark, data_dir, fetches):
    assert_same_rows(
        portal.crawl_documents(spark, data_dir), plain.crawl_documents(fetches)
    )


def test_documents_with_shared_words_have_higher_cosine_similarity(spark, data_dir):
    rows = to_pandas(portal.crawl_document_embeddings(spark, data_dir))
    assert (
        rows.vector.map(tuple).groupby([rows.title, rows.content]).nunique().max() == 1
    )
    rows = rows.drop_duplicates(["title", "content"])
    vectors = np.stack(rows.vector)
    vocabularies = list(map(words, rows.title, rows.content))
    jaccard = np.array(
        [[len(a & b) / len(a | b) for b in vocabularies] for a in vocabularies]
    )
    cosines = vectors @ vectors.T
    assert (
        cosines[(jaccard >= 0.25) & (jaccard < 1)].mean()
        > cosines[jaccard == 0].mean() + 0.3
    )


def test_catalog_ingest_and_refresh(spark, data_dir, catalog):
    existing_keys = {
        document["doc_key"]
        for document in read_parquet_records(data_dir, "catalog_docs")
    }
    expected = [
        (
            *row,
            (
                "kept"
                if not n_crawls
                else "updated" if row[0] in existing_keys else "inserted"
            ),
        )
        for *row, n_crawls in catalog
    ]
    assert_same_rows(portal.catalog_ingest(spark, data_dir), expected)
    assert_same_rows(portal.catalog_hourly_refresh(spark, data_dir), catalog)


def test_ingest_creates_catalog_and_is_idempotent(spark, small_data_dir, tmp_path):
    paths = (f"{small_data_dir}/portal_pages.parquet", str(tmp_path / "catalog"))
    first_run = collect_tuples(run_catalog_ingest(spark, *paths))
    assert {action for *_, action in first_run} == {"inserted"}
    assert_same_rows(
        run_catalog_ingest(spark, *paths),
        [(*document, "updated") for *document, _ in first_run],
        tolerance=0,
    )


def test_reembedding_leaves_all_documents_on_current_encoder(spark, data_dir, catalog):
    rows = to_pandas(portal.catalog_reembed(spark, data_dir))
    assert dict(zip(rows.doc_key, rows.was_stale, strict=True)) == {
        key: not n_crawls for key, *_, n_crawls in catalog
    }
    assert set(rows.encoder_id) == {WORD_ENCODER.name}
    assert np.allclose(
        np.stack(rows.embedding),
        WORD_ENCODER.load()(rows.title + " " + rows.content),
        atol=1e-6,
    )


def test_searches_reject_mixed_encoders_and_reuse_stored_embeddings(
    spark, small_data_dir, tmp_path
):
    catalog_dir = str(tmp_path / "catalog")
    requests_path = str(tmp_path / "searches")
    paths = (
        f"{small_data_dir}/portal_pages.parquet",
        catalog_dir,
        f"{small_data_dir}/catalog_docs.parquet",
    )
    document = (
        run_catalog_ingest(spark, *paths)
        .where("action = 'inserted'")
        .orderBy("doc_key")
        .first()
    )
    text = f"{document.title}: {document.content}"
    requests = [(search_id, text, document.embedding) for search_id in range(3)]
    create_df(
        spark,
        "search_id bigint, query_text string, query_vector array<float>",
        requests,
    ).write.parquet(requests_path)
    for search in (run_vector_search, run_text_search):
        with pytest.raises(ValueError, match="re-embed"):
            search(spark, requests_path, catalog_dir)

    run_catalog_reembed(spark, catalog_dir)
    query_only_encoder = WORD_ENCODER._replace(
        load=lambda: lambda texts: [{text: document.embedding}[t] for t in texts]
    )
    assert (
        run_catalog_reembed(spark, catalog_dir, query_only_encoder)
        .where("was_stale")
        .isEmpty()
    )
    assert not (tmp_path / "catalog" / "version=2").exists()
    for hits in (
        run_vector_search(spark, requests_path, catalog_dir),
        run_text_search(
            spark, requests_path, catalog_dir, encoder=query_only_encoder
        ).where("is_certain"),
        run_text_search(
            spark,
            requests_path,
            catalog_dir,
            approximate=True,
            encoder=query_only_encoder,
        ),
    ):
        top_hits = hits.where("rank = 1").select("search_id", "doc_key")
        assert_same_rows(
            top_hits, [(search_id, document.doc_key) for search_id in range(3)]
        )


def test_approximate_search_recall_is_at_least_90_percent(spark, data_dir):
    exact_hits = to_pandas(portal.semantic_search(spark, data_dir))
    min_certainty = exact_hits.groupby("search_id").certainty.min()
    approx_results = collect_tuples(portal.semantic_search_approx(spark, data_dir))
    assert len(approx_results) == len(read_parquet_records(data_dir, "search_requests"))
    assert sum(
        c >= min_certainty[search_id]
        for search_id, _, certainties in approx_results
        for c in certainties
    ) >= 0.9 * len(exact_hits)


def test_text_search_top_hit_contains_a_query_term(spark, data_dir, catalog):
    document_terms = {
        key: words(title, content) for key, title, _, content, *_ in catalog
    }
    query_terms = {
        row["search_id"]: words(row["query_text"])
        for row in read_parquet_records(data_dir, "search_requests")
    }
    hits = to_pandas(portal.portal_text_search(spark, data_dir))
    assert hits.groupby("search_id").doc_key.nunique().to_dict() == {
        key: 5 for key, terms in query_terms.items() if terms
    }
    assert (hits.is_certain == (hits.certainty >= 0.7)).all()
    vocabulary = set().union(*document_terms.values())
    top_hits = hits[hits["rank"] == 1].itertuples()
    answerable = [hit for hit in top_hits if query_terms[hit.search_id] & vocabulary]
    assert (
        np.mean(
            [
                bool(query_terms[hit.search_id] & document_terms[hit.doc_key])
                for hit in answerable
            ]
        )
        > 0.95
    )


def test_call_outcomes(spark, data_dir, replayed):
    assert_same_rows(
        clicks.search_call_outcomes(spark, data_dir).select("call_id", "outcome"),
        replayed[1].items(),
    )


def test_log_merge_reports_unapplied_calls_and_is_idempotent(
    spark, data_dir, replayed, tmp_path
):
    expected_log, outcomes = replayed
    for _ in range(2):
        result = run_log_merge(
            spark,
            f"{data_dir}/search_log.parquet",
            f"{data_dir}/search_log_calls.parquet",
            str(tmp_path),
        )
        assert_same_rows(result, expected_log)
    for name, report_outcomes in {
        "invalid": ["invalid"],
        "not_applied": ["empty", "exists", "not_found"],
    }.items():
        report_df = spark.read.parquet(f"{tmp_path}/{name}/version=1").select("call_id")
        assert_same_rows(
            report_df,
            [
                (call_id,)
                for call_id, outcome in outcomes.items()
                if outcome in report_outcomes
            ],
        )


def test_streaming_click_metrics_match_batch(spark, data_dir, replayed):
    assert collect_tuples(
        clicks.stream_click_metrics(spark, data_dir)
    ) == collect_tuples(click_metrics(create_df(spark, LOG_SCHEMA, replayed[0])))
