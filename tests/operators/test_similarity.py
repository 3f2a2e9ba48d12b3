"""Tests for exact and approximate vector search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pulsemill.operators.similarity import cells
from pulsemill.operators.similarity.matching import HitCriteria, DocumentBlock
from pulsemill.operators.similarity.search import approximate_search, semantic_search
from pulsemill.runtime.batches import from_matrix
from tests.helpers import plain
from tests.helpers.tables import NAN, assert_same_rows, create_df, collect_tuples

INVALID_VECTORS = [None, [], [0.0] * 8, [NAN] + [1.0] * 7, [None] + [1.0] * 7]


def make_clustered_vectors(count, seed):
    centroids = np.random.default_rng(0).normal(size=(12, 8))
    rng = np.random.default_rng(seed)
    return (
        (centroids[rng.integers(0, 12, count)] + rng.normal(0, 0.3, (count, 8)))
        .astype(np.float32)
        .tolist()
    )


@pytest.fixture(scope="module")
def vectors():
    """Query and document vectors. A third of each set is one repeated vector; some are invalid or differ in dimension."""
    repeated = make_clustered_vectors(1, seed=1)
    queries = (
        make_clustered_vectors(80, seed=2)
        + repeated * 40
        + INVALID_VECTORS
        + [[1.0, 0.0], [1.0, 1.0, 1.0]]
    )
    documents = (
        make_clustered_vectors(200, seed=3)
        + repeated * 99
        + [[2 * x for x in repeated[0]]]
        + INVALID_VECTORS
        + [[3.0, 1.0], [-1.0, 0.0]]
    )
    return list(enumerate(queries)), [
        (f"doc-{n * 7 % 1000}", vector) for n, vector in enumerate(documents)
    ]


@pytest.fixture(scope="module")
def tables(spark, vectors):
    catalog_df = create_df(
        spark, "doc_key string, embedding array<float>", vectors[1]
    ).selectExpr("*", "'t' title", "'u' uri")
    return (
        create_df(spark, "search_id bigint, query_vector array<float>", vectors[0]),
        catalog_df,
    )


@pytest.mark.parametrize(
    "cut",
    [
        HitCriteria(),
        HitCriteria(k=2, min_certainty=0.99),
        HitCriteria(k=400, min_certainty=0),
    ],
)
def test_exact_search_matches_brute_force_on_small_catalog(tables, vectors, cut):
    assert_same_rows(
        semantic_search(*tables, cut).drop("title", "uri"),
        plain.nearest_documents(*vectors, *cut),
    )


def test_exact_search_matches_brute_force_on_indexed_catalog(
    tables, vectors, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr(cells, "TILE_ROWS", 16)
    assert_same_rows(
        semantic_search(*tables).drop("title", "uri"), plain.nearest_documents(*vectors)
    )


def test_exact_search_matches_brute_force_when_no_cell_can_be_pruned(
    spark, nothing_fits_broadcast, monkeypatch
):
    monkeypatch.setattr(cells, "TILE_VALUES", 32 * 25)
    random_vectors = (
        np.random.default_rng(6).normal(size=(360, 32)).astype(np.float32).tolist()
    )
    queries = list(enumerate(random_vectors[:60]))
    documents = [(f"doc-{n}", vector) for n, vector in enumerate(random_vectors[60:])]
    searches_df = create_df(
        spark, "search_id bigint, query_vector array<float>", queries
    )
    catalog_df = create_df(
        spark, "doc_key string, embedding array<float>", documents
    ).selectExpr("*", "'t' title", "'u' uri")
    hits_df = semantic_search(searches_df, catalog_df, HitCriteria(5, 0.0)).drop(
        "title", "uri"
    )
    assert_same_rows(hits_df, plain.nearest_documents(queries, documents, 5, 0.0))


@pytest.mark.parametrize(("n_queries", "n_documents"), [(20_000, 500), (500, 20_000)])
def test_matching_high_dimensional_vectors_has_bounded_memory_overhead(
    n_queries, n_documents
):
    embeddings = from_matrix(
        np.random.default_rng(7).standard_normal((20_000, 384), np.float32)
    )
    queries = pa.table(
        {"query": np.arange(n_queries), "vector": embeddings[:n_queries]}
    )
    documents = pa.record_batch(
        {"document": np.arange(n_documents), "vector": embeddings[:n_documents]}
    )
    tracemalloc.start()
    try:
        hits = DocumentBlock(documents, HitCriteria(5, 0.0)).hits(queries)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits.num_rows == 5 * n_queries and hits["document"][
        :2500:5
    ].to_pylist() == list(range(500))
    assert peak_bytes < 3 * embeddings.nbytes


def test_index_prunes_most_cells_for_clustered_vectors(spark):
    index = cells.CellIndex.build(
        create_df(
            spark,
            "document int, vector array<float>",
            enumerate(make_clustered_vectors(400, 4)),
        ),
        400,
        cells.IndexSettings(),
    )
    queries_df = create_df(
        spark,
        "vector array<float>, wanted double",
        [(vector, 0.95) for vector in make_clustered_vectors(50, 5)],
    )
    probe_counts = [
        len(row[0])
        for row in queries_df.select(index.reachable_cells(queries_df.wanted)).collect()
    ]
    assert index.sizes.sum() == 400
    assert np.mean(probe_counts) < len(index.centres) / 2


def test_approximate_search_returns_one_row_per_query_with_high_recall(tables, vectors):
    exact_hits = {
        (search_id, key): certainty
        for search_id, _, key, certainty in plain.nearest_documents(*vectors)
    }
    all_hits = {
        (search_id, key): certainty
        for search_id, _, key, certainty in plain.nearest_documents(*vectors, k=999)
    }
    results = sorted(collect_tuples(approximate_search(*tables)))
    assert [search_id for search_id, *_ in results] == [
        search_id for search_id, _ in vectors[0]
    ]
    for search_id, keys, certainties in results:
        assert (
            certainties
            == sorted(certainties, reverse=True)
            == pytest.approx([all_hits[search_id, key] for key in keys])
        )
    assert sum(
        (search_id, key) in exact_hits for search_id, keys, _ in results for key in keys
    ) >= 0.96 * len(exact_hits)
