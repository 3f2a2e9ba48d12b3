"""Nearest-neighbour search over catalogue document embeddings.

Searches are ``(search_id, query_vector)`` and documents ``(doc_key, embedding)``. A vector never
matches if it is null, is all zeros, or contains a null or NaN. Only vectors of equal dimension are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.operators.joins import fits_broadcast, join_lookup
from pulsemill.operators.ranking import top_n_per_group
from pulsemill.operators.sampling import sample_rows
from pulsemill.operators.similarity.cells import CellIndex, IndexSettings, hit_schema
from pulsemill.operators.similarity.matching import (
    DOCUMENT,
    QUERY,
    VECTOR,
    HitCriteria,
    DocumentBlock,
    to_normalized_matrix,
)
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import materialize

DEFAULT_HIT_CRITERIA = HitCriteria()
DEFAULT_INDEX_SETTINGS = IndexSettings()
DEFAULT_RECALL = 0.96

# Exact search probes this many cells first to get a lower bound on each query's top-k certainty.
_INITIAL_PROBES = 4
# A query is replicated to every cell it probes. Above this fraction of cells, a full scan is cheaper.
_MAX_PROBE_FRACTION = 0.5

# Takes queries, documents and the document count, and returns the hits.
Matcher = Callable[[DataFrame, DataFrame, int], DataFrame]


def semantic_search(
    searches: DataFrame,
    catalog: DataFrame,
    cut: HitCriteria = DEFAULT_HIT_CRITERIA,
    recall: float | None = None,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
) -> DataFrame:
    """Return hits as ``(search_id, rank, doc_key, title, uri, certainty)``; exact unless ``recall`` is set.

    The catalogue is broadcast if its measured size allows, which avoids shuffling the searches. Otherwise
    it is indexed, and each distinct query vector probes only the cells that could contain a hit, falling
    back to a full scan if most could. With ``recall`` set, it probes the same cells as ``approximate_search``.
    """
    matcher = (
        partial(_match_exact, cut, settings)
        if recall is None
        else _build_approximate_matcher(cut, recall, settings)
    )
    hits = _match_by_dimension(searches, catalog, matcher)
    enriched_hits = join_lookup(
        hits, catalog.select("doc_key", "title", "uri"), ["doc_key"], "inner"
    )
    return enriched_hits.select(
        "search_id", "rank", "doc_key", "title", "uri", "certainty"
    )


def approximate_search(
    searches: DataFrame,
    catalog: DataFrame,
    cut: HitCriteria = DEFAULT_HIT_CRITERIA,
    recall: float = DEFAULT_RECALL,
    settings: IndexSettings = DEFAULT_INDEX_SETTINGS,
) -> DataFrame:
    """Return ``(search_id, doc_keys, certainties)`` for every search, probing only its nearest cells.

    The probe count is the smallest that reaches the target ``recall`` on a sample of the searches,
    so it adapts to how well the vectors cluster. Certainties are exact.
    """
    hits = _match_by_dimension(
        searches, catalog, _build_approximate_matcher(cut, recall, settings)
    )
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "doc_key", "certainty")))
    return searches.join(
        hits.groupBy("search_id").agg(sorted_hits.alias("hits")), "search_id", "left"
    ).select(
        "search_id",
        F.coalesce("hits.doc_key", F.array()).alias("doc_keys"),
        F.coalesce("hits.certainty", F.array()).alias("certainties"),
    )


def _match_by_dimension(
    searches: DataFrame, catalog: DataFrame, matcher: Matcher
) -> DataFrame:
    """Group valid vectors by dimension and match within each group; a single encoder yields a single group."""
    queries = _filter_valid_vectors(
        ensure_min_partitions(
            searches.select(
                F.col("search_id").alias(QUERY), F.col("query_vector").alias(VECTOR)
            )
        )
    )
    documents = _filter_valid_vectors(
        catalog.select(
            F.col("doc_key").alias(DOCUMENT), F.col("embedding").alias(VECTOR)
        )
    )
    vector_size = F.size(VECTOR)
    hits_per_dimension = [
        matcher(
            queries.filter(vector_size == dimension),
            documents.filter(vector_size == dimension),
            count,
        )
        for dimension, count in documents.groupBy(vector_size).count().collect()
    ]
    hits = reduce(
        DataFrame.unionByName,
        hits_per_dimension,
        create_local_dataframe(
            searches.sparkSession, [], hit_schema(queries, documents)
        ),
    )
    return hits.withColumnsRenamed({QUERY: "search_id", DOCUMENT: "doc_key"})


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # array_contains returns null for an array with nulls and no match, so the NaN check also drops vectors with nulls.
    max_abs = F.greatest(F.array_max(VECTOR), -F.array_min(VECTOR))
    return df.filter(
        (max_abs > 0) & ~F.array_contains(VECTOR, F.lit(float("nan")).cast("float"))
    )


def _match_exact(
    cut: HitCriteria,
    settings: IndexSettings,
    queries: DataFrame,
    documents: DataFrame,
    count: int,
) -> DataFrame:
    if fits_broadcast(documents):
        return _match_broadcast(queries, documents, cut)
    index = CellIndex.build(documents, count, settings)

    def match_distinct(distinct_queries: DataFrame) -> DataFrame:
        initial_probes = materialize(
            distinct_queries.withColumn("cells", index.nearest_cells(_INITIAL_PROBES))
        )
        initial_hits = materialize(_top_k_hits(index.search(initial_probes, cut), cut))
        kth_certainty = initial_hits.filter(F.col("rank") == cut.k).select(
            QUERY, "certainty"
        )
        candidate_cells = index.reachable_cells(
            F.coalesce("certainty", F.lit(float(cut.min_certainty)))
        )
        remaining_probes = initial_probes.join(kth_certainty, QUERY, "left").withColumn(
            "cells", F.array_except(candidate_cells, "cells")
        )
        remaining_probes = materialize(remaining_probes)
        needs_full_scan = F.size("cells") > _MAX_PROBE_FRACTION * len(index.centres)
        selective_queries = remaining_probes.filter(~needs_full_scan)
        probed_hits = initial_hits.join(
            selective_queries.select(QUERY), QUERY, "left_semi"
        ).unionByName(index.search(selective_queries, cut))
        return _top_k_hits(
            probed_hits.unionByName(
                index.search_everywhere(remaining_probes.filter(needs_full_scan), cut)
            ),
            cut,
        )

    return _match_distinct_vectors(queries, match_distinct)


def _match_broadcast(
    queries: DataFrame, documents: DataFrame, cut: HitCriteria
) -> DataFrame:
    broadcast_documents = queries.sparkSession.sparkContext.broadcast(
        documents.toArrow()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = DocumentBlock(broadcast_documents.value, cut)
        for batch in batches:
            yield from block.hits(batch).to_batches()

    return queries.mapInArrow(match_batches, hit_schema(queries, documents))


def _build_approximate_matcher(
    cut: HitCriteria, recall: float, settings: IndexSettings
) -> Matcher:
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
    return partial(_match_approximate, cut, recall, settings)


def _match_approximate(
    cut: HitCriteria,
    recall: float,
    settings: IndexSettings,
    queries: DataFrame,
    documents: DataFrame,
    count: int,
) -> DataFrame:
    index = CellIndex.build(documents, count, settings)
    cells = index.nearest_cells(
        _estimate_probes_for_recall(index, queries, cut, recall, settings)
    )
    return _match_distinct_vectors(
        queries,
        lambda distinct_queries: _top_k_hits(
            index.search(materialize(distinct_queries.withColumn("cells", cells)), cut),
            cut,
        ),
    )


def _estimate_probes_for_recall(
    index: CellIndex,
    queries: DataFrame,
    cut: HitCriteria,
    recall: float,
    settings: IndexSettings,
) -> int:
    """Return the number of nearest cells to probe to reach the target recall on a sample of queries."""
    sampled_rows = sample_rows(
        queries, [QUERY], settings.seed, settings.tuning_searches
    )
    sample = sampled_rows.select((F.col("draw") - 1).alias(QUERY), VECTOR)
    sample_table = sample.toArrow().sort_by(QUERY)
    if not sample_table.num_rows:
        return 1

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = DocumentBlock(batch, cut).hits(sample_table)
            cells = batch["cell"].take(pc.index_in(hits[DOCUMENT], batch[DOCUMENT]))
            yield from hits.append_column("cell", cells).to_batches()

    exact_hits = _top_k_hits(
        index.members.mapInArrow(
            match_batches, f"{hit_schema(sample, index.members)}, cell int"
        ),
        cut,
    )
    cosines = to_normalized_matrix(sample_table[VECTOR]) @ index.centres.T
    cell_ranks = [
        (cosines[query] > cosines[query, cell]).sum()
        for query, cell in exact_hits.select(QUERY, "cell").collect()
    ]
    return (
        int(np.quantile(cell_ranks, recall, method="higher")) + 1
        if cell_ranks
        else len(index.centres)
    )


def _match_distinct_vectors(
    queries: DataFrame, match_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate query vectors, match each once, and join the hits back to the queries on a 128-bit hash."""
    digest = F.concat_ws(":", F.xxhash64(VECTOR), F.xxhash64(F.lit(1), VECTOR))
    hits = match_fn(
        queries.select(VECTOR).distinct().withColumn(QUERY, digest)
    ).withColumnRenamed(QUERY, "digest")
    query_digests = queries.select(QUERY, digest.alias("digest"))
    return join_lookup(query_digests, materialize(hits), ["digest"], "inner").drop(
        "digest"
    )


def _top_k_hits(hits: DataFrame, cut: HitCriteria) -> DataFrame:
    return top_n_per_group(
        hits.drop("rank"), [QUERY], [F.desc("certainty"), DOCUMENT], cut.k
    )
