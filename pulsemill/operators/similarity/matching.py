"""Task-local top-k cosine similarity search between a block of queries and a block of documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemill.runtime.batches import iter_row_chunks, to_matrix

# Column names: query blocks are ``(query, vector)`` and document blocks are ``(document, vector)``.
QUERY = "query"
DOCUMENT = "document"
VECTOR = "vector"

# Approximate limits on the cosine similarities and float64 vector elements a task holds in memory at once.
_COSINES_PER_CHUNK = 2**22
_VALUES_PER_CHUNK = 2**18
_STRIPES_PER_HIT = 8


class HitCriteria(NamedTuple):
    """Limit hits to the ``k`` nearest documents whose certainty, (1 + cosine) / 2, is at least ``min_certainty``."""

    k: int = 5
    min_certainty: float = 0.7


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix with L2-normalized rows."""
    return _normalize_rows(to_matrix(vectors))


class DocumentBlock:
    """A block of documents preprocessed for similarity search. Ties in certainty are broken by ascending key."""

    def __init__(self, documents: pa.Table | pa.RecordBatch, criteria: HitCriteria):
        self._cut = criteria
        self._stored = to_matrix(documents[VECTOR], None)
        self._step = max(_VALUES_PER_CHUNK // self._stored.shape[1], 1)
        key_order = pc.sort_indices(documents[DOCUMENT]).to_numpy()
        # Documents with identical vectors always tie, so only the k smallest keys in each group can be hits.
        group_ids = _duplicate_group_ids(self._stored)[key_order]
        group_order = np.argsort(group_ids, kind="stable")
        self._eligible = key_order[
            np.sort(
                group_order[_index_within_group(group_ids[group_order]) < criteria.k]
            )
        ]
        self._keys = documents[DOCUMENT].take(self._eligible)
        self._rough = np.empty((len(self._eligible), self._stored.shape[1]), np.float32)
        for doc_idx in iter_row_chunks(np.arange(len(self._rough)), self._step):
            self._rough[doc_idx] = self._vectors(doc_idx)

    def hits(self, queries: pa.Table | pa.RecordBatch) -> pa.Table:
        """Return ``(query, rank, document, certainty)``, processing the queries in chunks of bounded size."""
        starts = range(0, queries.num_rows, self._step)
        return pa.concat_tables(
            self._hits_of_run(queries.slice(start, self._step)) for start in starts
        )

    def _vectors(self, doc_idx: np.ndarray) -> np.ndarray:
        return _normalize_rows(
            self._stored[self._eligible[doc_idx]].astype(np.float64, copy=False)
        )

    def _hits_of_run(self, queries: pa.Table | pa.RecordBatch) -> pa.Table:
        """Return the hits for a chunk of queries, scoring each distinct vector once."""
        vectors, inverse = _distinct_rows(to_normalized_matrix(queries[VECTOR]))
        top_docs = np.full((len(vectors), self._cut.k), -1)
        top_certainties = np.zeros(top_docs.shape)
        for query_idx, doc_idx in self._candidates(vectors):
            # Unlike matrix multiplication, row-wise dot products give bit-identical scores in any block.
            chunks = zip(
                iter_row_chunks(query_idx, self._step),
                iter_row_chunks(doc_idx, self._step),
                strict=True,
            )
            cosines = np.concatenate(
                [
                    (vectors[q_idx] * self._vectors(d_idx)).sum(axis=1)
                    for q_idx, d_idx in chunks
                ]
            )
            certainty = (1 + cosines.clip(-1, 1)) / 2
            order = np.lexsort((doc_idx, -certainty, query_idx))
            ranks = _index_within_group(query_idx[order])
            is_hit = (ranks < self._cut.k) & (
                certainty[order] >= self._cut.min_certainty
            )
            hits = order[is_hit]
            ranks = ranks[is_hit]
            top_docs[query_idx[hits], ranks] = doc_idx[hits]
            top_certainties[query_idx[hits], ranks] = certainty[hits]

        query_rows, ranks = np.nonzero(top_docs[inverse] >= 0)
        return pa.table(
            {
                QUERY: queries[QUERY].take(query_rows),
                "rank": (ranks + 1).astype(np.int32),
                DOCUMENT: self._keys.take(top_docs[inverse[query_rows], ranks]),
                "certainty": top_certainties[inverse[query_rows], ranks],
            }
        )

    def _candidates(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, document) indices that pass a float32 cosine prefilter, allowing for worst-case rounding."""
        n_documents, n_dims = self._rough.shape
        tolerance = 2 * (n_dims + 2) * np.finfo(np.float32).eps
        stripe_starts = np.arange(
            0, n_documents, max(n_documents // (_STRIPES_PER_HIT * self._cut.k), 1)
        )
        chunk_size = max(_COSINES_PER_CHUNK // n_documents, 1)
        for start in range(0, len(vectors), chunk_size):
            cosines = (
                vectors[start : start + chunk_size].astype(np.float32) @ self._rough.T
            )
            lower_bound = np.full(
                (len(cosines), 1), 2 * self._cut.min_certainty - 1, np.float32
            )
            if len(stripe_starts) >= self._cut.k:
                # The k-th largest per-stripe maximum is a cheap lower bound on the k-th largest cosine.
                maxima = np.sort(
                    np.maximum.reduceat(cosines, stripe_starts, axis=1), axis=1
                )
                lower_bound = np.maximum(lower_bound, maxima[:, [-self._cut.k]])
            query_idx, doc_idx = np.divmod(
                np.flatnonzero(cosines >= lower_bound - tolerance), n_documents
            )
            if len(query_idx):
                yield query_idx + start, doc_idx


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _duplicate_group_ids(matrix: np.ndarray) -> np.ndarray:
    """Assign each row a group ID shared only by identical rows, without copying the matrix."""
    row_bytes = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    return np.searchsorted(row_bytes, row_bytes, sorter=np.argsort(row_bytes))


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's distinct rows and the inverse indices that reconstruct it."""
    _, first_idx, inverse = np.unique(
        _duplicate_group_ids(matrix), return_index=True, return_inverse=True
    )
    return matrix[first_idx], inverse


def _index_within_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal values in an ascending array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
