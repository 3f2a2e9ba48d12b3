"""Latent semantic analysis: reduce TF-IDF passage vectors with a distributed randomised SVD.

Each text is split into strides of ``STRIDE`` terms, and each pair of adjacent strides forms a passage. Given the
passage matrix ``A``, in each SVD pass (Halko, Martinsson and Tropp, 2011) every task multiplies a thin basis by
``A.T @ A`` for its own passages. Partial products are summed by tree aggregation, and only the basis is collected.
All passages are used, without sampling. Texts are tokenized once and stored as term IDs for reuse across passes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.texts import (
    counts_to_offsets,
    split_words,
    text_or_empty,
    iter_text_slices,
)
from pulsemill.runtime.batches import iter_row_chunks, sum_partitions
from pulsemill.runtime.workspace import materialize

STRIDE = 16

_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_PASSAGE_BATCH_SIZE = 512
_PASSAGES_PER_STEP = 8192
_NUM_TERM_BUCKETS = 2**17
# A term's hash bucket is derived from the sum of these values over its adjacent byte pairs.
_PAIR_HASHES = np.random.default_rng(0).integers(
    _NUM_TERM_BUCKETS, size=2**16, dtype=np.uint32
)
# Each task emits a basis-sized product regardless of its input size, so coalesce this many partitions per task.
_PARTITIONS_PER_TASK = 8
_SEPARATORS = bytes(range(32)) + string.punctuation.encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_IDEOGRAPH_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\pL\pN\pM]"
)


class Passages:
    """Texts encoded as term IDs and padded to whole strides. ID ``len(vocabulary)`` marks padding and unknown terms.

    Passage ``i`` belongs to text ``owners[i]`` and spans stride ``starts[i]`` and the next one. If ``vocabulary``
    is omitted, it is built from the texts.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None):
        terms, text_indices = tokenize_terms(texts)
        if vocabulary is None:
            encoded = terms.dictionary_encode()
            vocabulary = encoded.dictionary
            term_ids = encoded.indices.to_numpy()
        else:
            term_ids = _lookup_term_ids(terms, vocabulary)
        self.vocabulary = vocabulary
        self.lengths = np.bincount(text_indices, minlength=len(texts))
        n_strides = np.maximum(-(-self.lengths // STRIDE), 2)
        self.first_strides = counts_to_offsets(n_strides)
        self.strides = np.full((n_strides.sum(), STRIDE), len(vocabulary), np.int32)
        padding = self.first_strides * STRIDE - counts_to_offsets(self.lengths)
        self.strides.ravel()[np.arange(len(terms)) + padding[text_indices]] = term_ids
        self.owners = np.repeat(np.arange(len(texts)), n_strides - 1)
        self.starts = np.arange(len(self.owners)) + self.owners

    def terms(self, text: int) -> np.ndarray:
        """Return the term IDs of the text at index ``text``, without padding."""
        return self.strides[self.first_strides[text] :].ravel()[: self.lengths[text]]

    def at(self, text: int, offset: int) -> int:
        """Return the index of the last passage containing the term at ``offset`` in the given text."""
        return (
            min(
                self.first_strides[text] + offset // STRIDE,
                self.first_strides[text + 1] - 2,
            )
            - text
        )

    def places(self) -> np.ndarray:
        """Return each passage's starting term offset within its text."""
        return (self.starts - self.first_strides[self.owners]) * STRIDE


@dataclass(frozen=True)
class LatentSpace:
    """A vocabulary with its IDF values and IDF-weighted loadings. A final zero row covers out-of-vocabulary terms."""

    vocabulary: pa.Array
    idf: np.ndarray
    loadings: np.ndarray

    def embed(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield batches of latent vectors in passage order."""
        for starts in iter_row_chunks(passages.starts, _PASSAGE_BATCH_SIZE):
            stride_vectors = _gather_and_sum_rows(
                self.loadings, passages.strides[starts[0] : starts[-1] + 2]
            )
            yield stride_vectors[starts - starts[0]] + stride_vectors[
                starts - starts[0] + 1
            ]


@dataclass(frozen=True)
class Corpus:
    """The materialized passages of all documents and their most frequent terms, used to fit latent spaces."""

    passages: DataFrame
    common_terms: list[str]


def materialize_corpus(docs: DataFrame, n_terms: int, text: str = "text") -> Corpus:
    """Tokenize all texts in one scan and find the ``n_terms`` most frequent terms, breaking ties lexicographically."""
    packed_df = docs.select(text_or_empty(text)).mapInArrow(
        _pack_passages, "terms string, strides binary, starts binary"
    )
    materialized_df = materialize(packed_df)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    passages = materialized_df.coalesce(
        max(parallelism, materialized_df.rdd.getNumPartitions() // _PARTITIONS_PER_TASK)
    )
    return Corpus(passages, _find_top_terms(passages, n_terms) if n_terms else [])


def fit_latent_spaces(
    corpus: Corpus, query_sets: Sequence[pa.Array], ranks: Sequence[int], seed: int
) -> list[LatentSpace]:
    """Fit one latent space per query set, at the corresponding rank, for searching the corpus.

    IDF is computed over all strides of all documents, in a single pass shared by all sets. Each SVD is fitted on
    both query and corpus passages, with the two groups weighted equally so that the queries remain distinguishable.
    Each vocabulary is the union of the query terms and the most frequent corpus terms.
    """
    term_sets = [
        {*corpus.common_terms, *tokenize_terms(queries)[0].to_pylist()}
        for queries in query_sets
    ]
    vocabularies = [pa.array(sorted(terms), pa.string()) for terms in term_sets]
    all_terms = pa.concat_arrays(vocabularies).unique()
    frequencies = sum_partitions(
        corpus.passages, partial(_iter_stride_frequencies, vocabulary=all_terms)
    )
    frequencies = np.zeros(len(all_terms) + 1) if frequencies is None else frequencies
    all_idf = np.log((frequencies[-1] + 2) / (frequencies[:-1] + 1))

    spaces = []
    for queries, vocabulary, rank in zip(query_sets, vocabularies, ranks, strict=True):
        idf = np.append(
            all_idf[pc.index_in(vocabulary, all_terms).to_numpy()], 0
        ).astype(np.float32)
        components = _compute_right_singular_vectors(
            corpus.passages, queries, vocabulary, idf, rank, seed
        )
        spaces.append(
            LatentSpace(vocabulary, idf, (idf[:, None] * components).astype(np.float32))
        )
    return spaces


def safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, clamped to a small positive minimum to avoid division by zero."""
    return np.maximum(np.sqrt(np.vecdot(matrix, matrix)), 1e-9)


def tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms (lowercased alphanumeric runs or single ideographs) and the source text index of each."""
    normalized = pc.utf8_lower(texts).cast(pa.string())
    if pc.any(
        pc.match_substring_regex(normalized, _IDEOGRAPH_OR_SYMBOL_PATTERN)
    ).as_py():
        normalized = pc.replace_substring_regex(
            normalized, _IDEOGRAPH_OR_SYMBOL_PATTERN, r" \1 "
        )
    _, offsets, data = normalized.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    return split_words(
        pa.StringArray.from_buffers(
            len(normalized), offsets, data, offset=normalized.offset
        )
    )


def _find_top_terms(passages: DataFrame, n_terms: int) -> list[str]:
    """Return the exact top ``n_terms`` terms by frequency, without shuffling the long tail of rare terms.

    A hash bucket's count is an upper bound for its terms, so buckets below the lowest top-term count can be pruned.
    """
    bucket_counts = sum_partitions(passages, _iter_bucket_counts)
    if bucket_counts is None:
        return []

    def collect_top_terms(threshold: float) -> dict[str, int]:
        partial_counts_df = passages.mapInArrow(
            partial(_count_terms, is_wanted=bucket_counts >= threshold),
            "term string, n bigint",
        )
        term_counts_df = partial_counts_df.groupBy("term").agg(F.sum("n").alias("n"))
        return dict(
            term_counts_df.orderBy(F.desc("n"), "term").limit(n_terms).collect()
        )

    initial_threshold = np.sort(bucket_counts)[-2 * n_terms :][0]
    top_terms = collect_top_terms(initial_threshold)
    min_count = min(top_terms.values()) if len(top_terms) == n_terms else 1
    return list(
        top_terms if min_count >= initial_threshold else collect_top_terms(min_count)
    )


def _compute_right_singular_vectors(
    passages: DataFrame,
    queries: pa.Array,
    vocabulary: pa.Array,
    idf: np.ndarray,
    rank: int,
    seed: int,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the combined query and corpus passages, as columns."""
    query_batches = list(_pack_passages([pa.record_batch({"text": queries})]))

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        product_fn = partial(
            _iter_gram_products,
            vocabulary=vocabulary,
            idf=idf,
            basis=basis.astype(np.float32),
        )
        totals = [
            sum(product_fn(query_batches)),
            sum_partitions(passages, product_fn, basis.nbytes),
        ]
        return sum(
            total[:-1].reshape(basis.shape) / total[-1]
            for total in totals
            if total is not None
        )

    basis = np.random.default_rng(seed).standard_normal(
        (len(idf), rank + _OVERSAMPLING)
    )
    for _ in range(_POWER_ITERATIONS - 1):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    # The Nystrom method recovers the singular vectors from the final product. The shift keeps it stable at low rank.
    product = multiply_by_gram(basis)
    shift = max(1e-6 * np.linalg.norm(product), 1e-30)
    product += shift * basis
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    return np.linalg.svd(
        product @ eigvecs / np.sqrt(np.maximum(eigvals, shift)), full_matrices=False
    ).U[:, :rank]


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (batch[0][rows] for batch in batches for rows in iter_text_slices(batch[0]))


def _lookup_term_ids(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(terms, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _pack_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk of texts: its vocabulary, dictionary-encoded strides and passage start indices."""
    for passages in map(Passages, _iter_text_chunks(batches)):
        terms = passages.vocabulary
        joined_terms = pc.binary_join(
            pa.ListArray.from_arrays([0, len(terms)], terms), " "
        )
        strides = passages.strides.astype(np.min_scalar_type(len(terms)))
        starts = passages.starts.astype(np.int32)
        yield pa.record_batch(
            {
                "terms": joined_terms,
                "strides": [strides.tobytes()],
                "starts": [starts.tobytes()],
            }
        )


def _unpack_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        terms, _ = split_words(row["terms"])
        strides = np.frombuffer(
            row["strides"][0].as_buffer(), np.min_scalar_type(len(terms))
        )
        yield terms, strides.reshape(-1, STRIDE), np.frombuffer(
            row["starts"][0].as_buffer(), np.int32
        )


def _read_passages(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each packed row's ``strides`` and ``starts`` as in ``Passages``, with IDs remapped to ``vocabulary``."""
    for terms, strides, starts in _unpack_passages(batches):
        yield np.append(
            _lookup_term_ids(terms, vocabulary), np.int32(len(vocabulary))
        ).take(strides), starts


def _iter_term_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the terms, hash buckets and term counts of each packed row, skipping rows with no terms."""
    for terms, strides, _ in _unpack_passages(batches):
        if len(terms):
            offsets = counts_to_offsets(pc.binary_length(terms).to_numpy())
            term_bytes = np.frombuffer(terms.buffers()[2], np.uint8, offsets[-1])
            prev_bytes = np.roll(term_bytes, 1).astype(np.uint16)
            prev_bytes[offsets[:-1]] = 0
            hashes = np.add.reduceat(
                _PAIR_HASHES.take(prev_bytes << 8 | term_bytes),
                offsets[:-1],
                dtype=np.uint32,
            )
            yield terms, hashes % _NUM_TERM_BUCKETS, np.bincount(strides.ravel())[
                : len(terms)
            ]


def _iter_bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.bincount(buckets, counts, _NUM_TERM_BUCKETS)
        for _, buckets, counts in _iter_term_counts(batches)
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], is_wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for terms, buckets, counts in _iter_term_counts(batches):
        yield pa.record_batch({"term": terms, "n": counts}).filter(is_wanted[buckets])


def _iter_stride_frequencies(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the number of strides containing each term, with the total stride count appended."""
    for strides, _ in _read_passages(batches, vocabulary):
        strides.sort(axis=1)
        counts = np.bincount(
            strides[np.diff(strides, axis=1, prepend=-1) > 0],
            minlength=len(vocabulary) + 1,
        )
        yield np.append(counts[:-1], len(strides))


def _iter_gram_products(
    batches: Iterable[pa.RecordBatch],
    vocabulary: pa.Array,
    idf: np.ndarray,
    basis: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield flattened ``A.T @ A @ basis`` with the passage count appended, where ``A`` has unit-norm TF-IDF rows."""
    loadings = np.ascontiguousarray(idf[:, None] * basis)
    product = np.zeros(basis.shape)
    n_passages = 0
    chunks = (
        (
            strides[chunk_starts[0] : chunk_starts[-1] + 2],
            chunk_starts - chunk_starts[0],
        )
        for strides, starts in _read_passages(batches, vocabulary)
        for chunk_starts in iter_row_chunks(starts, _PASSAGES_PER_STEP)
    )
    for strides, starts in chunks:
        n_passages += len(starts)
        squared_norms = _squared_tfidf_norms(
            np.hstack([strides[starts], strides[starts + 1]]), idf
        )
        # Adjacent strides from different texts do not form a passage, so their weight stays 0.
        weights = np.zeros((len(strides) - 1, 1), np.float32)
        weights[starts, 0] = 1 / np.maximum(squared_norms, 1e-18)
        stride_vectors = _gather_and_sum_rows(loadings, strides)
        passage_vectors = stride_vectors[:-1] + stride_vectors[1:]
        passage_vectors *= weights
        stride_vectors[[0, -1]] = passage_vectors[[0, -1]]
        np.add(passage_vectors[:-1], passage_vectors[1:], out=stride_vectors[1:-1])
        _scatter_add_by_term(product, strides, stride_vectors)
    if n_passages:
        yield np.append(idf[:, None] * product, n_passages)


def _squared_tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of the TF-IDF vector for each row of term IDs."""
    terms = np.sort(terms, axis=1)
    is_run_start = np.ones(terms.shape, bool)
    is_run_start[:, 1:] = terms[:, 1:] != terms[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    tfidf = np.diff(run_starts, append=terms.size) * idf.take(terms.take(run_starts))
    return np.add.reduceat(
        np.square(tfidf), counts_to_offsets(is_run_start.sum(axis=1))[:-1]
    )


def _gather_and_sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each row of ``indices``, return the sum of the ``matrix`` rows it references."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for chunk_indices, chunk_sums in zip(
        iter_row_chunks(indices, _PASSAGE_BATCH_SIZE),
        iter_row_chunks(sums, _PASSAGE_BATCH_SIZE),
        strict=True,
    ):
        for row_indices in chunk_indices.T:
            chunk_sums += matrix.take(row_indices, axis=0)
    return sums


def _scatter_add_by_term(
    totals: np.ndarray, strides: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each stride's vector to its terms' rows in ``totals``, skipping the last row (padding and unknown terms)."""
    term_ids = strides.ravel().astype(np.min_scalar_type(len(totals)))
    stride_indices = np.argsort(term_ids, kind="stable") // STRIDE
    counts = np.bincount(term_ids, minlength=len(totals))[:-1]
    # Group terms by occurrence count so that each group can be summed in one vectorized step.
    order = np.argsort(counts, kind="stable")
    term_offsets = counts_to_offsets(counts)[order]
    sums = np.zeros((len(order), vectors.shape[1]), vectors.dtype)
    distinct_counts, group_sizes = np.unique(counts, return_counts=True)
    for count, (start, end) in zip(
        distinct_counts.tolist(),
        pairwise(counts_to_offsets(group_sizes).tolist()),
        strict=True,
    ):
        indices = stride_indices.take(
            np.arange(count)[:, None] + term_offsets[start:end]
        )
        for chunk_indices in iter_row_chunks(
            indices, _PASSAGE_BATCH_SIZE // (end - start)
        ):
            gathered = vectors.take(chunk_indices, axis=0)
            sums[start:end] += (
                gathered.sum(axis=0) if len(chunk_indices) > 1 else gathered[0]
            )
    totals[:-1] += sums.take(np.argsort(order), axis=0)
