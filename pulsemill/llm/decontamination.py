"""Detect documents that contain verbatim, paraphrased or partial copies of benchmark items.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space. Each candidate
is verified by its longest common subsequence (LCS) with the item and by whether the answer appears nearby. A verbatim
quote may cover too little of a passage to reach the similarity threshold, so quotes are also found by exact n-gram
lookup. The benchmark is processed in blocks of bounded size. One pass over the corpus materializes the passages used
to fit all latent spaces, and one more pass per batch of blocks searches for their items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.latent_space import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_spaces,
    safe_row_norms,
    materialize_corpus,
)
from pulsemill.llm.texts import ROW_OVERHEAD_BYTES, map_texts, text_or_empty
from pulsemill.runtime.workspace import materialize

RANK_BYTES = 2**16
# Maximum number of benchmark blocks a task holds at once. Rows are materialized between passes.
BLOCKS_PER_PASS = 8

_LEAKS_DATA_TYPE = "array<struct<item_id bigint, cosine double, lcs_share double, answer_share double>>"
_HASH_MULTIPLIER = 1_099_511_628_211


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search settings and thresholds for benchmark leak detection.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage pair to be a candidate. The document vector's norm
            is capped at the item's, so that surrounding text cannot dilute a match with a short item.
        verbatim_share: Fraction of an item's terms that must appear in order to count as a leak without the answer.
        paraphrase_share: Lower fraction that counts as a leak when the answer is also present.
        answer_share: IDF-weighted fraction of the answer's terms that must appear near such a match.
        answer_terms: Number of an item's rarest terms used as a proxy when it has no answer.
        excerpt_terms: Excerpt length for longer items. Matching ``verbatim_share`` of an excerpt is also a leak.
        quote_terms: Number of consecutive terms at which an exact quote always counts as a leak.
        min_quote_terms: Minimum length of a shorter quote, which counts if it covers ``paraphrase_share`` of the item.
        min_item_terms: Minimum item length. Shorter items are skipped because they could match by chance.
        rank: Latent dimensions per ``RANK_BYTES`` of a block's items, with the size rounded up. If the rank is too
            low, nearly every passage becomes a candidate.
        common_terms: Number of the most frequent corpus terms added to the benchmark vocabulary.
        block_bytes: Approximate size of each benchmark block that is collected and sent to the tasks.
    """

    min_cosine: float = 0.65
    verbatim_share: float = 0.8
    paraphrase_share: float = 0.5
    answer_share: float = 0.6
    answer_terms: int = 6
    excerpt_terms: int = 32
    quote_terms: int = 24
    min_quote_terms: int = 8
    min_item_terms: int = 6
    rank: int = 128
    common_terms: int = 2048
    block_bytes: int = 2**18
    seed: int = 0


class Leak(NamedTuple):
    item_id: int | None
    cosine: float
    lcs_share: float
    answer_share: float


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column with the best match ``(item_id, cosine, lcs_share, answer_share)`` per item found.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case, punctuation and
    whitespace. Null or empty text on either side never matches, and text is never truncated. Duplicate documents get
    identical results, benchmark items are deduplicated, and an existing ``leaks`` column is overwritten. Ties are
    broken by the higher cosine similarity. No leaks are found if either table is empty.
    """
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() != "leaks"
    ]
    return _with_leaks(docs_df, benchmark_df, config, text).select(
        *passthrough_cols, F.sort_array("leaks").alias("leaks")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, leaving the schema unchanged."""
    return (
        _with_leaks(docs_df, benchmark_df, config, text)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def lcs_length(item_terms: Sequence[int], window_terms: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs a dynamic programming row into one integer."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(item_terms):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(item_terms)) - 1
    for term in window_terms:
        if matched := row & term_masks.get(term, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(item_terms) - row.bit_count()


class _CandidateAlignment(NamedTuple):
    """An item aligned to a text at term offset ``start``, with the best cosine and the matching item offsets."""

    text: int
    item: int
    start: int
    cosine: float
    places: list[int]


class _NgramIndex:
    """Index of each item's n-grams, where n is the shortest exact quote length that counts as a leak."""

    def __init__(self, items: Passages, config: LeakSearchConfig):
        self._places: dict[bytes, dict[int, int]] = {}
        self._lengths: set[int] = set()
        for item_index in np.flatnonzero(
            items.lengths >= max(config.min_item_terms, 1)
        ).tolist():
            terms = items.terms(item_index)
            partial_quote_length = max(
                math.ceil(config.paraphrase_share * len(terms)), config.min_quote_terms
            )
            length = min(partial_quote_length, config.quote_terms, len(terms))
            self._lengths.add(length)
            for offset in range(len(terms) - length + 1):
                self._places.setdefault(
                    terms[offset : offset + length].tobytes(), {}
                ).setdefault(item_index, offset)
        self._shortest = min(self._lengths, default=1)
        prefixes = np.array(
            [np.frombuffer(ngram, np.int32, self._shortest) for ngram in self._places],
            np.int32,
        )
        self._openings = _hash_ngrams(prefixes.ravel(), self._shortest)[
            :: self._shortest
        ].unique()

    def find(self, passages: Passages) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching ``(text, item)`` index pair to the text and item offsets of its first exact quote."""
        terms = passages.strides.ravel()
        matches_prefix = pc.is_in(_hash_ngrams(terms, self._shortest), self._openings)
        positions = np.flatnonzero(matches_prefix.to_numpy(zero_copy_only=False))
        text_indices = (
            np.searchsorted(passages.first_strides, positions // STRIDE, side="right")
            - 1
        )
        starts = positions - passages.first_strides[text_indices] * STRIDE
        quotes = {}
        for position, text_index, start in zip(
            positions.tolist(), text_indices.tolist(), starts.tolist(), strict=True
        ):
            for length in self._lengths:
                item_offsets = self._places.get(
                    terms[position : position + length].tobytes()
                )
                if item_offsets and start + length <= passages.lengths[text_index]:
                    for item_index, item_offset in item_offsets.items():
                        quotes.setdefault(
                            (text_index, item_index), (start, item_offset)
                        )
        return quotes


class LeakDetector:
    """Embeds one benchmark block and searches documents for its items."""

    def __init__(
        self, items: pa.RecordBatch, space: LatentSpace, config: LeakSearchConfig
    ):
        self._space = space
        self._search = config
        self._item_ids = items["item_id"].to_pylist()
        self._items = Passages(items["text"], space.vocabulary)
        self._answers = Passages(items["answer"], space.vocabulary)
        self._quotes = _NgramIndex(self._items, config)
        vectors = np.vstack(list(space.embed(self._items)))
        self._lengths = safe_row_norms(vectors)
        self._directions = np.ascontiguousarray(vectors.T / self._lengths)

    def __call__(self, texts: pa.Array) -> list[list[Leak]]:
        passages = Passages(texts, self._space.vocabulary)
        leaks_by_text: list[dict[int, Leak]] = [{} for _ in range(len(texts))]
        quotes = self._quotes.find(passages)
        for candidate in self._candidates(passages, quotes):
            leaks = leaks_by_text[candidate.text]
            best_lcs_share = (
                leaks[candidate.item].lcs_share if candidate.item in leaks else 0
            )
            is_quoted = (candidate.text, candidate.item) in quotes
            leak = (
                self._verify(passages.terms(candidate.text), candidate, is_quoted)
                if best_lcs_share < 1
                else None
            )
            if leak and leak.lcs_share > best_lcs_share:
                leaks[candidate.item] = leak
        return [list(leaks.values()) for leaks in leaks_by_text]

    def _candidates(
        self, passages: Passages, quotes: dict[tuple[int, int], tuple[int, int]]
    ) -> list[_CandidateAlignment]:
        """Group passage pairs that are similar or begin a quote by ``(text, item, start)``, highest cosine first."""
        quote_pairs = [
            (passages.at(text, start), self._items.at(item, offset))
            for (text, item), (start, offset) in quotes.items()
        ]
        quote_doc_passages, quote_item_passages = (
            np.array(quote_pairs, np.int64).reshape(-1, 2).T
        )
        hits = []
        batch_start = 0
        for vectors in self._space.embed(passages):
            projections = vectors @ self._directions
            norms = safe_row_norms(vectors)
            is_candidate = projections >= self._search.min_cosine * norms[:, None]
            is_candidate |= projections >= self._search.min_cosine * self._lengths
            in_batch = (quote_doc_passages >= batch_start) & (
                quote_doc_passages < batch_start + len(vectors)
            )
            is_candidate[
                quote_doc_passages[in_batch] - batch_start,
                quote_item_passages[in_batch],
            ] = True
            doc_passages, item_passages = np.divmod(
                np.flatnonzero(is_candidate), len(self._lengths)
            )
            hits.append(
                (
                    batch_start + doc_passages,
                    item_passages,
                    projections[doc_passages, item_passages] / norms[doc_passages],
                )
            )
            batch_start += len(vectors)
        doc_passages, item_passages, cosines = map(
            np.concatenate, zip(*hits, strict=True)
        )
        sort_order = np.argsort(-cosines, kind="stable")
        doc_passages = doc_passages[sort_order]
        item_passages = item_passages[sort_order]
        item_offsets = self._items.places()[item_passages]
        alignments = np.column_stack(
            [
                passages.owners[doc_passages],
                self._items.owners[item_passages],
                passages.places()[doc_passages] - item_offsets,
            ]
        )
        candidates = {}
        for alignment, cosine, offset in zip(
            alignments.tolist(), cosines[sort_order].tolist(), item_offsets.tolist()
        ):
            candidates.setdefault(
                tuple(alignment), _CandidateAlignment(*alignment, cosine, [])
            ).places.append(offset)
        return list(candidates.values())

    def _verify(
        self, terms: np.ndarray, candidate: _CandidateAlignment, is_quoted: bool
    ) -> Leak | None:
        config = self._search
        _, item_index, start, cosine, item_offsets = candidate
        item_terms = self._items.terms(item_index)
        if len(item_terms) < config.min_item_terms:
            return None
        is_quoted = is_quoted or any(
            self._holds_excerpt(terms, item_terms, start, offset)
            for offset in item_offsets
        )
        min_lcs_share = 0 if is_quoted else config.paraphrase_share
        window_terms = _get_match_window(terms, start, len(item_terms))
        window_term_set = set(window_terms.tolist())
        shared_terms = [term for term in item_terms.tolist() if term in window_term_set]
        if len(shared_terms) < min_lcs_share * len(item_terms):
            return None
        lcs_share = lcs_length(shared_terms, window_terms.tolist()) / len(item_terms)
        if lcs_share < min_lcs_share:
            return None
        idf = self._space.idf
        rarest_terms = sorted(np.unique(item_terms), key=idf.item)[
            -config.answer_terms :
        ]
        answer_terms = (
            self._answers.terms(item_index)
            if self._answers.lengths[item_index]
            else rarest_terms
        )
        answer_share = float(
            np.average(np.isin(answer_terms, window_terms), weights=idf[answer_terms])
        )
        is_leak = (
            is_quoted
            or lcs_share >= config.verbatim_share
            or answer_share >= config.answer_share
        )
        return (
            Leak(
                self._item_ids[item_index],
                round(cosine, 3),
                lcs_share,
                round(answer_share, 3),
            )
            if is_leak
            else None
        )

    def _holds_excerpt(
        self, terms: np.ndarray, item_terms: np.ndarray, start: int, item_offset: int
    ) -> bool:
        """Return whether the text contains a near-verbatim copy of any item excerpt around ``item_offset``."""
        length = min(self._search.excerpt_terms, len(item_terms))
        min_matches = self._search.verbatim_share * length
        context_start = min(max(item_offset - STRIDE, 0), len(item_terms) - length)
        context = item_terms[context_start : item_offset + STRIDE + length].tolist()
        window_terms = _get_match_window(
            terms, start + context_start, len(context)
        ).tolist()
        if (
            sum(map(set(window_terms).__contains__, context)) < min_matches
            or lcs_length(context, window_terms) < min_matches
        ):
            return False
        return any(
            lcs_length(context[i : i + length], window_terms) >= min_matches
            for i in range(len(context) - length + 1)
        )


def _hash_ngrams(terms: np.ndarray, length: int) -> pa.Array:
    """Return a polynomial hash of every n-gram of ``length`` terms."""
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.int64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += terms[offset : offset + len(hashes)]
    return pa.array(hashes)


def _get_match_window(terms: np.ndarray, start: int, length: int) -> np.ndarray:
    """Return the terms to search for a match of ``length`` at ``start``, padded to allow for inserted words."""
    padding = STRIDE + length // 4
    return terms[max(start - padding, 0) : start + max(length, 2 * STRIDE) + padding]


def _with_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: LeakSearchConfig, text: str
) -> DataFrame:
    result_df = docs_df.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_DATA_TYPE).alias("leaks")
    )
    corpus = materialize_corpus(docs_df, config.common_terms, text)
    for pass_index, blocks in enumerate(
        batched(
            _iter_benchmark_blocks(benchmark_df, config.block_bytes), BLOCKS_PER_PASS
        )
    ):
        query_sets = [
            pa.concat_arrays([items["text"], items["answer"].unique()])
            for items in blocks
        ]
        ranks = [
            config.rank * math.ceil(queries.nbytes / RANK_BYTES)
            for queries in query_sets
        ]
        spaces = fit_latent_spaces(corpus, query_sets, ranks, config.seed)
        detectors = [
            LeakDetector(items, space, config)
            for items, space in zip(blocks, spaces, strict=True)
        ]
        leak_cols = [
            map_texts(F.col("row")[text], detector, _LEAKS_DATA_TYPE)
            for detector in detectors
        ]
        result_df = (materialize(result_df) if pass_index else result_df).withColumn(
            "leaks", F.concat("leaks", *leak_cols)
        )
    return result_df


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    answer = text_or_empty(
        "answer" if "answer" in benchmark_df.columns else F.lit(None)
    ).alias("answer")
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text"), answer
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(
                F.octet_length("text") + F.octet_length("answer") + ROW_OVERHEAD_BYTES
            )
        ).first()[0]
        or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        block_table = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_index
        ).toArrow()
        if block_table.num_rows:
            yield block_table.sort_by(
                [(name, "ascending") for name in items_df.columns]
            ).combine_chunks().to_batches()[0]
