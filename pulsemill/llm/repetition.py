"""Quality filters for repetitive documents, based on word-level suffix arrays.

Each document is scored independently, so the filters are map-only and require no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.suffix_arrays import find_maximal_repeats
from pulsemill.llm.texts import map_texts, counts_to_offsets, split_words

# Characters counted in ``n_symbols``.
SYMBOLS = b"#*$%&|<>"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_repeats",
    "covered_chars",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them in
    duplicate n-grams of ``window_words`` words. In addition, maximal repeats of at least ``min_repeat_words`` words
    may cover at most ``max_covered_fraction`` of the word characters, and no repeat may exceed ``max_repeat_words``
    words. Coverage includes first occurrences, so 0.4 allows 20% of a text to be a second copy of earlier content.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def score_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and filter flags, overwriting existing columns with the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in duplicate n-grams, including the first occurrence;
    - ``n_repeats``, ``covered_chars``, ``covered_fraction``: count and combined coverage of long maximal repeat spans;
    - ``longest_repeat``: length of the longest repeated word sequence;
    - ``base_failed`` and ``kept``.

    Null and empty texts score zero on every metric and fail the minimum length check. Texts are never truncated,
    duplicate rows get identical results, and thresholds are inclusive. Empty input gives empty output.
    """
    return docs.withColumns(_build_score_columns(text, rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that ``score_repetition`` flags as ``kept``, with their columns unchanged."""
    return docs.filter(_build_score_columns(text, rules)["kept"])


def _build_score_columns(text: str, rules: RepetitionRules) -> dict[str, Column]:
    fields = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    metrics = map_texts(
        text, partial(_compute_metrics, rules=rules), f"struct<{fields}>"
    )
    covered_fraction = metrics.covered_chars / F.greatest(metrics.word_chars, F.lit(1))
    is_short = metrics.n_words < rules.min_words
    base_failed = is_short | (
        100 * metrics.n_repeat_words > rules.max_window_percent * metrics.n_words
    )
    repeats_ok = (covered_fraction <= rules.max_covered_fraction) & (
        metrics.longest_repeat <= rules.max_repeat_words
    )
    derived_cols = {
        "covered_fraction": covered_fraction,
        "base_failed": base_failed,
        "kept": ~base_failed & repeats_ok,
    }
    return {name: metrics[name] for name in _METRIC_COLUMNS} | derived_cols


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    """Compute metrics for a batch using one suffix array, giving each text a disjoint alphabet and an end sentinel."""

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words, text_indices = split_words(texts)
    n_words = sum_per_text(text_indices)
    word_lengths = pc.utf8_length(words).to_numpy()
    text_ends = np.cumsum(n_words)
    pos_to_text = np.repeat(np.arange(len(texts)), n_words + 1)
    word_ids = np.insert(words.dictionary_encode().indices.to_numpy() + 1, text_ends, 0)
    char_offsets = counts_to_offsets(np.insert(word_lengths, text_ends, 0))

    starts, ends = find_maximal_repeats(pos_to_text * (len(words) + 1) + word_ids)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, pos_to_text[starts], ends - starts)
    window_starts, window_ends = _trim_overlapping_spans(
        starts, ends, rules.window_words
    )
    repeat_starts, repeat_ends = _trim_overlapping_spans(
        starts, ends, rules.min_repeat_words
    )

    metrics = {
        "n_words": n_words,
        "word_chars": sum_per_text(text_indices, word_lengths),
        "n_symbols": [
            len(raw) - len(raw.translate(None, SYMBOLS))
            for raw in texts.cast(pa.binary()).to_pylist()
        ],
        "n_dup_lines": sum_per_text(_find_duplicate_line_text_indices(texts)),
        "n_repeat_words": sum_per_text(
            pos_to_text[window_starts], window_ends - window_starts
        ),
        "n_repeats": sum_per_text(pos_to_text[repeat_starts]),
        "covered_chars": sum_per_text(
            pos_to_text[repeat_starts],
            char_offsets[repeat_ends] - char_offsets[repeat_starts],
        ),
        "longest_repeat": longest_repeat,
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in _METRIC_COLUMNS], _METRIC_COLUMNS
    )


def _trim_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop spans shorter than ``min_length`` and trim each remaining span's overlap with the previous one."""
    is_long = ends - starts >= min_length
    starts, ends = starts[is_long], ends[is_long]
    return np.maximum(starts, np.concatenate([[0], ends])[:-1]), ends


def _find_duplicate_line_text_indices(texts: pa.Array) -> np.ndarray:
    """Return the text index of every non-blank line that duplicates an earlier line in the same text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = (
        pc.list_parent_indices(lines_per_text).to_numpy() * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[is_non_blank])
    return keys[1:][keys[1:] == keys[:-1]] // len(lines)
