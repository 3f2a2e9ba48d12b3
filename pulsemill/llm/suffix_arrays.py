"""Suffix arrays, longest common prefix (LCP) arrays and maximal repeat detection.

The input is an integer array that must end in a unique sentinel. Multiple texts can be concatenated into one array
if they use disjoint alphabets and each ends in its own sentinel.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes whose ranks are still tied."""
    size = len(symbols)
    order = np.argsort(symbols)
    keys = symbols[order]
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        sort_indices = np.argsort(keys)
        order[tied] = suffixes[sort_indices]
        keys = keys[sort_indices]
        prefix_length *= 2
    return order


def build_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array ``order``.

    Only irreducible values, where adjacent suffixes are preceded by different symbols, are computed directly. Every
    other value is one less than that of the suffix starting one position earlier (Karkkainen, Manzini and Puglisi,
    2009).
    """
    prev_suffixes, suffixes = order[:-1], order[1:]
    first_symbols = symbols[order]
    preceding_symbols = symbols[order - 1]
    irreducible = (first_symbols[:-1] == first_symbols[1:]) & (
        preceding_symbols[:-1] != preceding_symbols[1:]
    )
    ends = np.arange(len(symbols))
    ends[suffixes[irreducible]] += _compute_common_prefix_lengths(
        symbols, prev_suffixes[irreducible], suffixes[irreducible]
    )
    return np.maximum.accumulate(ends)[order] - order


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, both ascending, of repeated spans not contained in a longer repeated span.

    The length of the longest repeat starting at a position is the depth of the innermost LCP interval containing its
    suffix, which is the larger of the two adjacent LCP values. Occurrences may overlap.
    """
    order = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, order), 0)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, starts + repeat_lengths[starts]


def _compute_common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for suffix pairs with the same first symbol, doubling the stride up to a memory bound."""
    lengths = np.ones(len(left), np.int64)
    active = np.arange(len(left))
    stride = 1
    while len(active):
        stride = min(stride, len(symbols) // len(active))
        offsets = lengths[active, None] + np.arange(stride)
        left_block, right_block = (
            symbols.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        matches = left_block == right_block
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
        stride *= 2
    return lengths
