"""Find near-duplicate 64-bit fingerprints with a pivot-based Hamming distance search.

A fingerprint's coordinates are its Hamming distances to 33 pivot fingerprints. By the triangle inequality, two
fingerprints within ``k`` bits differ by at most ``k`` in every coordinate. Pairs with a larger difference are
pruned, and the exact distance is computed only for the remaining candidates.

Independent random pivots would partition the data poorly, because nearly all distances to them are close to 32.
Instead, the pivots are a random anchor and 32 variants, each with a different pair of bits flipped. Relative to the
anchor distance, each coordinate then depends on only two bits, so near duplicates differ in at most ``k``
coordinates. With the coordinates split into ``k + 2`` bands, near duplicates match on at least two bands, so each
pair of bands is hashed to a cell (bucket) of candidates.

Oversized cells are split again with new pivots until all are within the size limit. No edges are lost, and the work
per fingerprint stays bounded regardless of the size of the corpus or of any near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.llm.components import build_spanning_edges
from pulsemill.llm.texts import chunk_by_size
from pulsemill.operators.joins import join_lookup
from pulsemill.runtime.workspace import materialize

# Maximum number of fingerprints compared within one cell.
MAX_CELL = 1024
# Above this distance, splitting a cell could replicate fingerprints faster than it separates them.
MAX_HAMMING_DISTANCE = 5

_FINGERPRINT_BITS = 64
_NUM_MATCHING_BANDS = 2
_DISTANCE_TABLE_ROWS = 2**14


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, seed: int = 0
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The input must have distinct ``fingerprint`` values and is scanned more than once.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must lie between 0 and {MAX_HAMMING_DISTANCE} bits, got {max_distance}"
        )
    rng = np.random.default_rng(seed)
    pending = fingerprints.select(F.lit(0).alias("cell"), "fingerprint")
    edge_dfs = []
    while pending is not None:
        pivots = sample_pivots(rng)
        assignments = _partition_cells(pending, pivots, max_distance)
        oversized = materialize(
            assignments.groupBy("cell")
            .count()
            .filter(F.col("count") > MAX_CELL)
            .select("cell")
        )
        pending = None
        if not oversized.isEmpty():
            pending = materialize(
                join_lookup(assignments, oversized, ["cell"], "left_semi")
            )
            assignments = join_lookup(assignments, oversized, ["cell"], "left_anti")
        cells = assignments.groupBy("cell").agg(
            F.collect_list("fingerprint").alias("members")
        )
        find_edges = partial(
            _find_edges_in_cells, pivots=pivots, max_distance=max_distance
        )
        edge_dfs.append(
            cells.filter(F.size("members") > 1).mapInArrow(
                find_edges, "node bigint, parent bigint"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def sample_pivots(rng: np.random.Generator) -> np.ndarray:
    """Return a random anchor followed by 32 variants, each with a disjoint pair of bits flipped."""
    flip_masks = (
        (np.int64(1) << rng.permutation(_FINGERPRINT_BITS)).reshape(-1, 2).sum(axis=1)
    )
    return rng.integers(-(2**63), 2**63) ^ np.append(0, flip_masks)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def iter_candidate_pairs(
    cells: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that share a cell and differ by at most ``max_distance`` in every pivot distance.

    Rows are sorted by cell and first coordinate, so pairs ruled out by that coordinate are never generated.
    """
    sort_keys = cells * 2 * _FINGERPRINT_BITS + distances[:, 0]
    order = np.argsort(sort_keys)
    n_candidates = (
        np.searchsorted(sort_keys[order], sort_keys[order] + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    positions = np.arange(len(sort_keys))
    for offset in range(1, n_candidates.max() + 1):
        positions = positions[n_candidates[positions] >= offset]
        left = order[positions]
        right = order[positions + offset]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        yield left[is_candidate], right[is_candidate]


def _partition_cells(
    rows: DataFrame, pivots: np.ndarray, max_distance: int
) -> DataFrame:
    """Split cells by assigning each fingerprint to one subcell per pair of bands."""
    anchor_distance, *variant_distances = (
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in pivots
    )
    deltas = [f"{distance} - {anchor_distance}" for distance in variant_distances]
    n_bands = max_distance + _NUM_MATCHING_BANDS
    bands = {
        f"band_{i}": F.expr(f"xxhash64({i}, {', '.join(deltas[i::n_bands])})")
        for i in range(n_bands)
    }
    subcell_ids = [
        F.xxhash64("cell", *band_cols)
        for band_cols in combinations(bands, _NUM_MATCHING_BANDS)
    ]
    return rows.withColumns(bands).select(
        F.explode(F.array(*subcell_ids)).alias("cell"), "fingerprint"
    )


def _find_edges_in_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_by_size(
            batch["members"].value_lengths().to_numpy(), _DISTANCE_TABLE_ROWS
        ):
            members = batch["members"][row_slice]
            fingerprints = members.flatten().to_numpy()
            distances = hamming_distance(fingerprints[:, None], pivots)
            verified_pairs = [np.empty((2, 0), np.int64)]
            for indices in iter_candidate_pairs(
                members.value_parent_indices().to_numpy(), distances, max_distance
            ):
                candidate_pairs = fingerprints[np.stack(indices)]
                verified_pairs.append(
                    candidate_pairs[
                        :, hamming_distance(*candidate_pairs) <= max_distance
                    ]
                )
            yield pa.record_batch(
                list(build_spanning_edges(*np.hstack(verified_pairs))),
                ["node", "parent"],
            )
