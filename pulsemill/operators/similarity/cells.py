"""Inverted file (IVF) index that clusters documents into k-means cells so each query probes only a subset.

Queries and documents are equi-joined on the cell. Cells with many documents or many queries are split
into tiles of bounded size, and each tile emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import expand_struct_once, literal_array
from pulsemill.functions.draws import deterministic_uniform
from pulsemill.operators.sampling import sample_rows
from pulsemill.operators.similarity.matching import (
    DOCUMENT,
    QUERY,
    VECTOR,
    HitCriteria,
    DocumentBlock,
    to_normalized_matrix,
)
from pulsemill.runtime.batches import iter_row_chunks, sum_partitions
from pulsemill.runtime.workspace import materialize

# Approximate limits on the rows and vector elements in each side (queries or documents) of a tile.
TILE_ROWS = 32_768
TILE_VALUES = 2**23

_KMEANS_ITERATIONS = 4
_ROWS_PER_CHUNK = 512
# Added to a cell's radius before pruning, to allow for floating-point error in arccos.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Index training parameters. All documents are indexed regardless, and exact results are unaffected.

    Attributes:
        max_cells: Maximum number of cells. Their centroids are sent to every task.
        sample_per_cell: Number of documents sampled per cell to fit the centroids.
        tuning_searches: Number of queries used to measure the recall of approximate search.
        seed: Random seed for both samples.
    """

    max_cells: int = 8192
    sample_per_cell: int = 64
    tuning_searches: int = 1000
    seed: int = 0


def hit_schema(queries: DataFrame, documents: DataFrame) -> str:
    """Return the schema of ``DocumentBlock.hits`` for the key types of these DataFrames."""
    query_type = queries.schema[QUERY].dataType
    doc_type = documents.schema[DOCUMENT].dataType
    return f"{QUERY} {query_type.simpleString()}, rank int, {DOCUMENT} {doc_type.simpleString()}, certainty double"


@dataclass(frozen=True)
class CellIndex:
    """IVF index. ``members`` is ``(document, vector, cell)``; ``radii`` are angular cell radii, NaN if empty."""

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, documents: DataFrame, n_documents: int, settings: IndexSettings
    ) -> CellIndex:
        """Index all documents into about ``sqrt(n_documents)`` cells, up to ``settings.max_cells``."""
        centroids = _fit_centroids(documents, n_documents, settings)

        @F.arrow_udf("cell int, cosine double")
        def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
            cells, cosines = _assign_to_centroids(
                to_normalized_matrix(vectors), centroids
            )
            return pa.StructArray.from_arrays(
                [cells.astype(np.int32), cosines], ["cell", "cosine"]
            )

        members = materialize(
            documents.select("*", expand_struct_once(find_nearest_centroid(VECTOR)))
        )
        sizes = np.zeros(len(centroids), int)
        radii = np.full(len(centroids), np.nan)
        for cell, size, min_cosine in (
            members.groupBy("cell").agg(F.count("*"), F.min("cosine")).collect()
        ):
            sizes[cell] = size
            radii[cell] = _angle(min_cosine)
        return cls(members.drop("cosine"), centroids, sizes, radii)

    def nearest_cells(self, n_probes: int) -> Column:
        """Return the ``n_probes`` cells whose centroids are nearest to the query vector."""
        return self._choose_cells(
            lambda angles, _: _nearest_cells_mask(angles, n_probes), F.lit(0.0)
        )

    def reachable_cells(self, certainty: Column) -> Column:
        """Return every cell that, by the triangle inequality, could contain a hit with at least this certainty."""
        radii = self.radii + _ANGLE_TOLERANCE
        return self._choose_cells(
            lambda angles, threshold: angles - radii <= _angle(2 * threshold - 1),
            certainty,
        )

    def search(self, queries: DataFrame, criteria: HitCriteria) -> DataFrame:
        """Probe the listed cells for each ``(query, vector, cells)`` row and return the hits per tile."""
        probes_df = queries.select(QUERY, VECTOR, F.explode("cells").alias("cell"))
        query_counts = np.zeros_like(self.sizes)
        for cell, count in probes_df.groupBy("cell").count().collect():
            query_counts[cell] = count

        def search_tile(probes: pa.Table, docs: pa.Table) -> pa.Table:
            return (
                DocumentBlock(docs, criteria).hits(probes)
                if probes.num_rows and docs.num_rows
                else pa.table({})
            )

        keys = ["cell", f"{QUERY}_part", f"{DOCUMENT}_part"]
        tile_rows = min(TILE_ROWS, math.ceil(TILE_VALUES / self.centres.shape[1]))
        query_tiles = _replicate_to_tiles(
            probes_df, QUERY, query_counts, DOCUMENT, self.sizes, tile_rows
        ).groupBy(*keys)
        doc_tiles = _replicate_to_tiles(
            self.members, DOCUMENT, self.sizes, QUERY, query_counts, tile_rows
        ).groupBy(*keys)
        return query_tiles.cogroup(doc_tiles).applyInArrow(
            search_tile, hit_schema(queries, self.members)
        )

    def search_everywhere(self, queries: DataFrame, criteria: HitCriteria) -> DataFrame:
        """Return per-tile hits for ``(query, vector)`` rows by brute force, treating all documents as one cell."""
        members = self.members.withColumn("cell", F.lit(0))
        flat_index = replace(self, members=members, sizes=self.sizes.sum(keepdims=True))
        return flat_index.search(
            queries.withColumn("cells", F.array(F.lit(0))), criteria
        )

    def _choose_cells(
        self, mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], certainty: Column
    ) -> Column:
        centroids = self.centres

        @F.arrow_udf("array<int>")
        def select_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            chunks = iter_row_chunks(
                np.column_stack([to_normalized_matrix(vectors), thresholds.to_numpy()]),
                _ROWS_PER_CHUNK,
            )
            masks = (
                mask_fn(_angle(chunk[:, :-1] @ centroids.T), chunk[:, -1:])
                for chunk in chunks
            )
            return pa.array(
                [np.flatnonzero(row).astype(np.int32) for mask in masks for row in mask]
            )

        return select_cells(VECTOR, certainty)


def _replicate_to_tiles(
    rows: DataFrame,
    key: str,
    counts: np.ndarray,
    other_key: str,
    other_counts: np.ndarray,
    tile_rows: int,
) -> DataFrame:
    """Hash-partition one side of each cell and replicate its rows across the other side's partitions."""
    n_parts, n_other_parts = (
        F.get(
            literal_array(
                [math.ceil(count / tile_rows) for count in side_counts], "int"
            ),
            "cell",
        )
        for side_counts in (counts, other_counts)
    )
    return rows.filter((n_parts > 0) & (n_other_parts > 0)).select(
        "*",
        F.pmod(F.hash(key), n_parts).alias(f"{key}_part"),
        F.explode(F.sequence(F.lit(0), n_other_parts - 1)).alias(f"{other_key}_part"),
    )


def _fit_centroids(
    documents: DataFrame, n_documents: int, settings: IndexSettings
) -> np.ndarray:
    """Run spherical k-means on a sample. The centroids affect search cost, not which documents are indexed."""
    seed = settings.seed
    n_cells = min(math.isqrt(n_documents), settings.max_cells)
    is_sampled = (
        deterministic_uniform([DOCUMENT], seed, "centres")
        < settings.sample_per_cell * n_cells / n_documents
    )
    sample_df = materialize(documents.filter(is_sampled).hint("rebalance", DOCUMENT))
    centroids = to_normalized_matrix(
        sample_rows(sample_df, [DOCUMENT], seed, n_cells)
        .toArrow()
        .sort_by("draw")[VECTOR]
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _update_centroids(sample_df, centroids)
    return centroids


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def sum_vectors_by_cell(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_normalized_matrix(batch[VECTOR])
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_to_centroids(vectors, centroids)[0], vectors)
        return sums

    sums = sum_partitions(
        sample_df, lambda batches: map(sum_vectors_by_cell, batches)
    ).reshape(centroids.shape)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _assign_to_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of each vector's nearest centroid."""
    cells = np.concatenate(
        [
            (rows @ centroids.T).argmax(axis=1)
            for rows in iter_row_chunks(vectors, _ROWS_PER_CHUNK)
        ]
    )
    return cells, (vectors * centroids[cells]).sum(axis=1)


def _nearest_cells_mask(angles: np.ndarray, n_probes: int) -> np.ndarray:
    kth = min(n_probes, angles.shape[1]) - 1
    return angles <= np.partition(angles, kth, axis=1)[:, [kth]]


def _angle(cosine: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))
