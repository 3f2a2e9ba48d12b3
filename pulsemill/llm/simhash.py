"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance.

Texts are scanned once. All later steps operate on distinct fingerprints, so any number of exact duplicates
collapses to a single row.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName
from pulsemill.llm.components import find_connected_components
from pulsemill.llm.pivot_tables import find_near_duplicate_edges
from pulsemill.llm.texts import map_texts, counts_to_offsets, split_words
from pulsemill.operators.joins import join_lookup
from pulsemill.runtime.workspace import materialize

HASH_SEED = 42

# Lookup table: row v holds the bits of byte value v, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, shingle words are joined with spaces, and repeated shingles count every time. A
    text shorter than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Texts are never truncated, and a tied bit vote resolves to 0.
    There is one output row per input row, including duplicates. ``component_id`` is null only if every key in the
    component is null. Empty input gives empty output, and other columns are ignored.
    """
    clustered = _with_components(
        docs.select(F.col(key).alias("key"), simhash(text, shingle_words)), max_distance
    )
    return clustered.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("first", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest key in each component, with its columns unchanged.

    Null keys sort last, and ties are broken by text hash. If rows have the same key and text, an arbitrary one
    is kept.
    """
    sort_key = F.struct(
        F.isnull(key).alias("is_last"),
        F.col(key).alias("id"),
        F.xxhash64(text).alias("tie"),
    )
    clustered = _with_components(
        docs.select(sort_key, simhash(text, shingle_words)), max_distance
    )
    key_counts = (
        clustered.filter(F.isnotnull("first"))
        .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )

    keyed_docs = docs.select(sort_key.alias("key"), F.struct("*").alias("row"))
    deduped = join_lookup(
        keyed_docs, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select("key")
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            join_lookup(keyed_docs, tied_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduped.select("row.*")


def _with_components(keyed_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``first``, the smallest key in each row's component, or null for single-row components."""
    fingerprints = materialize(keyed_fingerprints.toDF("key", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("size")
        )
    )
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    dup_components = materialize(
        components.filter(F.col("size") > 1).select("root", "first")
    )
    min_keys = (
        join_lookup(roots, dup_components, ["root"], "inner")
        .select("fingerprint", "first")
        .union(dup_components)
    )
    return join_lookup(fingerprints, materialize(min_keys), ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    shingles, text_indices = _build_shingles(texts, shingle_words)
    shingle_bytes = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingle_bytes, repeat(HASH_SEED)),
        "<u8",
        len(shingle_bytes),
    )
    byte_counts = (
        np.bincount(
            text_indices * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack([counts @ _BYTE_BITS for counts in byte_counts])
    is_set = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _build_shingles(texts: pa.Array, shingle_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened shingles of all texts and the text index of each shingle."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    separator = pa.scalar(" ", words.type)
    n_windows = max(len(words) - shingle_words + 1, 0)
    windows = pc.binary_join_element_wise(
        *(words[i : i + n_windows] for i in range(shingle_words)), separator
    )
    is_within_text = text_indices[:n_windows] == text_indices[shingle_words - 1 :]

    n_words = np.bincount(text_indices, minlength=len(texts))
    is_short = (n_words > 0) & (n_words < shingle_words)
    short_shingles = pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(n_words), words).filter(is_short),
        separator,
    )
    shingles = pa.concat_arrays([windows.filter(is_within_text), short_shingles])
    return shingles, np.concatenate(
        [text_indices[:n_windows][is_within_text], np.flatnonzero(is_short)]
    )
