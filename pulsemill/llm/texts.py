"""Texts and their words, as column expressions and as Arrow arrays inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pulsemill.functions.columns import ColumnOrName, to_column
from pulsemill.functions.draws import deterministic_uniform

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# How much text a task works on at once, and what a row counts besides its text.
SLICE_BYTES = 2**19
ROW_OVERHEAD_BYTES = 64


def text_or_empty(text: ColumnOrName) -> Column:
    """Read null as the empty text, and bytes that are not UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(to_column(text).cast("string"), F.lit("")))


def word_count(text: ColumnOrName) -> Column:
    """Count a text's words; null has none."""
    return F.regexp_count(
        F.coalesce(to_column(text), F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")


def sample_texts(df: DataFrame, text: str, size: int, seed: int) -> DataFrame:
    """Draw at most ``size`` distinct texts to fit a model on, the same ones in any row order."""
    draw = deterministic_uniform(["text"], seed, "fit")
    drawn = df.select(text_or_empty(text).alias("text")).where(
        draw < size / max(df.count(), 1)
    )
    return drawn.distinct().orderBy(draw).limit(size)


def map_texts(
    text: ColumnOrName,
    compute: Callable[[pa.Array], pa.Array | list],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``compute``, which gives one value per text, to bounded slices of a text column without nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(compute(texts[rows]), arrow_type)
            for rows in iter_text_slices(texts, slice_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return apply_to_batch(text_or_empty(text))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut an array into runs of whole texts of about ``size`` bytes."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES, size)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to at most ``limit`` besides their first item."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
        if end > start
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and for each word the index of its text."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(pieces).filter(is_word).to_numpy(),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return where each of consecutive runs of these lengths starts, and last where they end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
