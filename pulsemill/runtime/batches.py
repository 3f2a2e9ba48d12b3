"""Conversion and aggregation of numeric data across DataFrames, Arrow batches and NumPy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of partial sums merged at one node of the aggregation tree.
FAN_IN = 32
# Approximate input size per node; the fan-in is reduced for large partial sums to fit it.
FAN_IN_BYTES = 2**24
# Approximate batch size for a Python worker processing wide rows.
BATCH_BYTES = 2**22

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTIAL_SUM_SCHEMA = "part bigint, total binary"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model weights or a learning curve."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to matrix rows; ``dtype=None`` keeps the input type."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or len(vectors.value_lengths().unique()) != 1:
        raise ValueError("vectors must be present and of one size")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(
        len(vectors), len(values) // len(vectors)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def iter_row_chunks(matrix: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Split a matrix into chunks of at most ``size`` rows to bound downstream memory use."""
    size = max(size, 1)
    return (matrix[start : start + size] for start in range(0, len(matrix), size))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for jobs that run inside the context.

    A worker holds several copies of a batch, so Spark's default limit uses a lot of memory on wide rows such as images.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF_KEY)
    spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, previous_limit)


def map_vectors(
    vectors: Column | str, func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to an array column in bounded chunks, returning double arrays and preserving nulls."""

    def apply_to_non_null(non_null_vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(non_null_vectors, None)
        chunks = iter_row_chunks(matrix, BATCH_BYTES // max(matrix[0].nbytes, 1))
        return from_matrix(
            np.concatenate(
                [func(chunk.astype(np.float64, copy=False)) for chunk in chunks]
            )
        )

    @F.arrow_udf("array<double>")
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), pa.list_(pa.float64()))
        if not batch.null_count:
            return apply_to_non_null(batch)
        valid_mask = batch.is_valid().to_numpy(zero_copy_only=False)
        return apply_to_non_null(batch.drop_null()).take(
            pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
        )

    return apply_to_batch(vectors)


def sum_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    array_bytes: int = 1,
) -> np.ndarray | None:
    """Sum the equal-sized arrays that ``partition_func`` yields for each partition's batches.

    Partial sums are tree-aggregated in partition order, so no node holds more than ``FAN_IN`` of them
    and the result is bitwise reproducible. Returns a flat array, or ``None`` if nothing was yielded.
    For large arrays, pass their size as ``array_bytes`` to reduce the fan-in.
    """
    fan_in = min(FAN_IN, max(FAN_IN_BYTES // array_bytes, 2))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partition_func(batch for batch in batches if batch.num_rows))
        if isinstance(total, np.ndarray):
            yield from _serialize_partial_sum(
                TaskContext.get().partitionId(), total
            ).to_batches()

    def merge_group(partial_sums: pa.Table) -> pa.Table:
        return _serialize_partial_sum(
            partial_sums["part"][0].as_py() // fan_in, _merge_partial_sums(partial_sums)
        )

    partial_sums = df.mapInArrow(sum_batches, _PARTIAL_SUM_SCHEMA)
    n_partial_sums = df.rdd.getNumPartitions()
    while n_partial_sums > fan_in:
        grouped = partial_sums.groupBy(F.floor(F.col("part") / fan_in))
        partial_sums = grouped.applyInArrow(merge_group, _PARTIAL_SUM_SCHEMA)
        n_partial_sums = math.ceil(n_partial_sums / fan_in)
    rows = sorted(partial_sums.collect())
    return sum(np.frombuffer(row.total) for row in rows) if rows else None


def _serialize_partial_sum(part: int, total: np.ndarray) -> pa.Table:
    return pa.table({"part": [part], "total": [total.astype(np.float64).tobytes()]})


def _merge_partial_sums(partial_sums: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(total.as_buffer())
        for total in partial_sums.sort_by("part")["total"]
    )
