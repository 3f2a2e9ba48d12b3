"""Read and write token ids as flat binary files that can be memory-mapped for training.

Each shard in the output folder consists of three headerless little-endian arrays:

- ``<shard>.bin``: concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<shard>.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``<shard>.keys``: int64 document ids.

The ``shards.parquet`` manifest is written last. Its prefix sums give each shard's offset in the global token stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.llm.texts import chunk_by_size, text_or_empty, iter_text_slices
from pulsemill.llm.tokenizing import TokenEncoder
from pulsemill.operators.ordering import preceding_rows_window
from pulsemill.runtime import files
from pulsemill.runtime.task_files import create, open_mapped
from pulsemill.sources.tables import load_table, write_table

# Represents a null document id in a keys file.
NULL_KEY_SENTINEL = -(2**63)

_SHARD_EXTENSIONS = (".bin", ".idx", ".keys")
_ENCODE_BATCH_BYTES = 2**22
_READ_BATCH_TOKENS = 2**21
_SHARD_SCHEMA = (
    "run string, shard string, id_bytes bigint, n_docs bigint, n_tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[str] | None = ("doc_id",),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write shards to a new folder and return the shard manifest.

    Documents are range-partitioned and sorted by ``order``, with nulls first and ties broken by a hash of the key
    and text. With ``order=None``, storage order is preserved and no shuffle is needed. Writer tasks emit only one
    row of counts per shard.

    Null and empty texts produce only ``end_id``, duplicate rows are all written, and null keys round-trip as null.
    Empty input produces no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    worker_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    root = files.make_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = TokenEncoder(state["definition"], end_id)
        for shard_index, (run, run_batches) in enumerate(
            groupby(_iter_shard_batches(batches), itemgetter(0))
        ):
            shard = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}"
            shard_stats = _write_shard(
                f"{root}/{shard}", map(itemgetter(1), run_batches), state["encoder"]
            )
            yield pa.RecordBatch.from_pylist(
                [{"run": run, "shard": shard, **shard_stats}]
            )

    sharded_docs = (
        _shard_by_input_split(docs, key, text)
        if order is None
        else _shard_by_range(docs, order, key, text)
    )
    preceding_window = preceding_rows_window([], [F.length("run"), "run", "shard"])
    shards = sharded_docs.mapInArrow(write_partition, _SHARD_SCHEMA).withColumns(
        {
            "first_doc": F.coalesce(F.sum("n_docs").over(preceding_window), F.lit(0)),
            "first_token": F.coalesce(
                F.sum("n_tokens").over(preceding_window), F.lit(0)
            ),
        }
    )
    return write_table(shards.drop("run"), root, "shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents from token files, using one task per shard.

    ``start`` is the document's global token offset, and ``n_tokens`` includes the EOS token. ``ids`` holds the token
    ids as little-endian uint32 values, regardless of their width on disk.
    """
    root = files.qualify_path(spark, folder)
    shards = load_table(spark, root, "shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{root}/{shard['shard']}", shard["id_bytes"], shard["first_token"]
                )

    repartitioned = shards.repartition(max(shards.count(), 1))
    return repartitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _shard_by_range(
    docs: DataFrame, order: Sequence[str], key: str, text: str
) -> DataFrame:
    """Range-partition and sort documents, with one shard per partition.

    The sort key ends with the input partition id so that even identical rows can be split across partitions.
    """
    sort_key = F.struct(*order, F.xxhash64(key, text), F.spark_partition_id()).alias(
        "place"
    )
    keyed_docs = docs.select(
        sort_key, F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")
    )
    sorted_docs = keyed_docs.repartitionByRange("place").sortWithinPartitions("place")
    return sorted_docs.select(
        F.lit("").alias("run"), "key", text_or_empty("text").alias("text")
    )


def _shard_by_input_split(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Assign each input file split its own ``run`` id, formatted to sort in storage order."""
    run = F.concat(
        F.input_file_name(), F.lpad(F.input_file_block_start().cast("string"), 20, "0")
    )
    return docs.select(
        run.alias("run"),
        F.col(key).cast("bigint").alias("key"),
        text_or_empty(text).alias("text"),
    )


def _iter_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches into size-bounded sub-batches that each have a single ``run`` id."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        ):
            rows = batch[start:end]
            yield from (
                (rows["run"][0].as_py(), rows[row_slice])
                for row_slice in iter_text_slices(rows["text"], _ENCODE_BATCH_BYTES)
            )


def _write_shard(
    path: str, batches: Iterable[pa.RecordBatch], encoder: TokenEncoder
) -> dict[str, int]:
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, key_file = (
            stack.enter_context(create(path + ext)) for ext in _SHARD_EXTENSIONS
        )
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, token_counts = encoder.encode(batch["text"])
            token_file.write(token_ids)
            offset_file.write((n_tokens + np.cumsum(token_counts)).astype("<u8"))
            key_file.write(
                batch["key"].fill_null(NULL_KEY_SENTINEL).to_numpy().astype("<i8")
            )
            n_docs += len(token_counts)
            n_tokens += len(token_ids)
    return {"id_bytes": encoder.dtype.itemsize, "n_docs": n_docs, "n_tokens": n_tokens}


def _read_shard(
    path: str, id_bytes: int, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        token_file, offset_file, key_file = (
            stack.enter_context(open_mapped(path + ext)) for ext in _SHARD_EXTENSIONS
        )
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        keys = np.frombuffer(key_file.read_buffer(), "<i8")
        for doc_slice in chunk_by_size(np.diff(offsets), _READ_BATCH_TOKENS):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            token_file.seek(bounds[0] * id_bytes)
            token_ids = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * id_bytes),
                f"<u{id_bytes}",
            ).astype("<u4")
            byte_offsets = ((bounds - bounds[0]) * token_ids.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        keys[doc_slice], mask=keys[doc_slice] == NULL_KEY_SENTINEL
                    ),
                    "start": shard_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )
