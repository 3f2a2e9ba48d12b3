"""Read and write WARC archives with payload deduplication, and resolve their revisit records.

The record that stores each payload is chosen from headers alone. Payloads are not shuffled as long as the table of
duplicate digests is small enough to broadcast; otherwise they go through a join that salts hot digests.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsemill.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Capture,
    read_records,
    build_response_record,
    build_revisit_record,
)
from pulsemill.operators.joins import join_lookup
from pulsemill.runtime import files
from pulsemill.runtime.task_files import create, open_mapped
from pulsemill.runtime.workspace import materialize

_HEADER_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint"
_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_payload_bytes: int = 0,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
) -> int:
    """Write one record per row to ``*.warc.gz`` files in a new directory and return the record count.

    Among rows with identical payloads of at least ``min_payload_bytes``, the one with the largest (key, url) becomes
    the response and the rest become revisits. Smaller payloads are always responses. All headers are regenerated and
    dated ``captured_at`` (default: now). To deduplicate existing archives, pass the output of ``resolve_revisits``.

    Payloads may be binary or UTF-8 text of any length; null is treated as empty. A null key sorts lowest and is read
    back as null; a null url is written as ``about:blank``. Rows with the same key, url and payload produce identical
    records. Empty input produces an empty directory, and other columns are ignored.
    """
    root = files.make_folder(pages.sparkSession, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _to_record(row, date) for batch in batches for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            num_written = 0
            with create(
                f"{root}/part-{TaskContext.get().partitionId():07d}.warc.gz"
            ) as archive:
                for record in chain([first_record], records):
                    archive.write(record)
                    num_written += 1
            yield pa.record_batch({"written": [num_written]})

    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.struct(
            F.col(key).cast("bigint").alias("page_id"),
            F.make_valid_utf8(url).alias("url"),
        ).alias("capture"),
        F.unhex(F.sha1(content)).alias("sha1"),
        F.octet_length(content).alias("payload_bytes"),
        content.alias("payload"),
    )
    counts = _deduplicate_payloads(captures, min_payload_bytes).mapInArrow(
        write_partition, "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Stream response and revisit records from a directory's ``*.warc.gz`` files, verifying each payload digest.

    ``payload_digest`` is the uppercase base32 SHA-1 without an algorithm prefix. A revisit's ``payload_bytes`` and
    ``payload`` are null until it is resolved. A corrupt archive fails the read.
    """
    schema = StructType.fromDDL(
        _HEADER_SCHEMA + (", payload binary" if with_payloads else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_mapped(path) as archive, gzip.open(archive) as stream:
                for records in batched(read_records(stream), _RECORDS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    return archives.select("path").mapInArrow(read_files, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on digest to fill in ``refers_to``, ``payload_bytes`` and, if present, ``payload``.

    ``refers_to`` is the matching response's page ID, or the largest if several match. It is null for responses and
    for unmatched revisits. ``records`` is scanned more than once, so materialize it first.
    """
    is_revisit = F.col("record_type") == REVISIT
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisit_digests = records.where(is_revisit).select("payload_digest").distinct()
    responses = records.where(F.col("record_type") == RESPONSE).join(
        revisit_digests, "payload_digest", "left_semi"
    )
    originals = responses.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", *payload_columns)).alias("original")
    )
    joined = join_lookup(records, materialize(originals), ["payload_digest"])
    resolved = joined.withColumns(
        {name: F.coalesce(name, f"original.{name}") for name in payload_columns}
    )
    return resolved.select(
        *records.columns,
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
    )


def _deduplicate_payloads(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Null out each duplicate payload and set ``original`` to the capture that stores it."""
    headers = captures.where(F.col("payload_bytes") >= min_payload_bytes).select(
        "sha1", "capture"
    )
    groups = headers.groupBy("sha1").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    joined = join_lookup(
        captures,
        materialize(groups.where(F.col("copies") > 1).drop("copies")),
        ["sha1"],
    )
    original = F.when(F.col("original") != F.col("capture"), F.col("original"))
    return joined.withColumns(
        {"original": original, "payload": F.when(F.isnull(original), F.col("payload"))}
    )


def _to_record(row: dict, date: str) -> bytes:
    capture = Capture(**row["capture"])
    if row["original"] is None:
        return build_response_record(capture, date, row["sha1"], row["payload"])
    return build_revisit_record(
        capture, date, row["sha1"], row["payload_bytes"], Capture(**row["original"])
    )
