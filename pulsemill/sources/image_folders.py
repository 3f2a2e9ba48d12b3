"""Readers for folders of image files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.runtime import files
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import compute_task_count
from pulsemill.runtime.task_files import list_folder, open_mapped
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import is_parquet_path, read_table

_FOLDERS_PER_TASK = (1, 100)
_BYTES_PER_TASK = (2**20, 2**26)


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` as ``(file_path, content_type, file_bytes)``.

    Paths are relative to ``root``, and the content type is inferred from the file extension. Executors list the
    folders breadth-first and read the files directly, because Spark's file scan skips empty files and
    names that start with a dot or an underscore.
    """
    prefix = files.qualify_path(spark, root).rstrip("/") + "/"
    folders = create_local_dataframe(spark, [("",)], "file_path string")
    files_by_level = []
    while n_folders := folders.count():
        repartitioned = folders.repartition(
            compute_task_count(n_folders, *_FOLDERS_PER_TASK)
        )
        entries = materialize(
            repartitioned.mapInArrow(
                partial(_list_folders, prefix), "file_path string, size bigint"
            )
        )
        files_by_level.append(entries.filter(F.isnotnull("size")))
        folders = entries.filter(F.col("file_path").endswith("/"))
    all_files = reduce(DataFrame.union, files_by_level)

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_read_file(prefix + path) for path in paths.to_pylist()], pa.binary()
        )

    extension = F.lower(F.substring_index("file_path", ".", -1))
    n_tasks = compute_task_count(
        all_files.agg(F.sum("size")).first()[0] or 0, *_BYTES_PER_TASK
    )
    return all_files.repartition(n_tasks, "file_path").select(
        "file_path",
        F.when(extension == "png", "image/png")
        .when(extension.isin("jpg", "jpeg"), "image/jpeg")
        .alias("content_type"),
        read_files("file_path").alias("file_bytes"),
    )


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Read images from a folder, or from a ``*.parquet`` table that stores a folder's files."""
    return (
        read_table(spark, path)
        if is_parquet_path(path)
        else read_image_folder(spark, path)
    )


def _list_folders(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder. Subfolders have a trailing slash and a null size."""
    for folder in chain.from_iterable(
        batch["file_path"].to_pylist() for batch in batches
    ):
        entries = list_folder(prefix + folder)
        paths = [
            folder + entry.base_name + ("/" if entry.type == FileType.Directory else "")
            for entry in entries
        ]
        sizes = pa.array([entry.size for entry in entries], pa.int64())
        yield pa.record_batch(
            {"file_path": pa.array(paths, pa.string()), "size": sizes}
        )


def _read_file(path: str) -> bytes:
    with open_mapped(path) as file:
        return file.read()
