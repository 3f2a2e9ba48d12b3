"""Batch and streaming readers for Parquet tables, and writers that never overwrite existing data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsemill.runtime import files
from pulsemill.runtime.session import run_concurrently

# Default maximum number of new files per micro-batch.
MAX_FILES_PER_TRIGGER = 1000


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def is_parquet_path(path: str) -> bool:
    """Return whether a path has the ``.parquet`` suffix that distinguishes a table from a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read Parquet at ``path``. With ``recursive``, search all subfolders and read only ``*.parquet`` files."""
    options = (
        {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}
        if recursive
        else {}
    )
    return spark.read.options(**options).parquet(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder``."""
    return read_table(spark, table_path(folder, name))


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files: int = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, at most ``max_files`` per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new table in ``folder`` and read it back; fail if the table already exists."""
    path = table_path(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession,
    folder: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return the written tables keyed by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(table_builders[name](), folder, name)

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in table_builders}
    )
