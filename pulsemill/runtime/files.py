"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` (absolute, with a scheme), as Spark's scans report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder and return its qualified path; fail if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file; fail if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of a file or folder's qualified path, size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return hashlib.sha256(
        f"{qualify_path(spark, path)} {size} {mtime}".encode()
    ).hexdigest()[:16]


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` with a staging path, then commit its output by renaming it to ``path``.

    Readers therefore never see partial output. Nothing is overwritten: ``FileExistsError`` is raised if
    ``path`` already exists. Leftover staging folders stay under ``_drafts``, which Spark's scans ignore.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    staging_path = f"{hadoop_path.getParent().toString()}/_drafts/{uuid.uuid4().hex}"
    _, staging_hadoop_path = _resolve_hadoop_path(spark, staging_path)
    write(staging_path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(staging_hadoop_path, hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")
