"""Intermediate results that survive executor loss, and the shared folder that stores them."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Local sessions fall back to a temporary folder deleted at process exit."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    temp_folder = tempfile.mkdtemp(prefix="pulsemill-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Return the path for ``name`` in the shared folder, stable for the lifetime of this application."""
    return f"{get_shared_folder(spark)}/pulsemill-{spark.sparkContext.applicationId}/{name}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, and log it so that the output can be located."""
    folder = get_application_folder(spark, f"{prefix}-{uuid.uuid4().hex}")
    logger.info("writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` on the executors for the duration of the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
