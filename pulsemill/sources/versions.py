"""Versioned tables and models, stored as numbered folders.

Versions are committed atomically and are immutable, so a restarted job always sees a consistent
state. Cleanup of superseded versions is left to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.operators.ranking import latest_per_key
from pulsemill.runtime import files
from pulsemill.runtime.batches import create_local_dataframe

VERSION = "version"


class VersionStore:
    """A folder of versions, numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, version: int) -> str:
        """Return the path of the given version."""
        return f"{self.folder}/{VERSION}={version}"

    def newest(self) -> int:
        """Return the latest version number, or -1 if the store is empty."""
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.folder)
        )
        return max(
            (int(value) for key, _, value in name_parts if key == VERSION), default=-1
        )

    def newest_path(self) -> str:
        """Return the path of the latest version; raise ``FileNotFoundError`` if the store is empty."""
        latest_version = self.newest()
        if latest_version < 0:
            raise FileNotFoundError(f"{self.folder} holds no version yet")
        return self.path(latest_version)

    def next_path(self) -> str:
        """Return the path of the next version."""
        return self.path(self.newest() + 1)

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        path = self.next_path()
        files.publish(self.spark, path, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def put(self, df: DataFrame, version: int) -> None:
        """Write a micro-batch's output, using its batch ID as the version.

        The write is idempotent. A replayed micro-batch is still computed, since only then does Spark
        commit the state of a stateful stream.
        """
        with suppress(FileExistsError):
            files.publish(self.spark, self.path(version), df.write.parquet)


def read_latest_version(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame:
    """Read the latest version or unversioned table at ``path``; return an empty DataFrame if ``path`` is ``None``."""
    if path is None:
        return create_local_dataframe(spark, [], schema)
    store = VersionStore(spark, path)
    latest_version = store.newest()
    return spark.read.schema(schema).parquet(
        store.path(latest_version) if latest_version >= 0 else path
    )


class ChangeLog:
    """A keyed merge-on-read table to which each micro-batch writes only its changed rows.

    Compaction follows the carries of a binary counter: the second version compacts the first, the
    fourth all three before it, and so on. After n micro-batches, a reader merges at most log2(n) + 1
    versions, and each row has been rewritten at most that many times.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._versions = VersionStore(spark, folder)
        self._schema = schema
        self._keys = keys

    def put(self, changes: DataFrame, version: int) -> None:
        """Upsert one row per changed key. Must be called for every micro-batch, even one without changes."""
        to_compact = sorted(
            set(_get_required_versions(version - 1))
            - set(_get_required_versions(version))
        )
        if to_compact:
            changes = self._newest_rows(
                changes.withColumn(VERSION, F.lit(version)).unionByName(
                    self._scan(to_compact)
                )
            )
        self._versions.put(changes, version)

    def read(
        self,
        version: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the snapshot as of ``version`` (default: latest), which is empty before the first version.

        ``narrow`` filters to the keys of interest before versions are merged, so only those are shuffled.
        """
        versions = _get_required_versions(
            self._versions.newest() if version is None else version
        )
        if not versions:
            return create_local_dataframe(self._versions.spark, [], self._schema)
        df = self._scan(versions)
        if narrow:
            df = narrow(df).select(df.columns)
        return self._newest_rows(df) if len(versions) > 1 else df.drop(VERSION)

    def rows(self, version: int) -> DataFrame:
        """Return the rows stored up to ``version`` without deduplicating, which suits write-once keys."""
        return self._scan(_get_required_versions(version)).drop(VERSION)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        reader = self._versions.spark.read.schema(f"{self._schema}, {VERSION} int")
        return reader.option("basePath", self._versions.folder).parquet(
            *map(self._versions.path, versions)
        )

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, [VERSION]).drop(VERSION)


def _get_required_versions(version: int) -> list[int]:
    """Return the versions that together contain every change up to ``version``."""
    versions = []
    count = version + 1
    while count > 0:
        versions.append(count - 1)
        count &= count - 1
    return versions
