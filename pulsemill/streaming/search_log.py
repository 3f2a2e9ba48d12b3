"""Incrementally update the search log and its quality metrics from a stream of API calls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.clicks import (
    LOG_SCHEMA,
    click_position_counts,
    click_metrics_from_counts,
)
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.records import patch_records
from pulsemill.operators.search_calls import (
    CALL_SCHEMA,
    GET,
    call_outcomes,
    merge_calls,
    validate_calls,
)
from pulsemill.runtime.session import run_concurrently
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.versions import ChangeLog, VersionStore, read_latest_version
from pulsemill.streaming.runner import start_stream

# Number of record id hash buckets. State files are sorted by bucket so that scans can skip unaffected buckets.
NUM_BUCKETS = 4096

_COUNTS_SCHEMA = "link_pos int, n_searches bigint"
_INITIAL_SCHEMA = "record_id string, link_pos int, bucket int"


class SearchLogTracker:
    """Applies API calls to a stored log in event-time order, however late they arrive.

    A late call can change the outcome of every later call to the same record, so valid calls are persisted
    and each micro-batch replays only the records it affects. Metrics are derived from counts per click
    position, which each micro-batch updates with a delta. Only the first micro-batch scans the full
    stored log. Invalid calls are quarantined in ``invalid``.

    A replay needs only the id and click position of a stored record. Updates to the record are persisted
    as a patch, so its query and results are never copied out of the stored log.
    """

    def __init__(self, stored_log: DataFrame, folder: str):
        self._spark = spark = stored_log.sparkSession
        self._stored = stored_log
        self._positions = stored_log.select("record_id", "link_pos")
        self._folder = folder
        self._initial = VersionStore(spark, f"{folder}/initial")
        self._calls = ChangeLog(
            spark,
            f"{folder}/calls",
            f"{CALL_SCHEMA}, bucket int",
            ["bucket", "call_id"],
        )
        record_schema = (
            f"{LOG_SCHEMA}, is_present boolean, is_patch boolean, bucket int"
        )
        self._records = ChangeLog(
            spark, f"{folder}/records", record_schema, ["bucket", "record_id"]
        )
        self._invalid = VersionStore(spark, f"{folder}/invalid")
        self._counts = VersionStore(spark, f"{folder}/counts")
        self._metrics = VersionStore(spark, f"{folder}/metrics")

    def start(self, calls: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming a stream of calls."""
        return start_stream(
            calls.writeStream.foreachBatch(self.take_delivery), self._folder, interval
        )

    def log(self) -> DataFrame:
        """Return the log as of the latest micro-batch."""
        return _merge_replayed_records(self._stored, self._records.read())

    def metrics(self) -> DataFrame:
        """Return the ``click_metrics`` as of the latest micro-batch."""
        return click_metrics_from_counts(self._counts_after(self._counts.newest()))

    def take_delivery(self, calls: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. This is idempotent, so it is safe to retry after a restart."""
        validated = materialize(validate_calls(calls))
        changes = validated.filter(F.isnull("reason") & (F.col("verb") != GET))
        steps = {
            "invalid": lambda: self._invalid.put(
                validated.filter(F.isnotnull("reason")), batch_id
            ),
            "calls": lambda: self._calls.put(
                _bucket_and_sort(changes.drop("reason")), batch_id
            ),
            "records": lambda: self._replay(changes, batch_id),
        }
        if not batch_id:
            steps["initial"] = lambda: self._initial.put(
                _bucket_and_sort(self._positions, clustered=True), batch_id
            )
        run_concurrently(calls.sparkSession, steps)
        self._metrics.put(
            click_metrics_from_counts(self._counts_after(batch_id)), batch_id
        )

    def _replay(self, changes: DataFrame, batch_id: int) -> None:
        affected_ids = materialize(changes.select("record_id").distinct())
        if batch_id:
            filter_affected = _build_record_filter(affected_ids)
            initial = read_latest_version(
                self._spark, self._initial.folder, _INITIAL_SCHEMA
            )
            stored_positions = materialize(filter_affected(initial).drop("bucket"))
            previous_positions = _merge_replayed_records(
                stored_positions, self._records.read(batch_id - 1, filter_affected)
            )
            previous_calls = self._calls.read(batch_id - 1, filter_affected).drop(
                "bucket"
            )
            changes = changes.unionByName(
                previous_calls, allowMissingColumns=True
            ).dropDuplicates(["call_id"])
        else:
            stored_positions = previous_positions = materialize(
                join_lookup(self._positions, affected_ids, ["record_id"], "left_semi")
            )
        live_records = materialize(_get_live_records(stored_positions, changes))
        tombstones = materialize(
            affected_ids.join(live_records, "record_id", "left_anti").withColumn(
                "is_present", F.lit(False)
            )
        )
        count_deltas = live_records.select("position", F.lit(1)).union(
            previous_positions.select("link_pos", F.lit(-1))
        )
        counts = self._counts_after(batch_id - 1).union(count_deltas)
        self._records.put(
            _bucket_and_sort(
                live_records.drop("position").unionByName(
                    tombstones, allowMissingColumns=True
                )
            ),
            batch_id,
        )
        self._counts.put(
            counts.groupBy("link_pos").agg(F.sum("n_searches").alias("n_searches")),
            batch_id,
        )

    def _counts_after(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return click_position_counts(self._stored)
        return read_latest_version(
            self._spark, self._counts.path(batch_id), _COUNTS_SCHEMA
        )


def _get_live_records(positions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the records that exist after applying these calls, each with its final click ``position``.

    Records from the stored ``positions`` are flagged ``is_patch`` and are null in every field that no call has set.
    """
    null_cols = [
        F.lit(None).alias(name) for name in ("query_text", "results", "link_pos")
    ]
    empty_patches = positions.select(
        "record_id", F.struct("link_pos").alias("stored"), *null_cols
    )
    merged = merge_calls(
        empty_patches,
        call_outcomes(positions, changes).withColumn("stored", F.lit(None)),
    )
    position = F.coalesce("link_pos", "stored.link_pos")
    flagged = merged.withColumns(
        {
            "is_present": F.lit(True),
            "is_patch": F.isnotnull("stored"),
            "position": position,
        }
    )
    return flagged.filter(F.isnotnull("record_id")).drop("stored")


def _merge_replayed_records(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    """Merge replayed rows into ``stored``, keeping its columns. Non-patch rows replace or delete their record."""
    is_patch = F.col("is_patch").eqNullSafe(True)
    overwrites = replayed.filter(~is_patch)
    retained = stored.join(overwrites, "record_id", "left_anti")
    patched = patch_records(
        retained, replayed.filter(is_patch), "record_id", order=["record_id"]
    )
    return patched.unionByName(overwrites.filter("is_present").select(stored.columns))


def _bucket_and_sort(df: DataFrame, clustered: bool = False) -> DataFrame:
    """Add ``bucket`` and sort each partition by it. If ``clustered``, repartition by bucket first."""
    bucketed = df.withColumn("bucket", F.pmod(F.hash("record_id"), F.lit(NUM_BUCKETS)))
    return (
        bucketed.repartition("bucket") if clustered else bucketed
    ).sortWithinPartitions("bucket")


def _build_record_filter(record_ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters state rows to these records, using predicate pushdown on ``bucket``."""
    buckets = [
        row.bucket
        for row in _bucket_and_sort(record_ids).select("bucket").distinct().collect()
    ]
    in_buckets = F.expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")
    return lambda df: join_lookup(
        df.filter(in_buckets), record_ids, ["record_id"], "left_semi"
    )
