"""Incrementally update churn labels from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.churn import (
    INACTIVITY_DAYS,
    label_inactive_users,
    get_last_visits,
)
from pulsemill.sources.versions import ChangeLog
from pulsemill.streaming.runner import start_stream

# The only impression log columns that this job reads.
VISIT_SCHEMA = "user_id bigint, audit_timestamp bigint"


class ChurnTracker:
    """Tracks each user's last visit in Spark's state store and writes the users seen in each micro-batch.

    There is no watermark, because user state never expires and late rows must still count. Labels are
    computed on read, so an inactive user's label stays current without rewriting their row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._visits = ChangeLog(
            spark, f"{folder}/visits", "user_id bigint, last_ms bigint", ["user_id"]
        )

    def start(
        self, impressions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming a stream of impressions."""
        writer = get_last_visits(
            impressions, "user_id", "audit_timestamp"
        ).writeStream.outputMode("update")
        return start_stream(
            writer.foreachBatch(self._visits.put), self._folder, interval
        )

    def labels(self, inactivity_days: float = INACTIVITY_DAYS) -> DataFrame:
        """Return ``(user_id, last_ms, days_absent, is_churn)`` for every user seen so far."""
        return label_inactive_users(self._visits.read(), inactivity_days)
