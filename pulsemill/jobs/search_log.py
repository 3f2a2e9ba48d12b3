"""Build the search log and merge metrics service calls into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.operators import search_calls
from pulsemill.operators.clicks import LOG_SCHEMA, attribute_clicks
from pulsemill.runtime.session import run_concurrently
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import read_table, stream_table, write_table
from pulsemill.sources.versions import VersionStore, read_latest_version
from pulsemill.streaming.search_log import SearchLogTracker


def run_click_log(
    spark: SparkSession, searches_path: str, events_path: str, folder: str
) -> DataFrame:
    """Write the ``click_log`` table from browser events, with one nested record per search."""
    log_df = attribute_clicks(
        read_table(spark, searches_path), read_table(spark, events_path)
    )
    return write_table(log_df, folder, "click_log")


def run_log_merge(
    spark: SparkSession, log_path: str, calls_path: str, folder: str
) -> DataFrame:
    """Merge calls into an existing search log, and write new versions of ``log``, ``invalid`` and ``not_applied``.

    The input log is never modified, so rerunning an interrupted job gives the same result. Returns the merged log.
    """
    log_df = read_latest_version(spark, log_path, LOG_SCHEMA)
    outcomes_df = materialize(
        search_calls.call_outcomes(
            log_df, search_calls.validate_calls(read_table(spark, calls_path))
        )
    )
    invalid_df = outcomes_df.filter(F.col("outcome") == search_calls.INVALID).drop(
        "outcome"
    )
    unapplied_df = outcomes_df.filter(
        F.col("outcome").isin(*search_calls.UNAPPLIED_OUTCOMES)
    ).drop("reason")
    written_tables = run_concurrently(
        spark,
        {
            "log": lambda: VersionStore(spark, f"{folder}/log").add(
                search_calls.merge_calls(log_df, outcomes_df)
            ),
            "invalid": lambda: VersionStore(spark, f"{folder}/invalid").add(invalid_df),
            "not_applied": lambda: VersionStore(spark, f"{folder}/not_applied").add(
                unapplied_df
            ),
        },
    )
    return written_tables["log"]


def run_click_metrics_stream(
    spark: SparkSession,
    calls_path: str,
    state_folder: str,
    initial_log: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the search log and its quality metrics from a stream of calls, and return the latest metrics."""
    tracker = SearchLogTracker(
        read_latest_version(spark, initial_log, LOG_SCHEMA), state_folder
    )
    tracker.start(
        stream_table(spark, calls_path, search_calls.CALL_SCHEMA), interval
    ).awaitTermination()
    return tracker.metrics()
