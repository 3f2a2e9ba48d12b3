"""Queries over ``search_log`` and ``search_log_calls``, and over ``search_requests`` with their ``search_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.jobs.search_log import (
    run_click_log,
    run_click_metrics_stream,
    run_log_merge,
)
from pulsemill.operators import clicks, records, search_calls
from pulsemill.operators.search_calls import CALL_ORDER, DELETE, GET, POST, PUT
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, table_path


def _load_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_log")


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_log_calls")


def _load_valid_calls(spark: SparkSession, data_dir: str, verb: str) -> DataFrame:
    return _calls(spark, data_dir).filter(
        (F.col("verb") == verb) & F.isnull(search_calls.rejection_reason())
    )


def search_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one log record per search, with its displayed hits and first click."""
    searches_path = table_path(data_dir, "search_requests")
    events_path = table_path(data_dir, "search_events")
    return run_click_log(
        spark, searches_path, events_path, new_work_folder(spark, "click_log")
    )


def search_call_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every POST and PUT call and report the rejection reason for invalid ones."""
    validated_calls = search_calls.validate_calls(
        _calls(spark, data_dir).filter(F.col("verb").isin(POST, PUT))
    )
    return validated_calls.select(
        "call_id", "verb", F.isnull("reason").alias("is_valid"), "reason"
    )


def search_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each call was applied and, if not, the reason."""
    outcomes = search_calls.call_outcomes(
        _load_search_log(spark, data_dir),
        search_calls.validate_calls(_calls(spark, data_dir)),
    )
    return outcomes.select("call_id", "verb", "record_id", "outcome")


def search_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, partial updates and deletes into the stored log."""
    log_path = table_path(data_dir, "search_log")
    calls_path = table_path(data_dir, "search_log_calls")
    return run_log_merge(
        spark, log_path, calls_path, new_work_folder(spark, "log_merge")
    )


def search_log_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored records requested by valid GET calls."""
    return records.lookup_records(
        _load_search_log(spark, data_dir),
        "record_id",
        _load_valid_calls(spark, data_dir, GET),
    )


def search_log_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the valid inserts, returning every search as it was first recorded."""
    return records.append_records(
        _load_search_log(spark, data_dir),
        _load_valid_calls(spark, data_dir, POST),
        "record_id",
        CALL_ORDER,
    )


def search_log_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the valid partial updates to the stored records, e.g. to backfill clicks."""
    return records.patch_records(
        _load_search_log(spark, data_dir),
        _load_valid_calls(spark, data_dir, PUT),
        "record_id",
        CALL_ORDER,
    )


def search_log_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every stored record targeted by any valid DELETE call."""
    return records.delete_records(
        _load_search_log(spark, data_dir),
        _load_valid_calls(spark, data_dir, DELETE),
        "record_id",
    )


def click_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored searches by clicked position."""
    return clicks.click_position_counts(_load_search_log(spark, data_dir))


def search_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate and mean clicked position over the stored log."""
    return clicks.click_metrics(_load_search_log(spark, data_dir))


def stream_click_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the search quality metrics as calls stream into the log."""
    calls_path = table_path(data_dir, "search_log_calls")
    log_path = table_path(data_dir, "search_log")
    return run_click_metrics_stream(
        spark, calls_path, new_work_folder(spark, "click_metrics"), log_path
    )
