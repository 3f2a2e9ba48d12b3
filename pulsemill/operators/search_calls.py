"""Validate and apply API calls that create, read, update and delete search log records.

A call is ``(call_id, called_at, verb, record_id, query_text, results, link_pos)``. Rows with the same
``call_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.text import is_http_url
from pulsemill.operators.clicks import LOG_SCHEMA, MAX_POSITION
from pulsemill.operators.ordering import with_previous_non_null
from pulsemill.operators.records import apply_changes, lookup_records

POST = "POST"
PUT = "PUT"
DELETE = "DELETE"
GET = "GET"

CALL_SCHEMA = f"call_id bigint, called_at timestamp, verb string, {LOG_SCHEMA}"
CALL_ORDER = ("called_at", "call_id")

INVALID = "invalid"
APPLIED_OUTCOMES = ("created", "updated", "deleted")
UNAPPLIED_OUTCOMES = ("empty", "exists", "not_found")


def rejection_reason(max_position: int = MAX_POSITION) -> Column:
    """Return a call's first validation error, or null if it is valid.

    A POST requires every field and a position from 0 to ``max_position``. A PUT may omit fields, and
    its position is not validated. For both, every result must have a title and an HTTP URL.
    """
    verb = F.col("verb")
    is_post = verb == POST
    return (
        F.when(verb.isin(DELETE, GET), F.lit(None).cast("string"))
        .when(~verb.isin(POST, PUT) | F.isnull(verb), "bad_verb")
        .when(is_post & F.isnull("query_text"), "no_query")
        .when(is_post & F.isnull("results"), "no_results")
        .when(F.exists("results", lambda item: F.isnull(item["title"])), "no_title")
        .when(F.exists("results", lambda item: ~is_http_url(item["uri"])), "bad_uri")
        .when(
            is_post
            & (F.isnull("link_pos") | ~F.col("link_pos").between(0, max_position)),
            "bad_position",
        )
    )


def validate_calls(calls: DataFrame, max_position: int = MAX_POSITION) -> DataFrame:
    """Deduplicate calls by ``call_id`` and add a rejection ``reason``, which is null for valid calls."""
    return calls.withColumn("reason", rejection_reason(max_position)).dropDuplicates(
        ["call_id"]
    )


def call_outcomes(log_df: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the ``outcome`` each call from ``validate_calls`` would have if replayed on ``log_df`` in time order.

    A record always exists after a valid POST, whether or not that call created it, and never after a
    DELETE. Each call therefore only needs the preceding POST or DELETE, not a sequential replay.
    Existing records are treated as a POST that precedes all calls.
    """
    verb = F.col("verb")
    is_valid = F.isnull("reason")
    existing_df = lookup_records(
        log_df.select("record_id"), "record_id", calls
    ).withColumn("verb", F.lit(POST))
    history_df = calls.unionByName(existing_df, allowMissingColumns=True)
    exists_after = F.when(is_valid & verb.isin(POST, DELETE), verb == POST)
    state_df = with_previous_non_null(
        history_df, ["record_id"], CALL_ORDER, exists_after, "exists"
    )

    exists_before = F.coalesce("exists", F.lit(False))
    is_empty_payload = (
        F.isnull("query_text") & F.isnull("results") & F.isnull("link_pos")
    )
    outcome = (
        F.when(~is_valid, INVALID)
        .when((verb == PUT) & is_empty_payload, "empty")
        .when(verb == POST, F.when(exists_before, "exists").otherwise("created"))
        .when(~exists_before, "not_found")
        .when(verb == PUT, "updated")
        .when(verb == DELETE, "deleted")
        .otherwise("found")
    )
    return state_df.filter(F.isnotnull("call_id")).select(
        *calls.columns, outcome.alias("outcome")
    )


def merge_calls(log_df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Merge the calls that ``call_outcomes`` marked as applied into the search log."""
    applied_df = outcomes.filter(F.col("outcome").isin(*APPLIED_OUTCOMES))
    return apply_changes(
        log_df, applied_df, "record_id", CALL_ORDER, F.col("verb") == DELETE
    )
