"""Churn labels: a user has churned once their inactivity exceeds a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.times import days_between
from pulsemill.operators.joins import join_lookup
from pulsemill.runtime.workspace import materialize

INACTIVITY_DAYS = 14
LABEL = "is_churn"


def get_last_visits(
    events: DataFrame, user_col: str, time_ms: str, *agg_exprs: Column
) -> DataFrame:
    """Return each user's latest event time as ``last_ms``, plus any extra aggregates. Supports streaming."""
    return events.groupBy(user_col).agg(F.max(time_ms).alias("last_ms"), *agg_exprs)


def label_inactive_users(
    visits: DataFrame, inactivity_days: float = INACTIVITY_DAYS
) -> DataFrame:
    """Add ``days_absent`` and ``is_churn`` to the output of ``get_last_visits``.

    The reference time is the latest visit by any user, not the wall clock, so historical labels are reproducible.
    A user inactive for exactly ``inactivity_days`` has not yet churned.
    """
    as_of_ms = visits.agg(F.max("last_ms")).scalar()
    inactivity_df = visits.withColumn("days_absent", days_between(as_of_ms, "last_ms"))
    return inactivity_df.withColumn(
        LABEL, (F.col("days_absent") > inactivity_days).cast("double")
    )


def churn_labels(
    events: DataFrame,
    user_col: str,
    time_ms: str,
    inactivity_days: float = INACTIVITY_DAYS,
) -> DataFrame:
    """Return ``(user_col, last_ms, days_absent, is_churn)`` for every user in an event log."""
    return label_inactive_users(
        get_last_visits(events, user_col, time_ms), inactivity_days
    )


def attach_labels(events: DataFrame, labels: DataFrame, user_col: str) -> DataFrame:
    """Join each user's ``is_churn`` label to all of their events, regardless of event count."""
    labelled_df = join_lookup(
        events, materialize(labels.select(user_col, LABEL)), [user_col]
    )
    return labelled_df.select(*events.columns, LABEL)


def class_balance(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with ``churn_rows``, ``retained_rows`` and their ``ratio`` (retained / churn).

    ``weight`` optionally names a column of frequency weights.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    churn, retained = (
        F.coalesce(F.sum(F.when(F.col(LABEL) == value, row_weight)), F.lit(0))
        for value in (1.0, 0.0)
    )
    ratio = F.try_divide(retained, churn)
    return df.agg(
        churn.alias("churn_rows"), retained.alias("retained_rows"), ratio.alias("ratio")
    )
