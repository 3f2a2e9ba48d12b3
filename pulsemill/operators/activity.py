"""User activity aggregations: hourly counts, daily totals and audience segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.times import calendar_date, hour_of_day
from pulsemill.operators.ranking import count_by, restrict_to_top_keys


def collect_series(
    df: DataFrame, keys: Sequence[str], series: Mapping[str, str]
) -> DataFrame:
    """Collect each key's rows into parallel arrays, sorted by the first array.

    ``series`` maps each array's name to its source column. Intended for rows already aggregated
    over a low-cardinality dimension, such as hour of day.
    """
    points = F.sort_array(F.collect_list(F.struct(*series.values())))
    grouped_df = df.groupBy(*keys).agg(points.alias("points"))
    return grouped_df.select(
        *keys, *[F.col("points")[source].alias(name) for name, source in series.items()]
    )


def hourly_activity(
    df: DataFrame, key: str, time_ms: str, k: int = 3, rank_filter: Column | None = None
) -> DataFrame:
    """Count rows per UTC hour of day for the top ``k`` keys, as ``(key, key_rows, hour, n_rows)``.

    Keys are ranked by ``key_rows``, the number of rows matching ``rank_filter``. ``n_rows`` is unfiltered.
    """
    return count_by_hour(
        restrict_to_top_keys(df, key, k, rank_filter), [key, "key_rows"], time_ms
    )


def count_by_hour(df: DataFrame, keys: Sequence[str], time_ms: str) -> DataFrame:
    """Count rows per key and UTC hour of day, as ``(*keys, hour, n_rows)``."""
    return count_by(df, [*keys, hour_of_day(time_ms).alias("hour")])


def segment_breakdown(df: DataFrame, group_col: str, segment_col: str) -> DataFrame:
    """Count rows per ``group_col`` and ``segment_col``. Null segments are dropped; null groups are kept."""
    return count_by(df, [group_col, segment_col], F.isnotnull(segment_col))


def daily_totals(df: DataFrame, user_col: str, time_ms: str) -> DataFrame:
    """Aggregate all rows by UTC day, as ``(day, n_rows, n_users, first_ms, last_ms)``."""
    return df.groupBy(calendar_date(time_ms).alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(user_col).alias("n_users"),
        F.min(time_ms).alias("first_ms"),
        F.max(time_ms).alias("last_ms"),
    )
