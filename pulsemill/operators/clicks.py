"""Click attribution and search quality metrics. ``link_pos`` is the 1-based clicked position, or 0 for no click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.numbers import rounded_ratio
from pulsemill.runtime.batches import create_local_dataframe

# Number of results shown per search.
MAX_POSITION = 5

LOG_SCHEMA = "record_id string, query_text string, results array<struct<title:string,uri:string>>, link_pos int"

SHOWN = "shown"
TAP = "tap"


def attribute_clicks(
    searches: DataFrame, events: DataFrame, max_position: int = MAX_POSITION
) -> DataFrame:
    """Build ``(search_id, query_text, results, link_pos)`` for every search from browser events.

    ``results`` holds the first impression at each position; ``link_pos`` is the first click on a shown position.
    Each search's events are partially aggregated to a fixed size before the shuffle, regardless of their number.
    """
    position = F.col("link_pos")
    kind = F.col("event_kind")

    def get_earliest_event(event_kind: str, pos: int, *payload: str) -> Column:
        return F.min(
            F.when(
                (kind == event_kind) & (position == pos),
                F.struct("event_at", "event_id", *payload),
            )
        )

    positions = range(1, max_position + 1)
    impressions = [get_earliest_event(SHOWN, pos, "title", "uri") for pos in positions]
    clicks = [
        F.when(F.isnotnull(hit), get_earliest_event(TAP, pos, "link_pos"))
        for pos, hit in zip(positions, impressions, strict=True)
    ]
    summary_df = (
        events.filter(kind.isin(SHOWN, TAP) & position.between(1, max_position))
        .groupBy("search_id")
        .agg(
            F.array_compact(F.array(*impressions)).alias("hits"),
            F.array_min(F.array(*clicks)).alias("tap"),
        )
    )
    results = F.transform(
        "hits",
        lambda hit: F.struct(hit["title"].alias("title"), hit["uri"].alias("uri")),
    )
    return searches.join(summary_df, "search_id", "left").select(
        "search_id",
        "query_text",
        F.coalesce(results, F.array()).alias("results"),
        F.coalesce("tap.link_pos", F.lit(0)).alias("link_pos"),
    )


def click_position_counts(
    search_log: DataFrame, max_position: int = MAX_POSITION
) -> DataFrame:
    """Count searches per ``link_pos``. Positions 0 to ``max_position`` are always included, others only if present."""
    zero_counts_df = create_local_dataframe(
        search_log.sparkSession,
        [(pos, 0) for pos in range(max_position + 1)],
        "link_pos int, weight bigint",
    )
    weighted_df = search_log.select("link_pos", F.lit(1).alias("weight")).unionByName(
        zero_counts_df
    )
    return weighted_df.groupBy("link_pos").agg(F.sum("weight").alias("n_searches"))


def click_metrics(search_log: DataFrame, max_position: int = MAX_POSITION) -> DataFrame:
    """Return one row with ``searches_count``, cumulative click-through rates ``ctr_1``, ``ctr_2``, ... and ``ahc``.

    ``ahc`` is the mean click position over searches with a click. Out-of-range positions count towards ``ahc``
    but not the click-through rates. Ratios are rounded to four decimals and are 0 if the denominator is 0.
    """
    return click_metrics_from_counts(
        click_position_counts(search_log, max_position), max_position
    )


def click_metrics_from_counts(
    counts: DataFrame, max_position: int = MAX_POSITION
) -> DataFrame:
    """Compute ``click_metrics`` from the output of ``click_position_counts``."""
    position = F.col("link_pos")

    def count_searches(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_searches"))), F.lit(0))

    total_searches = count_searches(F.lit(True))
    ctr_cols = [
        rounded_ratio(count_searches(position.between(1, pos)), total_searches).alias(
            f"ctr_{pos}"
        )
        for pos in range(1, max_position + 1)
    ]
    mean_position = rounded_ratio(
        F.sum(position * F.col("n_searches")), count_searches(position != 0)
    )
    return counts.agg(
        total_searches.alias("searches_count"), *ctr_cols, mean_position.alias("ahc")
    )
