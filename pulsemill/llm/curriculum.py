"""Mix data sources with weights that change during training, using only built-in DataFrame functions.

A schedule is a piecewise linear function defined by a source's weights at evenly spaced points from the start of
training to the end. Its integral is the source's overall weight and determines its target size; the integral up to a
given point is the cumulative demand for that source. Each source's documents are arranged in a seeded order that
repeats every epoch, and each document is scheduled where the cumulative demand reaches its midpoint.

Document offsets use a two-level prefix sum, across and within hash buckets, so a skewed source is distributed across
all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column, literal_array
from pulsemill.functions.draws import deterministic_uniform
from pulsemill.operators.ordering import preceding_rows_window
from pulsemill.runtime.session import shuffle_partitions
from pulsemill.runtime.workspace import materialize

_PLAN_COLUMNS = ("size", "source_size", "target", "positions", "taken")
_BUCKETS_PER_TASK = 8


def assign_schedules_round_robin(
    docs_df: DataFrame, schedules: Sequence[Sequence[float]], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, schedule)`` rows, assigned round-robin to sources in code point order with nulls last."""
    schedule_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(schedules)
    sources_df = docs_df.select(F.col(source_col).alias("source")).distinct()
    return sources_df.select(
        "source",
        literal_array(schedules, "array<double>")[schedule_index].alias("schedule"),
    )


def plan_mix(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    size_col: ColumnOrName,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Annotate each document with its contribution to the data mix and its positions in the training order.

    ``schedules_df`` has one ``(source, schedule)`` row per source, and ``size_col`` is a row's token or word count.
    The total budget, ``budget`` times the corpus size, is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. Documents are never split, so a
    source misses its target by at most half a document. Adds or overwrites the columns ``size``, ``source_size``,
    ``target``, ``positions`` (one value between 0 and 1 per copy) and ``taken``.

    A null source is treated like any other, and a source without a schedule gets no budget. A null size counts as 0,
    and rows of size 0 are not scheduled. Rows with duplicate or null keys are all counted and are ordered by size.
    The result is deterministic regardless of row order and partitioning. Empty input produces an empty plan.
    """
    random_value = deterministic_uniform([key_col], seed, "curriculum")
    bucketed_df = docs_df.select(
        F.struct("*").alias("row"),
        _null_safe_join_key(source_col),
        F.floor(
            random_value
            * (_BUCKETS_PER_TASK * shuffle_partitions(docs_df.sparkSession))
        ).alias("bucket"),
        random_value.alias("draw"),
        F.coalesce(to_column(size_col).cast("bigint"), F.lit(0)).alias("size"),
    )
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("group", "bucket").agg(F.sum("size").alias("size"))
    )
    targets_df = _allocate_budget(
        bucket_sizes_df.groupBy("group").agg(F.sum("size").alias("source_size")),
        schedules_df,
        budget,
        max_epochs,
    )
    bucket_offsets_df = bucket_sizes_df.select(
        "group", "bucket", _preceding_size_sum(["group"], ["bucket"]).alias("base")
    )

    doc_offsets_df = bucketed_df.withColumn(
        "offset", _preceding_size_sum(["group", "bucket"], ["draw", "size"])
    )
    joined_df = doc_offsets_df.join(
        materialize(bucket_offsets_df.join(targets_df, "group")), ["group", "bucket"]
    )
    midpoint = F.col("base") + F.col("offset") + F.col("size") / 2
    epochs = F.sequence(
        F.lit(0),
        F.floor((F.col("target") - midpoint) / F.greatest("source_size", F.lit(1))),
    )
    positions = F.transform(
        epochs,
        lambda epoch: _invert_cumulative_demand(
            (epoch * F.col("source_size") + midpoint) / F.col("target")
        ),
    )
    is_scheduled = (F.col("size") > 0) & (midpoint <= F.col("target"))
    scheduled_df = joined_df.withColumn(
        "positions", F.when(is_scheduled, positions).otherwise(F.array())
    )
    plan_df = scheduled_df.withColumn("taken", F.col("size") * F.size("positions"))
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan_df.select(*passthrough_cols, *_PLAN_COLUMNS)


def build_training_order(plan_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Explode a plan to one row per document copy, globally sorted by ``position``, which replaces ``positions``."""
    return (
        plan_df.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", key_col)
    )


def _null_safe_join_key(source_col: str) -> Column:
    """Wrap the source column in a struct so that null sources match in joins."""
    return F.struct(F.col(source_col).alias("source")).alias("group")


def _preceding_size_sum(partition_cols: Sequence[str], order: Sequence[str]) -> Column:
    return F.coalesce(
        F.sum("size").over(preceding_rows_window(partition_cols, order)), F.lit(0)
    )


def _allocate_budget(
    source_sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate the budget by weighted water-filling, given one row per source.

    Sources reach their caps in ascending order of cap-to-weight ratio. For each source, assume all preceding sources
    are capped and divide the remaining budget by the remaining weight. The highest of these levels is the one that
    uses the budget exactly.
    """
    sources_df = source_sizes_df.join(
        _integrate_schedules(schedules_df), "group", "left"
    ).fillna({"weight": 0.0})
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "group"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = F.sum("source_size").over(full_window) * float(
        budget
    ) - F.coalesce(F.sum(cap).over(preceding_window), F.lit(0))
    remaining_weight = F.sum(weight).over(full_window) - F.coalesce(
        F.sum(weight).over(preceding_window), F.lit(0)
    )
    levels_df = sources_df.withColumn(
        "level",
        F.when(weight > 0, F.try_divide(remaining_budget, remaining_weight)).otherwise(
            0.0
        ),
    )
    target = F.least(cap, weight * F.max("level").over(full_window))
    return levels_df.select(
        "group", "source_size", target.alias("target"), "knots", "areas"
    )


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Return each source's schedule ``knots``, the cumulative integral at each (``areas``) and its mean ``weight``."""
    schedule = F.col("schedule").cast("array<double>")
    is_valid = (F.size(schedule) > 0) & F.forall(
        schedule, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated = F.when(is_valid, schedule).otherwise(
        F.raise_error("a schedule needs finite weights of 0 or more")
    )
    knots_df = schedules_df.select(
        _null_safe_join_key("source"),
        F.when(F.size(schedule) == 1, F.concat(validated, validated))
        .otherwise(validated)
        .alias("knots"),
    )
    knots = F.col("knots")
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, F.element_at(acc, -1) + (knots[i - 1] + knots[i]) / 2
        ),
    )
    return knots_df.withColumn("areas", areas).withColumn(
        "weight", F.element_at("areas", -1) / (F.size(knots) - 1)
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the training position where a source's cumulative demand reaches a positive fraction of its total."""
    knots, areas = F.col("knots"), F.col("areas")
    target_area = F.least(fraction, F.lit(1.0)) * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    intercept = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    # Solve intercept * x + slope * x^2 / 2 = remaining_area, using the form that also works for a slope of 0.
    segment_offset = (
        2
        * remaining_area
        / (
            intercept
            + F.sqrt(
                F.greatest(
                    intercept * intercept + 2 * slope * remaining_area, F.lit(0.0)
                )
            )
        )
    )
    return (segment + segment_offset) / (F.size(knots) - 1)
