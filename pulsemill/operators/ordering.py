"""Window functions over a whole table, or over groups too large for one task.

Rows are range-partitioned by sort key and the window is evaluated within each range. The results are
then combined with aggregates of the preceding ranges, computed from one summary row per range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName
from pulsemill.operators.joins import join_lookup, split_hot_keys
from pulsemill.runtime.session import shuffle_partitions
from pulsemill.runtime.workspace import materialize

RANGE_ID = "_range"


def with_range_id(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Repartition into balanced ranges of ``order`` and add each row's partition ID as ``RANGE_ID``.

    Range boundaries are sampled, so a result that is read more than once must be materialized.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, F.spark_partition_id())


def preceding_rows_window(
    by: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number ordered by ``order``, within each ``by`` group or across the whole table."""
    partitioned, n_ranges = _materialize_ranges(df, [*by, *order])
    return number_across_ranges(partitioned, order, name, by, n_ranges)


def number_across_ranges(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    by: Sequence[str] = (),
    n_ranges: int | None = None,
) -> DataFrame:
    """Add row numbers like ``number_rows``, using an existing ``RANGE_ID`` column and then dropping it.

    If the range IDs start at 0, pass ``n_ranges`` to process each range in a separate task.
    """
    partitioned = _repartition_by_range_id(df, n_ranges)
    row_number = F.row_number().over(Window.partitionBy(*by, RANGE_ID).orderBy(*order))
    range_counts = df.groupBy(*by, RANGE_ID).agg(F.count("*").alias("_summary"))
    numbered = _join_prefix_aggregates(
        partitioned.withColumn(name, row_number), range_counts, by, F.sum, n_ranges
    )
    return numbered.select(
        *df.columns, (F.coalesce("_carried", F.lit(0)) + F.col(name)).alias(name)
    ).drop(RANGE_ID)


def with_previous_non_null(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows of each row's group, in ascending ``order``.

    Only groups with hot keys are range-partitioned, which requires an extra shuffle. Every other group
    is assigned to a single range by the hash of its key.
    """
    hot_rows, other_rows = split_hot_keys(materialize(df), by)
    hot_ranges, n_ranges = _materialize_ranges(hot_rows, [*by, *order])
    sortable_value = F.when(F.isnotnull(value), F.struct(*order, value.alias("_value")))
    summaries = hot_ranges.groupBy(*by, RANGE_ID).agg(
        F.max(sortable_value).alias("_summary")
    )

    n_partitions = shuffle_partitions(df.sparkSession)
    rows = hot_ranges.unionByName(
        other_rows.withColumn(
            RANGE_ID, F.pmod(F.hash(F.struct(*by)), F.lit(n_partitions))
        )
    )
    # Without hot keys, shuffle by the group keys alone so a later aggregate or join on them reuses the partitioning.
    partition_cols, n_tasks = (
        (by, None) if hot_ranges.isEmpty() else ([*by, RANGE_ID], n_partitions)
    )
    previous_in_range = F.last(value, ignorenulls=True).over(
        preceding_rows_window(partition_cols, order)
    )
    windowed = _repartition_by_range_id(rows, n_tasks).withColumn(
        name, previous_in_range
    )
    joined = _join_prefix_aggregates(windowed, summaries, by, F.max, n_ranges)
    return joined.select(*df.columns, F.coalesce(name, "_carried._value").alias(name))


def _materialize_ranges(
    df: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    partitioned = materialize(with_range_id(df, order))
    return partitioned, max(partitioned.rdd.getNumPartitions(), 1)


def _repartition_by_range_id(df: DataFrame, n_ranges: int | None) -> DataFrame:
    """Put each range in its own partition; a window's hash partitioning would put several in one task."""
    return df.repartitionById(n_ranges, RANGE_ID) if n_ranges and n_ranges > 1 else df


def _join_prefix_aggregates(
    df: DataFrame,
    summaries: DataFrame,
    by: Sequence[str],
    agg_func: Callable[[str], Column],
    n_ranges: int | None,
) -> DataFrame:
    """Add ``_carried``, the aggregate of ``_summary`` over the preceding ranges of each row's group.

    Only a group that spans a range boundary has a prefix aggregate, so the lookup has at most one row
    per range. The join key is a struct so that null group keys also match.
    """
    join_key = F.struct(*by, RANGE_ID).alias("_place")
    prefix_agg = (
        agg_func("_summary")
        .over(preceding_rows_window(by, [RANGE_ID]))
        .alias("_carried")
    )
    lookup = summaries.select(join_key, prefix_agg).filter(F.isnotnull("_carried"))
    return join_lookup(df.select("*", join_key), lookup, ["_place"], max_rows=n_ranges)
