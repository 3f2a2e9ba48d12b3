"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module uses
iterative histogram refinement instead: one scan counts the values in logarithmic buckets, and each
subsequent scan splits only the buckets containing a target rank into about a thousand sub-buckets.
A trillion distinct values take about five scans, and only bucket statistics are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import literal_array
from pulsemill.functions.numbers import nan_to_null
from pulsemill.operators.profiling import stack_cells
from pulsemill.runtime.batches import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# Doubles span about 4,200 signed powers of two, which bounds the first scan's bucket count for any input.
_BUCKETS_PER_OCTAVE = 64
_BUCKETS_PER_SPLIT = 1024


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values starting at rank ``first``, with min ``low`` and max ``high``."""

    first: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.size - 1 else None


class SortedColumns:
    """Look up values of numeric columns by zero-based rank without sorting the data.

    Nulls and NaNs are ignored. The DataFrame is scanned several times, so it should be cheap to read.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._df = df
        log_bucket = F.floor(F.log2(F.abs("value")) * _BUCKETS_PER_OCTAVE)
        stats = self._count(
            [nan_to_null(name) for name in columns], [F.signum("value"), log_bucket]
        )
        self._buckets = {
            name: _build_sorted_buckets(stats[position], 0)
            for position, name in enumerate(columns)
        }

    def count(self, column: str) -> int:
        """Return the number of non-missing values in a column."""
        return sum(bucket.size for bucket in self._buckets[column])

    def locate(self, ranks: Mapping[str, Iterable[int]]) -> None:
        """Resolve multiple ranks in shared scans so that ``value`` can return them without rescanning."""
        targets = [
            (column, rank)
            for column, column_ranks in ranks.items()
            for rank in column_ranks
        ]
        while True:
            target_buckets = [
                (column, self._bucket_of(column, rank), rank)
                for column, rank in targets
            ]
            unresolved = {
                (column, bucket)
                for column, bucket, rank in target_buckets
                if bucket.value_at(rank) is None
            }
            if not unresolved:
                return
            self._cut(sorted(unresolved))

    def value(self, column: str, rank: int) -> float:
        """Return a column's value at ``rank``."""
        self.locate({column: [rank]})
        return self._bucket_of(column, rank).value_at(rank)

    def quantiles(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Return the interpolated quantiles of each non-empty column."""
        counts = {
            column: self.count(column)
            for column, buckets in self._buckets.items()
            if buckets
        }
        self.locate(
            {
                column: quantile_ranks(count, probabilities)
                for column, count in counts.items()
            }
        )
        return {
            column: [
                interpolate(count, p, partial(self.value, column))
                for p in probabilities
            ]
            for column, count in counts.items()
        }

    def _bucket_of(self, column: str, rank: int) -> _Bucket:
        buckets = self._buckets[column]
        if not buckets or not 0 <= rank < buckets[-1].first + buckets[-1].size:
            raise IndexError(f"{column} has no value at rank {rank}")
        return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.first) - 1]

    def _cut(self, buckets: Sequence[tuple[str, _Bucket]]) -> None:
        column_buckets = [(nan_to_null(column), bucket) for column, bucket in buckets]
        value_exprs = [
            F.when(value.between(bucket.low, bucket.high), value)
            for value, bucket in column_buckets
        ]
        low = F.get(
            literal_array([bucket.low for _, bucket in buckets], "double"), "position"
        )
        high = F.get(
            literal_array([bucket.high for _, bucket in buckets], "double"), "position"
        )
        stats = self._count(
            value_exprs,
            [F.floor((F.col("value") - low) / (high - low) * _BUCKETS_PER_SPLIT)],
        )
        for position, (column, bucket) in enumerate(buckets):
            sub_buckets = _build_sorted_buckets(stats[position], bucket.first)
            if sum(sub_bucket.size for sub_bucket in sub_buckets) != bucket.size:
                raise RuntimeError(
                    f"{column} changed between scans; materialize the table first"
                )
            index = self._buckets[column].index(bucket)
            self._buckets[column][index : index + 1] = sub_buckets

    def _count(
        self, value_exprs: Sequence[Column], bucket_keys: Sequence[Column]
    ) -> dict[int, list[tuple]]:
        grouped = stack_cells(self._df, value_exprs).groupBy("position", *bucket_keys)
        stats_df = grouped.agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        stats = defaultdict(list)
        for position, *summary in stats_df.select(
            "position", "low", "high", "size"
        ).collect():
            stats[position].append(summary)
        return stats


def _build_sorted_buckets(
    summaries: Iterable[Sequence], start_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(summaries):
        buckets.append(_Bucket(start_rank, size, low, high))
        start_rank += size
    return buckets


def quantile_ranks(count: int, probabilities: Iterable[float]) -> list[int]:
    """Return the lower and upper ranks needed to interpolate each quantile of ``count`` sorted values."""
    return [
        round_fn(p * (count - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    ]


def interpolate(
    count: int, probability: float, value_at: Callable[[int], float]
) -> float:
    """Return the linearly interpolated value at position ``probability * (count - 1)``."""
    lower, upper = map(value_at, quantile_ranks(count, [probability]))
    return lower + (upper - lower) * (probability * (count - 1) % 1)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Return exact quantiles as ``(column_name, n_values, q25, ...)``; they are null for a column with no values."""
    sorted_cols = SortedColumns(df, columns)
    quantiles = sorted_cols.quantiles(probabilities)
    rows = [
        (
            name,
            sorted_cols.count(name),
            *quantiles.get(name, [None] * len(probabilities)),
        )
        for name in columns
    ]
    fields = ", ".join(f"{_quantile_name(p)} double" for p in probabilities)
    return create_local_dataframe(
        df.sparkSession, rows, f"column_name string, n_values bigint, {fields}"
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    error: float = 0.01,
) -> DataFrame:
    """Return approximate quantiles as ``(*by, n_rows, n_values, q25, ...)``, using mergeable sketches in one scan.

    Each quantile is an actual value from its group, with a relative rank error of at most ``error``.
    """
    value = nan_to_null(column)
    # Merging many sketches can exhaust their error bound, so use a higher accuracy than requested.
    sketch = F.percentile_approx(value, list(probabilities), math.ceil(10 / error))
    agg_df = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        sketch.alias("found"),
    )
    quantiles = [
        F.get("found", index).alias(_quantile_name(p))
        for index, p in enumerate(probabilities)
    ]
    return agg_df.select(*by, "n_rows", "n_values", *quantiles)


def _quantile_name(probability: float) -> str:
    return f"q{100 * probability:g}".replace(".", "_")
