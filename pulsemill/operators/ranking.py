"""Grouped counts and top-k selection. Each task keeps only its local top k rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.ordering import number_rows

# Up to this rank Spark applies a per-group limit on the map side, which shrinks skewed groups before the shuffle.
MAP_SIDE_RANK = 1000


def count_by(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    where: Column | None = None,
    name: str = "n_rows",
) -> DataFrame:
    """Count the rows matching ``where`` per key, including null keys."""
    filtered_df = df if where is None else df.filter(where)
    return filtered_df.groupBy(*keys).agg(F.count("*").alias(name))


def rank_top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order``, with a one-based ``rank`` as the first column."""
    top_df = df.orderBy(*order).limit(limit)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], n: int = 5
) -> DataFrame:
    """Keep each group's first ``n`` rows by ``order`` and add a one-based ``rank``."""
    if n <= MAP_SIDE_RANK:
        ranked_df = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
    else:
        ranked_df = number_rows(df, order, "rank", by=group_cols)
    return ranked_df.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, i.e. the last when sorted by ``order`` ascending."""
    return top_n_per_group(
        df, keys, [to_column(column).desc() for column in order], 1
    ).drop("rank")


def top_keys(df: DataFrame, key: str, k: int, where: Column | None = None) -> DataFrame:
    """Return ``(rank, key, n_rows)`` for the ``k`` keys with the most rows matching ``where``.

    Ties are broken by ascending key. Null keys are excluded.
    """
    return rank_top_rows(
        count_by(df.filter(F.isnotnull(key)), [key], where), [F.desc("n_rows"), key], k
    )


def restrict_to_top_keys(
    df: DataFrame, key: str, k: int, where: Column | None = None
) -> DataFrame:
    """Keep all rows whose key is in ``top_keys``, adding the count used for ranking as ``key_rows``."""
    top_keys_df = top_keys(df, key, k, where).select(
        key, F.col("n_rows").alias("key_rows")
    )
    return join_lookup(df, top_keys_df, [key], "inner", max_rows=k)


def top_scored(
    df: DataFrame, score_col: str, key: str, k: int = 40, threshold: float = 0.5
) -> DataFrame:
    """Rank the top ``k`` rows scoring strictly above ``threshold``, breaking ties by ascending ``key``."""
    positives_df = df.filter((F.col(score_col) > threshold) & ~F.isnan(score_col))
    return rank_top_rows(positives_df, [F.desc(score_col), key], k)
