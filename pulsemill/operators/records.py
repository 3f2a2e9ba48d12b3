"""Lookup, insert, patch and delete operations on a keyed table.

Each function returns a new DataFrame. Changes are aggregated to one row per key before they are
joined to the target, so hot keys do not skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName


def lookup_records(
    df: DataFrame, key: str, ids: DataFrame | Sequence | None = None
) -> DataFrame:
    """Return the records whose key is in ``ids``, ignoring duplicate IDs, or all records if ``ids`` is None."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(key).distinct(), key, "left_semi")
    return df.filter(F.col(key).isin(list(ids)))


def delete_records(target: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return ``target`` without the records whose key is in ``ids``."""
    return target.join(ids.select(key).distinct(), key, "left_anti")


def append_records(
    target: DataFrame, source: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Insert the first record by ``order`` for each key not already in ``target``, so retries are idempotent."""
    deduplicated_df = source.groupBy(key).agg(
        F.min_by(F.struct(*target.columns), F.struct(*order)).alias("record")
    )
    return target.unionByName(
        deduplicated_df.join(target, key, "left_anti").select("record.*")
    )


def patch_records(
    target: DataFrame, patches: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Update each field with its latest non-null value in ``patches``. Unmatched patches are ignored."""
    return _merge_changes(
        target, _aggregate_changes(target, patches, key, order), key, "left"
    ).select(*target.columns)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    is_delete: Column,
) -> DataFrame:
    """Merge inserts, patches and deletes into ``target`` with a single join.

    ``changes`` must contain only changes that take effect when applied in ``order``, and inserts must
    set every field. A record is then deleted if and only if its latest change is a delete; otherwise
    each field takes its latest non-null value.
    """
    is_deleted = F.max_by(is_delete, F.struct(*order)).alias("_deleted")
    merged_df = _merge_changes(
        target, _aggregate_changes(target, changes, key, order, is_deleted), key, "full"
    )
    return merged_df.filter(~F.coalesce("_deleted", F.lit(False))).select(
        *target.columns
    )


def _aggregate_changes(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    latest_values = [
        F.max_by(col, F.when(F.isnotnull(col), F.struct(*order))).alias(col)
        for col in target.columns
        if col != key
    ]
    return changes.groupBy(key).agg(
        F.struct(*latest_values).alias("_sent"), *extra_aggs
    )


def _merge_changes(
    target: DataFrame, aggregated_changes: DataFrame, key: str, how: str
) -> DataFrame:
    merged_cols = {
        col: F.coalesce(F.col("_sent")[col], col)
        for col in target.columns
        if col != key
    }
    return target.join(aggregated_changes, key, how).withColumns(merged_cols)
