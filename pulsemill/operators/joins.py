"""Skew-resistant joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pulsemill.runtime.session import shuffle_partitions
from pulsemill.runtime.workspace import materialize

# Broadcast thresholds: the estimated size of a lookup table, or the known maximum row count of a narrow one.
BROADCAST_BYTES = 64 * 2**20
BROADCAST_ROWS = 100_000
# A key is hot if its row count exceeds both ``HOT_KEY_ROWS`` and ``HOT_KEY_LOAD`` times the average rows per task.
HOT_KEY_ROWS = 20_000
HOT_KEY_LOAD = 0.25

SALT = "_salt"

_KEY_HASH = "_key_hash"
_WORD_BYTES = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` with a table that has few rows per key; ``how`` is inner, left, left_semi or left_anti.

    A small lookup is broadcast to avoid shuffling the facts; a large one uses ``salted_join``. Pass
    ``max_rows`` for a narrow lookup with a known upper bound on its row count. Otherwise, estimating
    its size takes an extra scan, so materialize a lookup that is expensive to compute.
    """
    if (max_rows is not None and max_rows <= BROADCAST_ROWS) or fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across tasks.

    Only the lookup rows of hot keys are replicated. The salt is the input partition ID, which can
    separate even duplicate rows and is stable across task retries.
    """
    salted_facts, salted_lookup = add_join_salt(
        facts, lookup, keys, F.spark_partition_id()
    )
    return salted_facts.join(salted_lookup, [*keys, SALT], how).drop(SALT)


def add_join_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides for use as an additional join key.

    ``salt`` splits each hot key's fact rows into enough buckets to stay within the hot-key threshold.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = F.broadcast(_get_hot_key_salt_counts(facts, key_hash))
    n_salts = F.coalesce(SALT, F.lit(1))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.join(hot_keys, key_hash == F.col(_KEY_HASH), "left")
            .drop(_KEY_HASH)
            .withColumn(SALT, salt_expr)
        )

    # Key types must match on both sides for equal keys to produce the same hash.
    cast_lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    return add_salt(facts, F.pmod(salt, n_salts)), add_salt(
        cast_lookup, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Return the hot-key rows and the remaining rows. Treats null as a regular key and scans ``df`` an extra time."""
    key_hash = F.xxhash64(F.struct(*keys))
    hot_keys = F.broadcast(_get_hot_key_salt_counts(df, key_hash))
    is_hot = key_hash == F.col(_KEY_HASH)
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and check whether its estimated size is at most ``BROADCAST_BYTES``."""
    row_bytes = _estimate_value_bytes(F.struct(*df.columns), df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _get_hot_key_salt_counts(facts: DataFrame, key_hash: Column) -> DataFrame:
    """Return each hot key's hash and salt count (as ``SALT``). At most ``1 / HOT_KEY_LOAD`` keys per task are hot."""
    row_count = F.col("count")
    key_counts = facts.groupBy(key_hash.alias(_KEY_HASH)).count()
    # Aggregate all rare keys into one row with a null hash, used only to compute the total.
    frequent_key_hash = F.when(row_count > HOT_KEY_ROWS, F.col(_KEY_HASH)).alias(
        _KEY_HASH
    )
    frequent_keys = materialize(
        key_counts.groupBy(frequent_key_hash).agg(F.sum(row_count).alias("count"))
    )
    total_rows = frequent_keys.agg(F.sum(row_count)).first()[0] or 0
    rows_per_bucket = max(
        HOT_KEY_ROWS, HOT_KEY_LOAD * total_rows / shuffle_partitions(facts.sparkSession)
    )
    hot_keys = frequent_keys.filter(
        F.isnotnull(_KEY_HASH) & (row_count > rows_per_bucket)
    )
    return hot_keys.select(
        _KEY_HASH, F.ceil(row_count / rows_per_bucket).cast("int").alias(SALT)
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        n_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        n_bytes = F.array_size(value) * _WORD_BYTES
    elif isinstance(kind, ArrayType):
        n_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
    elif isinstance(kind, MapType):
        n_bytes = F.octet_length(value.cast("string"))
    elif isinstance(kind, (StringType, BinaryType)):
        n_bytes = F.octet_length(value)
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(n_bytes, F.lit(0)) + _WORD_BYTES
