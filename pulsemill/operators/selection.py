"""Projections and filters."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pulsemill.functions.numbers import nan_to_null
from pulsemill.functions.text import has_flag
from pulsemill.kinds import FeatureSpec, FeatureType, get_feature_columns


def missing_as_null(df: DataFrame, name: str) -> Column:
    """Return a column of any type with NaN replaced by null, preserving its name."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return nan_to_null(name).alias(name) if is_float else F.col(name)


def select_features(
    df: DataFrame,
    spec: FeatureSpec,
    feature_types: Sequence[FeatureType] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns and the features in ``spec``, optionally by type. NaN features become null."""
    return df.select(
        *keep,
        *[
            missing_as_null(df, name)
            for name in get_feature_columns(spec, *feature_types)
        ],
    )


def transform_columns(
    df: DataFrame, columns: Sequence[str], function: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``function`` to each of ``columns`` and leave the rest unchanged."""
    return df.withColumns({name: function(F.col(name)) for name in columns})


def filter_flag(df: DataFrame, flags_col: str, flag: str) -> DataFrame:
    """Keep the rows whose array column ``flags_col`` contains ``flag``."""
    return df.filter(has_flag(flags_col, flag))


def filter_segment(
    df: DataFrame,
    equals: Mapping[str, object] | None = None,
    isin: Mapping[str, Sequence] | None = None,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows that match every condition. All three filter types support predicate pushdown."""
    for name, value in (equals or {}).items():
        df = df.filter(F.col(name) == value)
    for name, values in (isin or {}).items():
        df = df.filter(F.col(name).isin(list(values)))
    for name in not_null:
        df = df.filter(F.isnotnull(name))
    return df


def preview_row(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the row with the smallest ``key`` into one row per column, including the column's data type."""
    # Finding the minimum key first scans one column; the filter then skips most row groups for the other columns.
    min_key = df.agg(F.min(key)).first()[0]
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(column_type).alias("column_type"),
            F.col(name).cast("string").alias("value_text"),
        )
        for position, (name, column_type) in enumerate(df.dtypes, start=1)
    ]
    row_df = df.filter(F.col(key).eqNullSafe(min_key)).limit(1)
    return row_df.select(F.inline(F.array(*column_structs))).withColumn(
        "is_null", F.isnull("value_text")
    )
