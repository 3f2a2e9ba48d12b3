"""Imputation, outlier clipping and scaling of a numeric table using its own statistics.

Each transformation applies one cleaning step to one table. ``pulsemill.ml.design`` fits all steps at
once and stores the statistics for use on other data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.numbers import clamp, fill_missing, min_max_scale
from pulsemill.kinds import FeatureSpec, FeatureType, get_feature_columns
from pulsemill.operators.profiling import compute_min_max
from pulsemill.operators.quantiles import SortedColumns

# Default fill values: a dedicated category for categorical features, the midpoint for binary features,
# and zero for quantitative features that have no values to compute a median from.
FILL_VALUES = {
    FeatureType.CATEGORICAL: 0.0,
    FeatureType.BINARY: 0.5,
    FeatureType.QUANTITATIVE: 0.0,
}
# Values more than this many interquartile ranges beyond the quartiles are outliers.
IQR_MULTIPLIER = 3.0


def impute_by_kind(
    df: DataFrame,
    spec: FeatureSpec,
    rules: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Impute quantitative features with their exact median, categorical with 0 and binary with 0.5.

    ``rules`` overrides this with a custom function per column. Undeclared columns are left unchanged.
    """
    rules = rules or {}
    feature_types = {
        name: feature_type for name, feature_type in spec.items() if name not in rules
    }
    medians = SortedColumns(
        df, get_feature_columns(feature_types, FeatureType.QUANTITATIVE)
    ).quantiles([0.5])
    fill_values = {
        name: medians[name][0] if name in medians else FILL_VALUES[feature_type]
        for name, feature_type in feature_types.items()
    }
    imputed_cols = {
        name: fill_missing(name, fill_value) for name, fill_value in fill_values.items()
    }
    return df.withColumns(
        imputed_cols | {name: rule(F.col(name)) for name, rule in rules.items()}
    )


def outlier_fences(
    q25: float, q75: float, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[float, float]:
    """Return the Tukey fences, which lie ``iqr_multiplier`` interquartile ranges beyond the quartiles."""
    return q25 - iqr_multiplier * (q75 - q25), q75 + iqr_multiplier * (q75 - q25)


def clip_outliers(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each column to its exact ``outlier_fences``. No rows are dropped; missing values become null."""
    quartiles = SortedColumns(df, columns).quantiles([0.25, 0.75])
    fences = {
        name: outlier_fences(*quartiles.get(name, (0.0, 0.0)), iqr_multiplier)
        for name in columns
    }
    return df.withColumns(
        {name: clamp(name, low, high) for name, (low, high) in fences.items()}
    )


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale each column to ``[0, 1]``. Constant columns become 0; missing values become null."""
    bounds = compute_min_max(df, columns)
    return df.withColumns(
        {name: min_max_scale(name, *bounds.get(name, (0.0, 0.0))) for name in columns}
    )
