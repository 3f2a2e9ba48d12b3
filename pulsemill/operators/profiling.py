"""Column profiling. Any number of columns is handled in one scan, with map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import literal_array
from pulsemill.functions.numbers import nan_to_null
from pulsemill.functions.vectors import to_array_column
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.ranking import count_by
from pulsemill.operators.selection import missing_as_null
from pulsemill.runtime.batches import create_local_dataframe


def stack_cells(
    df: DataFrame, value_cols: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``value_cols`` into one ``(position, value)`` row per non-null value."""
    stacked = df.select(
        *keep, F.posexplode(F.array(*value_cols)).alias("position", "value")
    )
    return stacked.filter(F.isnotnull("value"))


def name_at_position(columns: Sequence[str]) -> Column:
    """Return the source column name for an unpivoted row's ``position``."""
    return F.get(literal_array(columns, "string"), "position")


def value_counts(
    df: DataFrame, columns: Sequence[str], as_text: bool = False
) -> DataFrame:
    """Count the occurrences of each non-missing value, as ``(column_name, value, n_rows)``.

    The columns must share a type, unless ``as_text`` is set to cast them to strings.
    """
    value_cols = [missing_as_null(df, name) for name in columns]
    if as_text:
        value_cols = [col.cast("string") for col in value_cols]
    counts = count_by(stack_cells(df, value_cols), ["position", "value"])
    return counts.select(
        name_at_position(columns).alias("column_name"), "value", "n_rows"
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n_distinct, n_missing, has_gaps)`` for numeric columns, using exact counts."""
    stacked = df.select(
        F.posexplode(F.array(*map(nan_to_null, columns))).alias("position", "value")
    )
    counts = count_by(stacked, ["position", "value"])
    zero_counts = create_local_dataframe(
        df.sparkSession, [(i, None, 0) for i in range(len(columns))], counts.schema
    )
    n_missing = F.sum(F.when(F.isnull("value"), F.col("n_rows")))
    return (
        counts.unionByName(zero_counts)
        .groupBy(name_at_position(columns).alias("column_name"))
        .agg(
            F.count("value").alias("n_distinct"),
            n_missing.alias("n_missing"),
            (n_missing > 0).alias("has_gaps"),
        )
    )


def compute_min_max(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each numeric column, omitting columns with no values."""
    numeric_cols = [nan_to_null(name) for name in columns]
    mins, maxes = df.agg(
        F.array(*map(F.min, numeric_cols)), F.array(*map(F.max, numeric_cols))
    ).first()
    return {
        name: (low, high)
        for name, low, high in zip(columns, mins, maxes, strict=True)
        if low is not None
    }


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 150) -> DataFrame:
    """Return equal-width histograms as ``(column_name, bin, left_edge, n_rows)``, including empty bins.

    Bins are left-closed, so indices run from 0 to ``bins`` inclusive and the last bin may hold only the
    maximum. A constant column falls entirely in bin 0, and a column with no values produces no rows.
    """
    bin_specs = {
        name: (low, (high - low) / bins)
        for name, (low, high) in compute_min_max(df, columns).items()
    }
    all_bins = create_local_dataframe(
        df.sparkSession,
        [
            (name, i, low + i * width)
            for name, (low, width) in bin_specs.items()
            for i in range(bins + 1)
        ],
        "column_name string, bin int, left_edge double",
    )
    bin_cols = [
        F.floor((nan_to_null(name) - low) / (width or 1.0))
        for name, (low, width) in bin_specs.items()
    ]
    counts = count_by(stack_cells(df, bin_cols), ["position", "value"]).select(
        name_at_position(list(bin_specs)).alias("column_name"),
        F.col("value").cast("int").alias("bin"),
        "n_rows",
    )
    return join_lookup(
        all_bins, counts, ["column_name", "bin"], max_rows=len(bin_specs) * (bins + 1)
    ).fillna(0, ["n_rows"])


def vector_mean(df: DataFrame, vector_col: str) -> DataFrame:
    """Return the element-wise mean of a vector column as ``(slot, n_values, mean)``, ignoring missing elements."""
    elements = df.select(
        F.posexplode(to_array_column(df, vector_col)).alias("slot", "value")
    )
    value = nan_to_null("value")
    return elements.groupBy("slot").agg(
        F.count(value).alias("n_values"), F.avg(value).alias("mean")
    )


def target_correlations(
    df: DataFrame, features: str, slots: DataFrame, target: str, threshold: float = 0.7
) -> DataFrame:
    """Correlate each slot of a feature array (no missing values) with ``target``; ``slots`` is ``(slot, feature)``.

    Returns ``(slot, feature, correlation, is_strong)``. The Pearson correlation is null when either
    side is constant, and strong when its absolute value exceeds ``threshold``. Only non-zero elements
    are aggregated, which is efficient for sparse one-hot features; the contribution of the zeros is
    derived from the target's summary statistics.
    """
    y = F.col(target)
    n_rows, mean_y, variance_y = df.agg(
        F.count("*"), F.avg(y), F.when(F.min(y) < F.max(y), F.var_pop(y))
    ).first()
    nonzeros = df.select(
        F.posexplode(to_array_column(df, features)).alias("slot", "x"), y
    ).filter(F.col("x") != 0)

    density = F.count("*") / F.lit(max(n_rows, 1))
    variance_x = density * (F.var_pop("x") + (1 - density) * F.pow(F.avg("x"), 2))
    covariance = density * (
        F.covar_pop("x", y) + F.avg("x") * (F.avg(y) - F.lit(mean_y))
    )
    has_variance = (density < 1) | (F.min("x") < F.max("x"))
    pearson = F.when(
        has_variance, F.try_divide(covariance, F.sqrt(variance_x * F.lit(variance_y)))
    )
    correlations = nonzeros.groupBy("slot").agg(pearson.alias("correlation"))

    is_strong = F.coalesce(F.abs("correlation") > threshold, F.lit(False))
    return slots.join(correlations, "slot", "left").withColumn("is_strong", is_strong)
