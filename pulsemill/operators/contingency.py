"""Contingency tables and Pearson's chi-square test, for any number of rows and columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.numbers import chi_square_p_value
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.profiling import name_at_position, stack_cells
from pulsemill.operators.ranking import count_by
from pulsemill.operators.selection import missing_as_null
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import materialize

# Approximate number of column totals collected into one row when building a dense contingency table.
TOTALS_PER_PAGE = 1024


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    values: Mapping[str, object],
    other: str = "other",
) -> DataFrame:
    """Count rows per ``row`` key, with a column for each named value and ``other`` for the rest and nulls."""
    count_exprs = [F.count_if(F.col(column) == value) for value in values.values()]
    count_cols = [
        count.alias(name) for name, count in zip(values, count_exprs, strict=True)
    ]
    return df.groupBy(row).agg(
        *count_cols, (F.count("*") - sum(count_exprs)).alias(other)
    )


def contingency_cells(df: DataFrame, row: str, column: str) -> DataFrame:
    """Build the contingency table of ``row`` by ``column``, including zero-count cells and excluding nulls.

    Returns ``(row, column, observed, row_total, column_total, grand_total, expected, chi_term)``.
    The result is dense, with one row per cell; ``chi_square_test`` needs only the non-zero cells.
    """
    pair_counts = materialize(
        count_by(df.dropna(subset=[row, column]), [row, column], name="observed")
    )
    column_totals = materialize(
        pair_counts.groupBy(column).agg(F.sum("observed").alias("column_total"))
    )
    n_columns, grand_total = column_totals.agg(
        F.count("*"), F.sum("column_total")
    ).first()
    n_buckets = max(math.ceil(n_columns / TOTALS_PER_PAGE), 1)
    column_buckets = column_totals.groupBy(
        F.pmod(F.hash(column), F.lit(n_buckets)).alias("page")
    ).agg(F.collect_list(F.struct(column, "column_total")).alias("totals"))
    row_totals = pair_counts.groupBy(row).agg(F.sum("observed").alias("row_total"))
    replicated_rows = row_totals.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    joined = join_lookup(
        replicated_rows, column_buckets, ["page"], "inner", max_rows=n_columns
    )
    marginals = joined.select(row, "row_total", F.inline("totals"))

    observed = F.coalesce("observed", F.lit(0))
    grand_total_col = F.lit(grand_total).cast("bigint")
    expected = (
        F.col("row_total").cast("double") * F.col("column_total") / grand_total_col
    )
    return marginals.join(pair_counts, [row, column], "left").select(
        row,
        column,
        observed.alias("observed"),
        "row_total",
        "column_total",
        grand_total_col.alias("grand_total"),
        expected.alias("expected"),
        (F.pow(observed - expected, 2) / expected).alias("chi_term"),
    )


def chi_square_test(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Test each feature for independence from ``label``, over the rows where neither is missing.

    Returns ``(feature, n_rows, n_labels, n_values, statistic, dof, p_value)``. With N rows, label
    totals R and value totals C, the statistic equals ``N * (sum(O^2 / (R * C)) - 1)``. Zero-count cells
    do not contribute to that sum, so the cost scales with the number of non-zero cells.
    """
    feature_cols = [missing_as_null(df, name).cast("string") for name in features]
    stacked = stack_cells(df.dropna(subset=[label]), feature_cols, keep=[label])
    pair_counts = materialize(
        count_by(stacked, ["position", label, "value"], name="observed")
    )
    value_totals = materialize(
        pair_counts.groupBy("position", "value").agg(
            F.sum("observed").alias("value_total")
        )
    )

    label_contribution = F.sum(F.pow("observed", 2) / F.col("value_total")) / F.sum(
        "observed"
    )
    per_label = (
        join_lookup(pair_counts, value_totals, ["position", "value"], "inner")
        .groupBy("position", label)
        .agg(F.sum("observed").alias("label_total"), label_contribution.alias("share"))
    )
    all_positions = create_local_dataframe(
        df.sparkSession, [(i,) for i in range(len(features))], "position int"
    )
    totals = (
        per_label.drop(label)
        .unionByName(value_totals.drop("value"), allowMissingColumns=True)
        .unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.coalesce(F.sum("label_total"), F.lit(0)).alias("n_rows"),
            F.count("label_total").alias("n_labels"),
            F.count("value_total").alias("n_values"),
            F.sum("share").alias("share"),
        )
    )
    is_testable = (F.col("n_labels") > 1) & (F.col("n_values") > 1)
    statistic = F.greatest(F.col("n_rows") * (F.col("share") - 1), F.lit(0.0))
    return totals.select(
        name_at_position(features).alias("feature"),
        "n_rows",
        "n_labels",
        "n_values",
        F.when(is_testable, statistic).otherwise(0.0).alias("statistic"),
        F.when(is_testable, (F.col("n_labels") - 1) * (F.col("n_values") - 1))
        .otherwise(0)
        .alias("dof"),
    ).withColumn("p_value", chi_square_p_value("statistic", "dof"))
