"""Exact regression and classification metrics. A metric is null when its denominator is zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column
from pulsemill.functions.numbers import nan_to_null
from pulsemill.functions.vectors import argmax, log_softmax
from pulsemill.operators.ordering import RANGE_ID, preceding_rows_window, with_range_id


def regression_metrics(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n_rows, half_mse, rmse, r2, r2_pred_var)`` over rows with both a prediction and a label.

    ``r2`` normalizes the mean squared error by the population variance of the labels, while
    ``r2_pred_var`` uses the sample variance of the predictions.
    """
    pairs = df.select(
        *by,
        nan_to_null(prediction).alias("prediction"),
        nan_to_null(label).alias("label"),
    )
    mse = F.avg(F.pow(F.col("prediction") - F.col("label"), 2))

    def compute_r2(col_name: str, variance: Column) -> Column:
        return F.when(
            F.min(col_name) < F.max(col_name), 1 - F.try_divide(mse, variance)
        )

    return (
        pairs.dropna(subset=["prediction", "label"])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            (mse / 2).alias("half_mse"),
            F.sqrt(mse).alias("rmse"),
            compute_r2("label", F.var_pop("label")).alias("r2"),
            compute_r2("prediction", F.var_samp("prediction")).alias("r2_pred_var"),
        )
    )


def binary_metrics(
    df: DataFrame,
    score: str,
    is_positive: Column,
    threshold: float = 0.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, tp, fp, tn, fn, accuracy, precision, recall, auc)`` over the rows with a score.

    A score strictly above ``threshold`` predicts a positive. ``auc`` is exact: the fraction of
    positive-negative pairs that are concordant (the positive scores higher), with ties counting half.
    To avoid a cross join, rows are aggregated to counts per score, and concordant pairs are counted
    first within each score range and then across ranges.
    """
    # A row without a score counts as neither class, but still keeps its group in the result.
    label = F.when(F.isnotnull(nan_to_null(score)), is_positive)
    score_counts = df.groupBy(*by, nan_to_null(score).alias("score")).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )
    predicted = (F.col("score") > threshold).cast("int")
    partial_counts = with_range_id(score_counts, [*by, "score"]).withColumns(
        {
            "tp": F.col("positives") * predicted,
            "fp": F.col("negatives") * predicted,
            "wins": F.col("positives") / 2 * F.col("negatives"),
        }
    )
    totals = _merge_partial_counts(
        _merge_partial_counts(partial_counts, [*by, RANGE_ID], "score"), by, RANGE_ID
    )

    tp, fp, positives, negatives = map(F.col, ("tp", "fp", "positives", "negatives"))
    return totals.select(
        *by,
        "tp",
        "fp",
        (negatives - fp).alias("tn"),
        (positives - tp).alias("fn"),
        F.try_divide(tp + negatives - fp, positives + negatives).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, positives).alias("recall"),
        F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def _merge_partial_counts(
    partial_counts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Sum partial counts per group, adding the concordant pairs of each row's positives with all earlier negatives."""
    prior_negatives = F.coalesce(
        F.sum("negatives").over(preceding_rows_window(by, [order])), F.lit(0)
    ).cast("double")
    updated_counts = partial_counts.withColumn(
        "wins", F.col("wins") + F.col("positives") * prior_negatives
    )
    count_cols = ("positives", "negatives", "tp", "fp", "wins")
    return updated_counts.groupBy(*by).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    )


def roc_auc(
    df: DataFrame, score: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, positives, negatives, auc)``: the area under the ROC curve, without binning."""
    return binary_metrics(df, score, is_positive, by=by).select(
        *by,
        (F.col("tp") + F.col("fn")).alias("positives"),
        (F.col("fp") + F.col("tn")).alias("negatives"),
        "auc",
    )


def multiclass_metrics(
    df: DataFrame, logits: str, label_index: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n_rows, accuracy, cross_entropy)`` from logits and the true class's index."""
    label_index = to_column(label_index)
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg((argmax(logits) == label_index).cast("double")).alias("accuracy"),
        F.avg(-F.get(log_softmax(logits), label_index)).alias("cross_entropy"),
    )
