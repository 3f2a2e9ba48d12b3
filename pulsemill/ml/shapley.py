"""Model-agnostic Shapley values, and summaries of Shapley values from any explainer.

The value of a coalition (a subset of features) is the model's mean output over the background rows, with
the coalition's features taken from the explained row. Shapley values are linear in the coalition values, so
the coalitions and a coefficient matrix are built once, and each task only scores and multiplies them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName
from pulsemill.runtime.batches import map_vectors, iter_row_chunks

# Maps a matrix of inputs to one output per row.
PredictFn = Callable[[np.ndarray], np.ndarray]

# Exact values require evaluating every coalition, and their number doubles with each feature.
MAX_EXACT_FEATURES = 16
# Approximate number of masked rows that a task scores per predict call.
_ROWS_PER_CALL = 4096


class Explanation(NamedTuple):
    """The base value (the output with no features present) and an array column of per-feature contributions."""

    base_value: float
    values: Column


def exact_shapley(
    inputs: ColumnOrName, predict: PredictFn, background: np.ndarray
) -> Explanation:
    """Compute exact Shapley values for each row by evaluating all feature coalitions."""
    n_features = background.shape[1]
    if n_features > MAX_EXACT_FEATURES:
        raise ValueError(
            f"{n_features} features have too many sets to list; use sampled_shapley"
        )
    coalitions = (
        np.arange(2**n_features)[:, None] >> np.arange(n_features) & 1
    ).astype(bool)
    # Shapley weights by number of other features, added for coalitions with the feature and subtracted otherwise.
    weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
        + [0.0]
    )
    sizes = coalitions.sum(axis=1, keepdims=True)
    return _explain(
        inputs,
        predict,
        background,
        coalitions,
        np.where(coalitions, weights[sizes - 1], -weights[sizes]),
    )


def sampled_shapley(
    inputs: ColumnOrName,
    predict: PredictFn,
    background: np.ndarray,
    seed: int,
    samples: int = 5000,
) -> Explanation:
    """Estimate Shapley values from ``samples`` coalitions using Kernel SHAP (Lundberg and Lee, 2017).

    Coalitions are sampled from the Shapley kernel and paired with their complements (Covert and Lee, 2021).
    The values are fitted by least squares, constrained to sum to the row's prediction minus
    the base value.
    """
    n_features = background.shape[1]
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, max(n_features, 2))
    kernel = 1 / (sizes * sizes[::-1])
    sampled_sizes = rng.choice(sizes, (samples // 2, 1), p=kernel / kernel.sum())
    masks = rng.random((samples // 2, n_features)).argsort(axis=1) < sampled_sizes
    paired_masks = np.vstack([masks, ~masks])

    # Each value is an equal share of the total plus a correction; the corrections sum to zero.
    size_fractions = paired_masks.mean(axis=1)
    correction = np.linalg.pinv(paired_masks - size_fractions[:, None], rcond=1e-10).T
    full_coefs = 1 / n_features - size_fractions @ correction
    empty_coefs = -full_coefs - correction.sum(axis=0)
    coalitions = np.vstack(
        [paired_masks, np.ones(n_features, bool), np.zeros(n_features, bool)]
    )
    return _explain(
        inputs,
        predict,
        background,
        coalitions,
        np.vstack([correction, full_coefs, empty_coefs]),
    )


def _explain(
    inputs: ColumnOrName,
    predict: PredictFn,
    background: np.ndarray,
    coalitions: np.ndarray,
    coefficients: np.ndarray,
) -> Explanation:
    def explain_chunk(rows: np.ndarray) -> np.ndarray:
        prediction_sums = sum(
            predict(
                np.where(coalitions, rows[:, None], baseline).reshape(-1, len(baseline))
            )
            for baseline in background
        )
        return (
            prediction_sums.reshape(len(rows), len(coalitions))
            / len(background)
            @ coefficients
        )

    def explain_batch(rows: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                explain_chunk(chunk)
                for chunk in iter_row_chunks(rows, _ROWS_PER_CALL // len(coalitions))
            ]
        )

    return Explanation(
        float(predict(background).mean()), map_vectors(inputs, explain_batch)
    )


def summarize_shapley_values(
    shapley_df: DataFrame, k: int = 6, by: Sequence[str] = ()
) -> DataFrame:
    """Rank features by their signed mean ``shapley_value`` and keep the ``k`` lowest and ``k`` highest.

    Returns ``(*by, position, feature, mean_shapley)``, ranked ascending from 1 with ties broken by feature name.
    """
    means_df = shapley_df.groupBy(*by, "feature").agg(
        F.avg("shapley_value").alias("mean_shapley")
    )
    rank_window = Window.partitionBy(*by).orderBy("mean_shapley", "feature")
    following_window = rank_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    ranked_df = means_df.withColumns(
        {
            "position": F.row_number().over(rank_window),
            "from_top": F.count("*").over(following_window),
        }
    )
    return ranked_df.filter(F.least("position", "from_top") <= k).select(
        *by, "position", "feature", "mean_shapley"
    )
