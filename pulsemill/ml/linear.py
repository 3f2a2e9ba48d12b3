"""Linear regression by full-batch gradient descent, using a single scan of the data.

With ``z = (features, 1, target)``, the Gram matrix (the sum of the outer products of ``z``) determines the
squared error and its gradient at any weights, as well as all correlations and univariate least-squares
fits. Spark computes it once from each row's non-zero slots, regardless of the feature count. All
training steps and runs then reuse it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import literal_array
from pulsemill.functions.vectors import array_sum, to_array_column
from pulsemill.ml.design import ONE_HOT_SLOTS, NUMBERS, TARGET
from pulsemill.ml.features import FEATURES
from pulsemill.ml.history import TrainingRun
from pulsemill.ml.optimizers import Adam, validate_schedule
from pulsemill.ml.stages import Stage, param
from pulsemill.runtime.batches import to_matrix

ADAM = "adam"
GRADIENT_DESCENT = "descent"

# Differences below this relative tolerance are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


class UnivariateFit(NamedTuple):
    """The least-squares fit of the target on a single feature."""

    slope: float
    intercept: float
    rmse: float


@dataclass(frozen=True)
class SquaredError:
    """The mean squared error over a dataset, as a function of the weights.

    Stored as the non-zero entries of the Gram matrix in coordinate (COO) format: ``(left, right, totals)``.
    """

    width: int
    left: np.ndarray
    right: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, width: int) -> SquaredError:
        """Compute the Gram matrix from ``features`` and ``target`` columns, or from ``DesignMatrixModel`` output."""
        numeric_values, one_hot_slots = _get_compact_features(df)
        augmented_df = df.select(
            F.concat(numeric_values, F.array(F.lit(1.0), TARGET)).alias(NUMBERS),
            one_hot_slots.alias(ONE_HOT_SLOTS),
        )
        partial_sums_df = augmented_df.mapInArrow(
            partial(_sum_outer_products, width), "cell bigint, total double"
        )
        sums = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum("total").alias("total"))
            .toArrow()
            .sort_by("cell")
        )
        return cls(
            width,
            *np.divmod(sums["cell"].to_numpy(), width + 2),
            sums["total"].to_numpy(),
        )

    def __add__(self, other: SquaredError) -> SquaredError:
        """Return the error over the combined rows of both datasets."""
        array_pairs = zip(
            (self.left, self.right, self.totals),
            (other.left, other.right, other.totals),
            strict=True,
        )
        return SquaredError(self.width, *map(np.concatenate, array_pairs))

    @cached_property
    def n_rows(self) -> int:
        """The number of rows."""
        return int(self._sums_with(self.width)[self.width])

    def at(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the MSE and the gradient of half the MSE at ``weights``. The intercept comes last."""
        residual_coefs = np.append(weights, -1.0)
        moments = self._means_times(residual_coefs)
        return max(float(residual_coefs @ moments), 0.0), moments[:-1]

    def metrics(self, mse: float, prefix: str = "") -> dict[str, float | None]:
        """Compute ``half_mse``, ``rmse`` and ``r2`` from an MSE measured on this dataset."""
        r2 = 1 - mse / float(self._variances[-1]) if self._variances[-1] else None
        return {
            f"{prefix}half_mse": mse / 2,
            f"{prefix}rmse": math.sqrt(mse),
            f"{prefix}r2": r2,
        }

    def prediction_variance(self, weights: Sequence[float]) -> float:
        """Return the sample variance of the predictions for the given weights."""
        prediction_coefs = np.append(weights, 0.0)
        moments = self._means_times(prediction_coefs)
        mean_sq = prediction_coefs @ moments
        mean = moments[self.width]
        return (
            float(mean_sq - mean**2) * self.n_rows / (self.n_rows - 1)
            if mean_sq - mean**2 > _NOISE_TOLERANCE * mean_sq
            else 0.0
        )

    def strongest_feature(self) -> tuple[int, float] | None:
        """Return ``(slot, correlation)`` for the feature with the highest absolute correlation with the target.

        Ties go to the lowest slot. Return None if the target is constant or all features are constant.
        """
        varying_slots = np.flatnonzero(
            self._variances[: self.width] * self._variances[-1]
        )
        if not len(varying_slots):
            return None
        correlations = self._covariances[varying_slots] / np.sqrt(
            self._variances[varying_slots] * self._variances[-1]
        )
        best_index = np.argmax(
            np.abs(correlations) >= np.abs(correlations).max() - _NOISE_TOLERANCE
        )
        return int(varying_slots[best_index]), float(correlations[best_index])

    def line(self, slot: int) -> UnivariateFit:
        """Return the least-squares fit on a single feature. The slope is zero if the feature is constant."""
        slope = (
            self._covariances[slot] / self._variances[slot]
            if self._variances[slot]
            else 0.0
        )
        mse = max(self._variances[-1] - slope * self._covariances[slot], 0.0)
        return UnivariateFit(
            float(slope),
            float(self._means[-1] - slope * self._means[slot]),
            math.sqrt(mse),
        )

    @cached_property
    def _means(self) -> np.ndarray:
        return self._sums_with(self.width) / max(self.n_rows, 1)

    @cached_property
    def _variances(self) -> np.ndarray:
        mean_sq = self._sums_with(self.left) / max(self.n_rows, 1)
        return np.where(
            mean_sq - self._means**2 > _NOISE_TOLERANCE * mean_sq,
            mean_sq - self._means**2,
            0.0,
        )

    @cached_property
    def _covariances(self) -> np.ndarray:
        return (
            self._sums_with(self.width + 1) / max(self.n_rows, 1)
            - self._means * self._means[-1]
        )

    def _sums_with(self, slot: int | np.ndarray) -> np.ndarray:
        return np.bincount(
            self.left, self.totals * (self.right == slot), self.width + 2
        )

    def _means_times(self, vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.left, self.totals * vector[self.right], self.width + 2)
            / self.n_rows
        )


def _get_compact_features(df: DataFrame) -> tuple[Column, Column]:
    if ONE_HOT_SLOTS in df.columns:
        return F.col(NUMBERS), F.col(ONE_HOT_SLOTS)
    return to_array_column(df, FEATURES), F.array().cast("array<int>")


def _sum_outer_products(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial Gram matrix: numeric by numeric, numeric by one-hot and one-hot by one-hot."""
    dim = width + 2

    def to_sparse_batch(flat_indices: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "cell": flat_indices[totals != 0].astype(np.int64),
                "total": totals[totals != 0] + 0.0,
            }
        )

    for batch in filter(len, batches):
        numeric_values = to_matrix(batch[NUMBERS])
        dense_slots = np.append(
            np.arange(numeric_values.shape[1] - 2), [width, width + 1]
        )
        yield to_sparse_batch(
            dense_slots[:, None] * dim + dense_slots, numeric_values.T @ numeric_values
        )
        # Unseen categories have a null slot, which becomes NaN in NumPy.
        one_hot_slots = to_matrix(batch[ONE_HOT_SLOTS]).T
        for column in one_hot_slots:
            slots, inverse = np.unique(column, return_inverse=True)
            sums = np.array(
                [np.bincount(inverse, values) for values in numeric_values.T]
            ) * ~np.isnan(slots)
            yield to_sparse_batch(dense_slots[:, None] * dim + slots, sums)
            yield to_sparse_batch(slots * dim + dense_slots[:, None], sums)
        for left_slots, right_slots in product(one_hot_slots, one_hot_slots):
            flat_indices, counts = np.unique(
                left_slots * dim + right_slots, return_counts=True
            )
            yield to_sparse_batch(flat_indices, counts * ~np.isnan(flat_indices))


class LinearModel(Stage, Model):
    """Adds a prediction column: the weighted sum of ``features`` plus the intercept."""

    weights = param("weights", "one weight per feature, then the intercept")
    fittedWith = param("fittedWith", "the parameters that the weights were fitted with")
    predictionCol = param("predictionCol", "name of the output")
    defaults = {"fittedWith": {}, "predictionCol": "prediction"}

    def _transform(self, df: DataFrame) -> DataFrame:
        weights = literal_array(self.get("weights"), "double")
        numeric_values, one_hot_slots = _get_compact_features(df)
        terms = F.concat(
            F.transform(numeric_values, lambda x, slot: x * weights[slot]),
            F.transform(
                one_hot_slots, lambda slot: F.coalesce(weights[slot], F.lit(0.0))
            ),
        )
        return df.withColumn(
            self.get("predictionCol"), array_sum(terms) + self.get("weights")[-1]
        )


def init_normal_weights(width: int, seed: int) -> np.ndarray:
    """Return seeded standard normal initial weights for ``width`` features and the intercept."""
    return np.random.default_rng(seed).standard_normal(width + 1)


def fit_linear(
    train: SquaredError,
    method: str = ADAM,
    steps: int = 700,
    rate: float = 0.001,
    start: Sequence[float] | None = None,
    validation: SquaredError | None = None,
) -> tuple[LinearModel, TrainingRun]:
    """Minimize half the MSE with full-batch Adam or gradient descent, starting from ``start`` or zero weights.

    The run records ``half_mse``, ``rmse`` and ``r2`` after every step, plus the same metrics prefixed with
    ``valid_`` if ``validation`` is given. No steps are taken if the training set is empty.
    """
    validate_schedule(steps, rate)
    if method not in (ADAM, GRADIENT_DESCENT):
        raise ValueError(f"unknown method {method!r}")
    weights = (
        np.zeros(train.width + 1) if start is None else np.array(start, dtype=float)
    )
    if weights.shape != (train.width + 1,):
        raise ValueError(
            f"expected {train.width + 1} start weights, the intercept last"
        )

    run = TrainingRun(
        {"model": "linear", "method": method, "rate": rate, "steps": steps}
    )
    if train.n_rows:
        adam = Adam()
        _, gradient = train.at(weights)
        for step in range(1, steps + 1):
            weights -= rate * (adam.direction(gradient) if method == ADAM else gradient)
            mse, gradient = train.at(weights)
            run.metrics[step] = train.metrics(mse)
            if validation and validation.n_rows:
                run.metrics[step] |= validation.metrics(
                    validation.at(weights)[0], "valid_"
                )
    return LinearModel(weights=weights.tolist(), fittedWith=run.params), run
