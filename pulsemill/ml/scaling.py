"""Mean imputation and scaling to unit standard deviation, fitted in a single scan."""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.numbers import fill_missing, nan_to_null
from pulsemill.ml.stages import Stage, param


class _ScalerParams(Stage):
    inputCols = param("inputCols", "numeric columns to fill")
    suffix = param(
        "suffix", "appended to an input's name to name its output; empty to replace it"
    )
    scale = param(
        "scale", "whether to divide by the filled column's sample standard deviation"
    )
    defaults = {"suffix": "", "scale": True}


class MeanScaler(_ScalerParams, Estimator):
    """Imputes missing values with the mean, then divides by the standard deviation without centring.

    A column with only missing values is filled with 0, and a constant column is scaled to 0.
    """

    def _fit(self, df: DataFrame) -> MeanScalerModel:
        columns = [nan_to_null(name) for name in self.get("inputCols")]
        agg_exprs = [
            F.struct(F.count(x), F.avg(x), F.var_pop(x), F.min(x) < F.max(x))
            for x in columns
        ]
        n_rows, *stats = df.agg(F.count("*"), *agg_exprs).first()
        # Imputed values equal the mean, so they add to the row count but not to the sum of squared deviations.
        stddevs = [
            math.sqrt(variance * n / (n_rows - 1)) if has_variance else 0.0
            for n, _, variance, has_variance in stats
        ]
        return self._copyValues(
            MeanScalerModel(
                means=[mean or 0.0 for _, mean, _, _ in stats], deviations=stddevs
            )
        )


class MeanScalerModel(_ScalerParams, Model):
    """Applies the means and standard deviations fitted by ``MeanScaler``."""

    means = param("means", "mean of each input")
    deviations = param("deviations", "sample standard deviation of each filled input")

    def _transform(self, df: DataFrame) -> DataFrame:
        column_stats = zip(
            self.get("inputCols"),
            self.get("means"),
            self.get("deviations"),
            strict=True,
        )
        return df.withColumns(
            {
                name + self.get("suffix"): self._encode(name, *stats)
                for name, *stats in column_stats
            }
        )

    def _encode(self, name: str, mean: float, stddev: float) -> Column:
        if not self.get("scale"):
            return fill_missing(name, mean)
        return fill_missing(name, mean) / stddev if stddev else F.lit(0.0)
