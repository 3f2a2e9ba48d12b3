"""Build a linear regression design matrix: impute missing values, clip outliers, scale and one-hot encode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.numbers import fill_missing, nan_to_null
from pulsemill.functions.vectors import concat_feature_arrays, one_hot
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.categories import (
    BY_NUMBER,
    INDEX_SUFFIX,
    CategoryIndexer,
    CategoryIndexerModel,
)
from pulsemill.ml.features import FEATURES
from pulsemill.ml.stages import Stage, param
from pulsemill.operators.cleaning import FILL_VALUES, IQR_MULTIPLIER, outlier_fences
from pulsemill.operators.quantiles import SortedColumns, interpolate, quantile_ranks
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently

TARGET = "target"
# Compact form of a design matrix row: the leading numeric values and the indices of the active one-hot slots.
NUMBERS = "numbers"
ONE_HOT_SLOTS = "hot_slots"

_LEVEL_SUFFIX = "_level"


def one_hot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace numeric categorical columns with appended ``<name>_flags`` one-hot arrays, in ascending value order."""
    levels_df = df.withColumns({name: _level(nan_to_null(name)) for name in columns})
    indexer = CategoryIndexer(inputCols=list(columns), order=BY_NUMBER).fit(levels_df)
    flags = [
        one_hot(name + INDEX_SUFFIX, indexer.size(name)).alias(f"{name}_flags")
        for name in columns
    ]
    return indexer.transform(levels_df).select(
        *[name for name in df.columns if name not in columns], *flags
    )


def _level(value: Column) -> Column:
    """Normalize -0.0 to 0.0, since their string representations differ."""
    return value + 0.0


class _DesignParams(Stage):
    spec = param("spec", "the kind of each numeric column, the target's too")
    targetCol = param(
        "targetCol",
        "the declared quantity that becomes 'target'; the others become 'features'",
    )
    reach = param(
        "reach", "how many interquartile ranges beyond the quartiles a value may lie"
    )
    defaults = {"reach": IQR_MULTIPLIER}

    def _categories(self) -> list[str]:
        return get_feature_columns(self.get("spec"), FeatureType.CATEGORICAL)

    def _levels(self) -> dict[str, Column]:
        fill_value = FILL_VALUES[FeatureType.CATEGORICAL]
        return {
            name + _LEVEL_SUFFIX: _level(fill_missing(name, fill_value))
            for name in self._categories()
        }


class DesignMatrix(_DesignParams, Estimator):
    """Fits the ``operators.cleaning`` steps together, each on the output of the previous step.

    Imputation only inserts copies of the median into a sorted column and clipping only changes its tails,
    so all statistics can be derived from a few order statistics of the raw column using shared scans.
    """

    def _fit(self, df: DataFrame) -> DesignMatrixModel:
        quantitative_cols = get_feature_columns(
            self.get("spec"), FeatureType.QUANTITATIVE
        )
        if self.get("targetCol") not in quantitative_cols:
            raise ValueError(
                f"the target {self.get('targetCol')!r} must be declared quantitative"
            )
        levels = self._levels()
        results = run_concurrently(
            df.sparkSession,
            {
                "quantities": partial(self._fit_quantities, df, quantitative_cols),
                "levels": partial(
                    CategoryIndexer(inputCols=list(levels), order=BY_NUMBER).fit,
                    df.withColumns(levels),
                ),
            },
        )
        model = results["levels"]._copyValues(
            DesignMatrixModel(quantities=results["quantities"])
        )
        model.long_vocabularies = results["levels"].long_vocabularies
        return self._copyValues(model)

    def _fit_quantities(
        self, df: DataFrame, columns: list[str]
    ) -> dict[str, list[float]]:
        n_rows = df.count()
        raw = SortedColumns(df, columns)
        counts = {name: raw.count(name) for name in columns if raw.count(name)}

        def to_raw_rank(name: str, rank: int) -> int | None:
            """Map a rank in the imputed column to its raw rank, or None for the imputed values in the middle."""
            middle = counts[name] // 2
            n_missing = n_rows - counts[name]
            if rank < middle:
                return rank
            return rank - n_missing if rank >= middle + n_missing else None

        def get_imputed_value(name: str, median: float, rank: int) -> float:
            raw_rank = to_raw_rank(name, rank)
            return median if raw_rank is None else raw.value(name, raw_rank)

        quartile_ranks = quantile_ranks(n_rows, [0.25, 0.75])
        required_ranks = {
            name: {to_raw_rank(name, rank) for rank in quartile_ranks} - {None}
            for name in counts
        }
        raw.locate(
            {
                name: [*required_ranks[name], *quantile_ranks(count, [0.5])]
                for name, count in counts.items()
            }
        )

        stats = {name: [FILL_VALUES[FeatureType.QUANTITATIVE]] * 3 for name in columns}
        for name, count in counts.items():
            median = interpolate(count, 0.5, partial(raw.value, name))
            q25, q75 = (
                interpolate(n_rows, p, partial(get_imputed_value, name, median))
                for p in (0.25, 0.75)
            )
            low, high = outlier_fences(q25, q75, self.get("reach"))
            stats[name] = [
                median,
                max(low, raw.value(name, 0)),
                min(high, raw.value(name, count - 1)),
            ]
        return stats


class DesignMatrixModel(_DesignParams, CategoryIndexerModel):
    """Adds ``features``: the non-target quantitative and binary columns in spec order, then the one-hot blocks.

    ``numbers`` and ``hot_slots`` hold the same row in a compact form whose size is independent of vocabulary
    size. ``target`` is also added if the input has the target column. Large vocabularies are stored as tables.
    """

    quantities = param(
        "quantities",
        "each quantity's median, and its lowest and highest value after clipping",
    )

    @property
    def width(self) -> int:
        """The number of slots in ``features``."""
        return self._block_starts()[-1]

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the feature name of each slot as ``(slot, feature)``.

        One-hot slots are named like ``hrs=24``, with whole numbers formatted without decimals.
        """
        offsets = zip(self._categories(), self._block_starts(), strict=False)
        rows = [(name + _LEVEL_SUFFIX, name, start) for name, start in offsets]
        blocks_df = create_local_dataframe(
            spark, rows, "column_name string, category string, start int"
        )
        value = F.col("value").cast("double")
        level = F.when(
            value == F.rint(value), F.format_string("%.0f", value)
        ).otherwise(F.col("value"))
        one_hot_df = self.vocabulary(spark).join(F.broadcast(blocks_df), "column_name")
        numeric_df = create_local_dataframe(
            spark, enumerate(self._plain_columns()), "slot int, feature string"
        )
        return numeric_df.union(
            one_hot_df.select(
                F.col("start") + F.col("value_index"),
                F.concat_ws("=", "category", level),
            )
        )

    def cleaned(self, name: str) -> Column:
        """Impute a column from the spec and, if it is quantitative, clip it and scale it to ``[0, 1]``."""
        if name not in self.get("quantities"):
            return fill_missing(name, FILL_VALUES[self.get("spec")[name]])
        median, low, high = self.get("quantities")[name]
        clipped = F.least(
            F.greatest(fill_missing(name, median), F.lit(low)), F.lit(high)
        )
        return (clipped - low) / (high - low) if low < high else F.lit(0.0)

    def _plain_columns(self) -> list[str]:
        numeric_cols = get_feature_columns(
            self.get("spec"), FeatureType.QUANTITATIVE, FeatureType.BINARY
        )
        return [name for name in numeric_cols if name != self.get("targetCol")]

    def _block_starts(self) -> list[int]:
        return list(
            accumulate(
                map(self.size, self.get("inputCols")),
                initial=len(self._plain_columns()),
            )
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        indexes = [
            (F.col(name + INDEX_SUFFIX), self.size(name))
            for name in self.get("inputCols")
        ]
        one_hot_slots = [
            F.when(index < size, start + index)
            for (index, size), start in zip(indexes, self._block_starts())
        ]
        numeric_values = F.array(*map(self.cleaned, self._plain_columns())).cast(
            "array<double>"
        )
        outputs = {
            FEATURES: concat_feature_arrays(
                numeric_values, *(one_hot(index, size) for index, size in indexes)
            ),
            NUMBERS: concat_feature_arrays(numeric_values),
            ONE_HOT_SLOTS: F.array(*one_hot_slots).cast("array<int>"),
        }
        if self.get("targetCol") in df.columns:
            outputs[TARGET] = self.cleaned(self.get("targetCol"))
        indexed_df = super()._transform(df.withColumns(self._levels()))
        return indexed_df.withColumns(outputs).select(
            *[name for name in df.columns if name not in outputs], *outputs
        )
