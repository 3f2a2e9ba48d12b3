"""Index encoding for categorical columns of any cardinality."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.vectors import vocabulary_position
from pulsemill.ml.stages import Stage, StageWriter, param
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.ordering import number_rows
from pulsemill.operators.profiling import value_counts
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import materialize

# Vocabularies up to this size are inlined as literals in the query plan; larger ones use a hash join.
INLINE_VALUES = 128
INDEX_SUFFIX = "_index"

BY_FREQUENCY = "frequency"
BY_TEXT = "text"
BY_NUMBER = "number"

_VOCABULARY_SCHEMA = "column_name string, value string, value_index int"
_SORT_KEYS = {
    BY_FREQUENCY: lambda entry: (-entry.n_rows, entry.value),
    BY_TEXT: lambda entry: entry.value,
    BY_NUMBER: lambda entry: float(entry.value),
}


def index_categories(
    df: DataFrame, columns: Sequence[str], order: str = BY_FREQUENCY
) -> DataFrame:
    """Return ``(column_name, value, n_rows, value_index)`` for each column's distinct values, cast to string.

    Indexes are zero-based and follow ``order``: descending frequency, code-point order or ascending numeric
    value. Ties are broken by code-point order.
    """
    sort_columns = {
        BY_FREQUENCY: [F.desc("n_rows")],
        BY_TEXT: [],
        BY_NUMBER: [F.col("value").cast("double")],
    }[order]
    ranked = number_rows(
        value_counts(df, columns, as_text=True),
        [*sort_columns, "value"],
        "value_index",
        ["column_name"],
    )
    return ranked.withColumn("value_index", (F.col("value_index") - 1).cast("int"))


class _IndexerParams(Stage):
    inputCols = param(
        "inputCols",
        "categorical columns; each gets an output named with '_index' appended",
    )
    order = param(
        "order", "whether values are numbered by 'frequency', as 'text' or as 'number'"
    )
    handleInvalid = param(
        "handleInvalid",
        "for null and unseen values: 'keep' as one extra index, 'skip' or 'error'",
    )
    defaults = {"order": BY_FREQUENCY, "handleInvalid": "keep"}


class CategoryIndexer(_IndexerParams, Estimator):
    """Fits the value-to-index mapping of ``index_categories`` so it can be applied to new data."""

    def _fit(self, df: DataFrame) -> CategoryIndexerModel:
        columns = self.get("inputCols")
        order = self.choice("order", BY_FREQUENCY, BY_TEXT, BY_NUMBER)
        entries = (
            value_counts(df, columns, as_text=True)
            .limit(INLINE_VALUES * len(columns) + 1)
            .collect()
        )
        long_vocabularies = None
        long_sizes = {}
        if any(
            size > INLINE_VALUES
            for size in Counter(entry.column_name for entry in entries).values()
        ):
            indexed = materialize(index_categories(df, columns, order))
            long_sizes = dict(
                indexed.groupBy("column_name")
                .count()
                .filter(F.col("count") > INLINE_VALUES)
                .collect()
            )
            is_high_cardinality = F.col("column_name").isin(list(long_sizes))
            entries = indexed.filter(~is_high_cardinality).collect()
            long_vocabularies = indexed.filter(is_high_cardinality).drop("n_rows")

        inline = {name: [] for name in columns if name not in long_sizes}
        for entry in sorted(entries, key=_SORT_KEYS[order]):
            inline[entry.column_name].append(entry.value)
        model = CategoryIndexerModel(inline=inline, longSizes=long_sizes)
        model.long_vocabularies = long_vocabularies
        return self._copyValues(model)


class CategoryIndexerModel(_IndexerParams, Model):
    """Adds an index column per input column. Null and unseen values get an index equal to the vocabulary size."""

    inline = param("inline", "the values of each short vocabulary, in index order")
    longSizes = param(
        "longSizes", "the size of each vocabulary that is kept as a table"
    )

    long_vocabularies: DataFrame | None = None

    def size(self, column: str) -> int:
        """Return the vocabulary size of a column."""
        inline = self.get("inline")
        return (
            len(inline[column]) if column in inline else self.get("longSizes")[column]
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return all vocabulary entries as ``(column_name, value, value_index)``."""
        rows = [
            (name, value, index)
            for name, values in self.get("inline").items()
            for index, value in enumerate(values)
        ]
        inline_df = create_local_dataframe(spark, rows, _VOCABULARY_SCHEMA)
        return (
            inline_df.unionByName(self.long_vocabularies)
            if self.get("longSizes")
            else inline_df
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        handle_invalid = self.choice("handleInvalid", "keep", "skip", "error")
        original_columns = df.columns
        index_columns = []
        for name in self.get("inputCols"):
            size = self.size(name)
            output = name + INDEX_SUFFIX
            if name in self.get("inline"):
                index = F.pmod(
                    vocabulary_position(name, self.get("inline")[name]) - 1,
                    F.lit(size + 1),
                )
            else:
                df = self._join_vocabulary(df, name, output)
                index = F.coalesce(output, F.lit(size))
            if handle_invalid == "skip":
                df = df.filter(index < size)
            if handle_invalid == "error":
                error_message = F.format_string(
                    "unknown value of %s: %s", F.lit(name), F.col(name).cast("string")
                )
                index = F.when(index < size, index).otherwise(
                    F.raise_error(error_message)
                )
            index_columns.append(
                index.alias(
                    output,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
                )
            )
        return df.select(*original_columns, *index_columns)

    def _join_vocabulary(self, df: DataFrame, name: str, output: str) -> DataFrame:
        vocabulary = self.long_vocabularies.filter(F.col("column_name") == name)
        lookup = vocabulary.select(
            F.col("value").alias("_text"), F.col("value_index").alias(output)
        )
        return join_lookup(
            df.withColumn("_text", F.col(name).cast("string")), lookup, ["_text"]
        ).drop("_text")

    def write(self) -> StageWriter:
        return _IndexerWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _IndexerReader(cls)


class _IndexerWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.get("longSizes"):
            self.instance.long_vocabularies.write.parquet(f"{path}/vocabularies")


class _IndexerReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexerModel:
        model = super().load(path)
        if model.get("longSizes"):
            model.long_vocabularies = self.sparkSession.read.parquet(
                f"{path}/vocabularies"
            )
        return model
