"""Build feature vectors from a feature spec: numeric features first, then categorical features.

The ``tree`` family leaves numeric features unscaled and encodes each categorical feature as a single index.
The ``linear`` family, which also suits neural networks, scales numeric features and one-hot encodes
categorical features with one slot per known value.
"""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pulsemill.functions.columns import with_pushdown_barrier, literal_array
from pulsemill.functions.vectors import concat_feature_arrays, one_hot
from pulsemill.kinds import FeatureSpec, FeatureType, get_feature_columns
from pulsemill.ml.categories import INDEX_SUFFIX, CategoryIndexer, CategoryIndexerModel
from pulsemill.ml.scaling import MeanScaler, MeanScalerModel
from pulsemill.ml.stages import Stage, param, find_stage
from pulsemill.runtime.batches import create_local_dataframe

TREE = "tree"
LINEAR = "linear"
FEATURES = "features"

# One-hot encoded vectors wider than this are built as sparse vectors.
MAX_DENSE_WIDTH = 1024

_FILLED_SUFFIX = "_filled"
_CELLS = "_cells"


def feature_pipeline(
    spec: FeatureSpec,
    family: str,
    estimator: Estimator | None = None,
    form: str = "vector",
) -> Pipeline:
    """Build a pipeline that adds the ``features`` column, with ``estimator`` as the last stage if given."""
    if family not in (TREE, LINEAR):
        raise ValueError(f"unknown feature family {family!r}")
    numeric_cols = get_feature_columns(
        spec, FeatureType.QUANTITATIVE, FeatureType.BINARY
    )
    categorical_cols = get_feature_columns(spec, FeatureType.CATEGORICAL)
    stages = [
        MeanScaler(
            inputCols=numeric_cols, suffix=_FILLED_SUFFIX, scale=family == LINEAR
        ),
        CategoryIndexer(inputCols=categorical_cols),
        FeatureAssembler(
            numberCols=[name + _FILLED_SUFFIX for name in numeric_cols],
            indexCols=[name + INDEX_SUFFIX for name in categorical_cols],
            oneHot=family == LINEAR,
            form=form,
        ),
    ]
    return Pipeline(stages=stages + ([estimator] if estimator else []))


class FeatureAssembler(Stage, Transformer):
    """Replaces imputed numeric columns and category index columns with a single ``features`` column."""

    numberCols = param("numberCols", "numeric columns without missing values")
    indexCols = param("indexCols", "outputs of a CategoryIndexerModel")
    oneHot = param("oneHot", "whether an index is spread over one slot per known value")
    form = param(
        "form",
        "an ML 'vector', a dense 'array', or a 'sparse' struct of width, slots and slot_values",
    )
    defaults = {"oneHot": True, "form": "vector"}

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_cols = self.get("numberCols")
        index_cols = self.get("indexCols")
        vocab_sizes = [
            df.schema[name].metadata["ml_attr"]["num_vals"] - 1 for name in index_cols
        ]
        layout = _VectorLayout(len(numeric_cols), vocab_sizes)
        nominal = []
        if not self.get("oneHot"):
            layout = _VectorLayout(len(numeric_cols) + len(index_cols), [])
            slots = enumerate(vocab_sizes, start=len(numeric_cols))
            nominal = [
                {"idx": slot, "num_vals": size + 1} for slot, size in slots if size
            ]

        builders = {
            "vector": layout.vector,
            "array": layout.dense,
            "sparse": layout.sparse,
        }
        inputs_df = df.withColumn(
            _CELLS,
            concat_feature_arrays(
                F.array(*numeric_cols, *index_cols).cast("array<double>")
            ),
        )
        assembled_df = inputs_df.withColumn(
            FEATURES, builders[self.choice("form", *builders)]()
        )
        passthrough_cols = [
            name
            for name in df.columns
            if name not in (FEATURES, *numeric_cols, *index_cols)
        ]
        metadata = {
            "ml_attr": {
                "attrs": {"nominal": nominal} if nominal else {},
                "num_attrs": layout.width,
            }
        }
        return assembled_df.select(
            *passthrough_cols, with_pushdown_barrier(FEATURES, metadata)
        )


class _VectorLayout(NamedTuple):
    """Maps a row's input values to feature vector slots.

    The first ``copied`` values pass through unchanged. Each remaining value is an index into a one-hot block.
    """

    copied: int
    sizes: list[int]

    @property
    def width(self) -> int:
        return self.copied + sum(self.sizes)

    def dense(self) -> Column:
        blocks = [
            one_hot(F.get(_CELLS, i).cast("int"), size)
            for i, size in enumerate(self.sizes, self.copied)
        ]
        return concat_feature_arrays(F.slice(_CELLS, 1, self.copied), *blocks)

    def sparse(self) -> Column:
        numeric_values = F.slice(_CELLS, 1, self.copied)
        indexes = F.slice(_CELLS, self.copied + 1, len(self.sizes))
        blocks = literal_array(
            zip(accumulate(self.sizes, initial=self.copied), self.sizes, strict=False),
            "array<int>",
        )
        one_hot_slots = F.zip_with(
            indexes.cast("array<int>"),
            blocks,
            lambda i, block: F.when(i < block[1], block[0] + i),
        )
        slots = F.array_compact(
            F.concat(
                F.transform(numeric_values, lambda x, slot: F.when(x != 0, slot)),
                one_hot_slots,
            )
        )
        padded = F.concat(
            F.array_remove(numeric_values, 0.0),
            F.array_repeat(F.lit(1.0), len(self.sizes)),
        )
        values = F.slice(padded, 1, F.size(slots))
        return F.struct(
            F.lit(self.width).alias("width"),
            slots.alias("slots"),
            values.alias("slot_values"),
        )

    def vector(self) -> Column:
        if self.width <= MAX_DENSE_WIDTH:
            return array_to_vector(self.dense())
        # Spark has no expression that builds a sparse ML vector, but from_json can parse its serialized form.
        udt_struct = self.sparse().cast(
            "struct<size:int,indices:array<int>,values:array<double>>"
        )
        return F.from_json(
            F.to_json(F.array(udt_struct.withField("type", F.lit(0)))),
            ArrayType(VectorUDT()),
        )[0]


def get_feature_blocks(model: PipelineModel) -> dict[str, range]:
    """Return each source column's slot range in the output vector of a fitted ``feature_pipeline``."""
    indexer = find_stage(model, CategoryIndexerModel)
    is_one_hot = find_stage(model, FeatureAssembler).get("oneHot")
    widths = dict.fromkeys(find_stage(model, MeanScalerModel).get("inputCols"), 1)
    widths |= {
        name: indexer.size(name) if is_one_hot else 1
        for name in indexer.get("inputCols")
    }
    ends = accumulate(widths.values())
    return {
        name: range(end - width, end)
        for (name, width), end in zip(widths.items(), ends, strict=True)
    }


def describe_feature_slots(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Map each feature slot to its source column, as ``(slot, column_name, kind, value)``.

    ``kind`` is ``numeric``, ``nominal`` for a category index, or ``binary`` for the one-hot slot of ``value``.
    """
    indexer = find_stage(model, CategoryIndexerModel)
    blocks = get_feature_blocks(model)
    categorical_cols = indexer.get("inputCols")
    columns_df = create_local_dataframe(
        spark,
        [
            (
                block.start,
                name,
                "nominal" if name in categorical_cols else "numeric",
                None,
            )
            for name, block in blocks.items()
        ],
        "slot int, column_name string, kind string, value string",
    )
    if not find_stage(model, FeatureAssembler).get("oneHot"):
        return columns_df
    vocab_df = indexer.vocabulary(spark).join(
        F.broadcast(columns_df.select("column_name", "slot")), "column_name"
    )
    one_hot_df = vocab_df.withColumns(
        {"slot": F.col("slot") + F.col("value_index"), "kind": F.lit("binary")}
    )
    return columns_df.filter(F.col("kind") == "numeric").unionByName(
        one_hot_df.drop("value_index")
    )
