"""Spark ML binary classifiers, each paired with a suitable feature encoding pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.columns import with_pushdown_barrier, literal_array
from pulsemill.functions.vectors import array_sum, concat_feature_arrays, vector_element
from pulsemill.kinds import FeatureSpec
from pulsemill.ml.categories import INDEX_SUFFIX, CategoryIndexerModel
from pulsemill.ml.features import (
    FEATURES,
    LINEAR,
    TREE,
    get_feature_blocks,
    feature_pipeline,
    describe_feature_slots,
)
from pulsemill.ml.scaling import MeanScalerModel
from pulsemill.ml.stages import find_stage
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import materialize

TERMS = "terms"
WEIGHTS_SCHEMA = "slot int, feature string, weight double"

_PROBABILITY_COL = "class_probabilities"
_MIN_BINS = 128


def fit_boosted_trees(
    train: DataFrame,
    spec: FeatureSpec,
    label: str,
    seed: int,
    trees: int = 10,
    depth: int = 5,
    rate: float = 0.3,
) -> PipelineModel:
    """Fit gradient-boosted trees on mean-imputed numeric features and indexed categorical features.

    Categorical features are split by subsets of values, and ``maxBins`` grows to fit the largest vocabulary.
    A column that is unique across the training rows is effectively an identifier. Spark cannot allocate
    enough bins to treat it as categorical, so its index is used as a continuous feature.
    """
    encoder, encoded_df = _encode(train, spec, TREE, label)
    n_rows = encoded_df.count()
    ml_attr = encoded_df.schema[FEATURES].metadata["ml_attr"]
    nominal = [
        attr
        for attr in ml_attr["attrs"].get("nominal", [])
        if attr["num_vals"] <= n_rows
    ]
    encoded_df = encoded_df.withMetadata(
        FEATURES,
        {"ml_attr": ml_attr | {"attrs": {"nominal": nominal} if nominal else {}}},
    )
    max_bins = max([_MIN_BINS, *(attr["num_vals"] for attr in nominal)])
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        maxBins=max_bins,
        minInstancesPerNode=20,
        seed=seed,
    )
    return _fit_classifier_pipeline(encoder, classifier.setLabelCol(label), encoded_df)


def fit_logistic(
    train: DataFrame, spec: FeatureSpec, label: str, max_iterations: int = 100
) -> PipelineModel:
    """Fit an unregularized logistic regression on scaled numeric and one-hot encoded categorical features."""
    encoder, encoded_df = _encode(train, spec, LINEAR, label)
    classifier = LogisticRegression(
        labelCol=label, maxIter=max_iterations, tol=1e-4, family="binomial"
    )
    return _fit_classifier_pipeline(encoder, classifier, encoded_df)


def _encode(
    train: DataFrame, spec: FeatureSpec, family: str, label: str
) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline and materialize the encoded rows.

    Materializing truncates the lineage, so the classifier's many tasks do not each carry the encoding plan.
    """
    encoder = feature_pipeline(spec, family).fit(train)
    return encoder, materialize(encoder.transform(train).select(FEATURES, label))


def _fit_classifier_pipeline(
    encoder: PipelineModel,
    classifier: GBTClassifier | LogisticRegression,
    encoded_df: DataFrame,
) -> PipelineModel:
    classifier.setFeaturesCol(FEATURES).setProbabilityCol(
        _PROBABILITY_COL
    ).setRawPredictionCol("").setPredictionCol("")
    return PipelineModel([*encoder.stages, classifier.fit(encoded_df)])


def score_trees(df: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add a tree model's positive-class probability as ``name`` and its input as the ``features`` array."""
    features = vector_to_array(F.col(FEATURES)).alias(FEATURES)
    return model.transform(df).select(
        *df.columns, vector_element(_PROBABILITY_COL, 1).alias(name), features
    )


def score_logistic(df: DataFrame, model: PipelineModel, name: str) -> DataFrame:
    """Add a logistic model's positive-class probability as ``name`` and its log-odds contributions as ``terms``.

    There is one term per source column. Categorical terms are looked up by category index, which avoids
    building the one-hot vector that ``model.transform`` would need.
    """
    scaler = find_stage(model, MeanScalerModel)
    indexer = find_stage(model, CategoryIndexerModel)
    lr_model = find_stage(model, LogisticRegressionModel)
    weights = lr_model.coefficients.toArray().tolist()
    terms = []
    for column, block in get_feature_blocks(model).items():
        if column in indexer.get("inputCols"):
            category_weights = literal_array(
                [*weights[block.start : block.stop], 0.0], "double"
            )
            terms.append(F.get(category_weights, column + INDEX_SUFFIX))
        else:
            terms.append(F.col(column + scaler.get("suffix")) * weights[block.start])

    encoded_df = indexer.transform(scaler.transform(df)).withColumn(
        TERMS, concat_feature_arrays(F.array(*terms))
    )
    probability = 1 / (1 + F.exp(-lr_model.intercept - array_sum(TERMS)))
    return encoded_df.select(*df.columns, with_pushdown_barrier(TERMS)).withColumn(
        name, probability
    )


def get_logistic_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a logistic model's weights as ``(slot, feature, weight)``, with the intercept after the last slot."""
    lr_model = find_stage(model, LogisticRegressionModel)
    weights = [*lr_model.coefficients.toArray().tolist(), lr_model.intercept]
    names_df = describe_feature_slots(spark, model).select(
        "slot", F.concat_ws("=", "column_name", "value").alias("feature")
    )
    weights_df = create_local_dataframe(
        spark, enumerate(weights), "slot int, weight double"
    ).join(names_df, "slot", "left")
    return weights_df.select(
        "slot", F.coalesce("feature", F.lit("intercept")).alias("feature"), "weight"
    )
