"""Encode the impression log as model features, using pipelines that are fitted once and saved."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from pulsemill.declarations import FEED_FEATURES
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.features import FEATURES, LINEAR, TREE, feature_pipeline
from pulsemill.ml.scaling import MeanScaler
from pulsemill.ml.stages import load_model, save_model
from pulsemill.runtime import files
from pulsemill.sources.tables import read_table

SCALED_COL = "scaled"


def run_feature_encoding(
    spark: SparkSession, encoding: str, impressions_path: str, model_folder: str
) -> DataFrame:
    """Encode impressions as ``scaled`` quantitative features, ``tree`` vectors or sparse ``linear`` vectors.

    The first run fits the pipeline and saves it in ``model_folder``. Later runs reuse the saved
    pipeline, so new data gets the same feature indices and scaling that were used in training.
    """
    quantitative_cols = get_feature_columns(FEED_FEATURES, FeatureType.QUANTITATIVE)
    encodings = {
        SCALED_COL: (
            Pipeline(stages=[MeanScaler(inputCols=quantitative_cols)]),
            quantitative_cols,
        ),
        TREE: (feature_pipeline(FEED_FEATURES, TREE, form="array"), [FEATURES]),
        LINEAR: (
            feature_pipeline(FEED_FEATURES, LINEAR, form="sparse"),
            [f"{FEATURES}.*"],
        ),
    }
    if encoding not in encodings:
        raise ValueError(
            f"the encoding must be one of {list(encodings)}, got {encoding!r}"
        )
    pipeline, output_cols = encodings[encoding]
    impressions = read_table(spark, impressions_path)
    model_path = f"{model_folder}/{encoding}"
    if files.exists(spark, model_path):
        model = load_model(spark, model_path)
    else:
        model = pipeline.fit(impressions)
        save_model(spark, model, model_path)
    return model.transform(impressions).select("impression_id", *output_cols)
