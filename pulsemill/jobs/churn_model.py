"""Training, persistence, batch scoring and Shapley explanations for the boosted churn model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED
from pulsemill.jobs.churn_data import (
    FEED_CHURN_CONFIG,
    ChurnConfig,
    prepare_sampling_table,
    split_then_balance,
)
from pulsemill.jobs.churn_study import TREE, ChurnStudy
from pulsemill.ml.classifiers import score_trees
from pulsemill.ml.features import FEATURES, get_feature_blocks
from pulsemill.ml.stages import load_model, save_model, stage_path
from pulsemill.ml.tree_shapley import read_leaves, tree_shapley
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.sources.tables import read_table, write_tables
from pulsemill.sources.versions import VersionStore

SCORE_TYPES = {
    "probability": "double",
    "prediction": "double",
    "base_value": "double",
    "shapley_values": "array<double>",
}


def run_churn_training(
    spark: SparkSession,
    impressions_path: str,
    model_folder: str,
    seed: int = DEFAULT_SEED,
    settings: ChurnConfig = FEED_CHURN_CONFIG,
) -> DataFrame:
    """Train the boosted tree churn model and save it with its encoders and settings as a new version.

    This is the tree model used in the model comparison. Returns its train and test metrics. Nothing is saved
    if a class is missing from the training set.
    """
    split_df = split_then_balance(
        prepare_sampling_table(read_table(spark, impressions_path), settings), seed
    )
    study = ChurnStudy(split_df, [TREE], model_folder, seed, settings)
    if study.models:
        model_path = VersionStore(spark, model_folder).next_path()
        save_model(
            spark, study.models[TREE], model_path, asdict(settings) | {"seed": seed}
        )
    return study.compare(study.scores())


def run_churn_scoring(
    spark: SparkSession, model_folder: str, impressions_path: str, output_folder: str
) -> DataFrame:
    """Score every impression with the latest churn model and compute exact Shapley values.

    The input only needs ``impression_id`` and the model's features. Writes and returns the ``scores`` table, where
    ``base_value`` and ``shapley_values`` sum to the log-odds of ``probability``. Also writes a ``features`` table
    that maps each position in ``shapley_values`` to its feature name.
    """
    model_path = VersionStore(spark, model_folder).newest_path()
    model = load_model(spark, model_path)
    feature_names = list(get_feature_blocks(model))
    leaves = read_leaves(
        spark, model.stages[-1], stage_path(model_path, len(model.stages) - 1)
    )
    base_value, shapley_values = tree_shapley(FEATURES, leaves)
    impressions_df = ensure_min_partitions(
        read_table(spark, impressions_path).select("impression_id", *feature_names)
    )
    scores_df = score_trees(impressions_df, model, "probability").select(
        "impression_id",
        "probability",
        (F.col("probability") > 0.5).cast("double").alias("prediction"),
        F.lit(base_value).alias("base_value"),
        shapley_values.alias("shapley_values"),
    )
    features_df = create_local_dataframe(
        spark, enumerate(feature_names), "position int, feature string"
    )
    return write_tables(
        spark,
        output_folder,
        {"scores": lambda: scores_df, "features": lambda: features_df},
    )["scores"]
