"""Neural network classifier that predicts which of the most active users saw an impression."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, FEED_FEATURES
from pulsemill.jobs.feed_report import NUM_ACTIVE_USERS
from pulsemill.ml.features import LINEAR, get_feature_blocks, feature_pipeline
from pulsemill.ml.history import TrainingRun, record_runs
from pulsemill.ml.network import NetworkClassifier, NetworkModel
from pulsemill.ml.optimizers import validate_schedule
from pulsemill.ml.stages import load_model, save_model, find_stage
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.ranking import top_keys
from pulsemill.operators.sampling import (
    DUPLICATE_INDEX,
    SPLIT,
    TEST,
    TRAIN,
    number_duplicates,
    random_split,
)
from pulsemill.operators.selection import select_features
from pulsemill.runtime import files
from pulsemill.runtime.session import run_concurrently
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.tables import read_table, table_path
from pulsemill.sources.versions import VersionStore

logger = logging.getLogger(__name__)

TRAIN_MODE = "train"
PREDICT_MODE = "predict"

INPUT_FEATURES = {
    name: FEED_FEATURES[name] for name in ("object_type", "user_gender", "user_age")
}
HIDDEN_LAYERS = (50, 200, 50)


def run_user_classifier(
    spark: SparkSession,
    mode: str,
    model_folder: str,
    impressions_path: str,
    steps: int = 10_000,
    rate: float = 0.005,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the user classifier (mode ``train``) or score impressions with the latest model (mode ``predict``).

    Training saves a new version in the model folder. Both modes log their accuracy and append it to the
    folder's ``history`` table. Returns the impressions of known users with ``predicted_user``,
    ``probability`` and ``is_correct`` columns, plus ``split`` in training mode.
    """
    if mode not in (TRAIN_MODE, PREDICT_MODE):
        raise ValueError(
            f"the mode must be {TRAIN_MODE!r} or {PREDICT_MODE!r}, got {mode!r}"
        )
    if (
        not model_folder
        or not impressions_path
        or not files.exists(spark, impressions_path)
    ):
        raise ValueError("a model folder and an existing input path are needed")
    validate_schedule(steps, rate)
    df = select_features(
        read_table(spark, impressions_path),
        INPUT_FEATURES,
        keep=["impression_id", "user_id"],
    )
    version_store = VersionStore(spark, model_folder)
    return (
        _train(df, version_store, steps, rate, seed)
        if mode == TRAIN_MODE
        else _predict(df, version_store)
    )


def _train(
    df: DataFrame, version_store: VersionStore, steps: int, rate: float, seed: int
) -> DataFrame:
    spark = df.sparkSession
    top_user_ids = [
        row.user_id
        for row in sorted(top_keys(df, "user_id", NUM_ACTIVE_USERS).collect())
    ]
    df = number_duplicates(df.filter(F.col("user_id").isin(top_user_ids)))
    df = materialize(random_split(df, ["impression_id", DUPLICATE_INDEX], seed))
    train_df = df.filter(F.col(SPLIT) == TRAIN)
    feature_model = feature_pipeline(INPUT_FEATURES, LINEAR, form="array").fit(train_df)
    # The network needs at least one output, so use a placeholder class when the input is empty.
    class_names = [str(user_id) for user_id in top_user_ids] or [""]
    network = NetworkClassifier(
        layers=[
            sum(map(len, get_feature_blocks(feature_model).values())),
            *HIDDEN_LAYERS,
            len(class_names),
        ],
        classNames=class_names,
        labelCol="user_id",
        solver="counted",
        precision="float",
        maxIter=steps,
        stepSize=rate,
        seed=seed,
    ).fit(feature_model.transform(train_df))
    model = PipelineModel([*feature_model.stages, network])

    def score_and_record() -> DataFrame:
        scored_df = score_users(df, model)
        network.run.metrics.setdefault(steps, {})["test_accuracy"] = _compute_accuracy(
            scored_df.filter(F.col(SPLIT) == TEST)
        )
        record_runs(spark, table_path(version_store.folder, "history"), [network.run])
        return scored_df

    model_path = version_store.next_path()
    return run_concurrently(
        spark,
        {
            "scored": score_and_record,
            "saved": lambda: save_model(spark, model, model_path),
        },
    )["scored"]


def _predict(df: DataFrame, version_store: VersionStore) -> DataFrame:
    spark = df.sparkSession
    model_path = version_store.newest_path()
    scored_df = score_users(df, load_model(spark, model_path))
    run = TrainingRun(
        {"mode": PREDICT_MODE, "model": model_path},
        {0: {"accuracy": _compute_accuracy(scored_df)}},
    )
    record_runs(spark, table_path(version_store.folder, "history"), [run])
    return scored_df


def score_users(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Filter to the users the model was trained on and predict the user for each row.

    Feature combinations repeat heavily, so each distinct one is scored once and joined back to the rows.
    """
    known_user_ids = [
        int(name) for name in find_stage(model, NetworkModel).get("classNames") if name
    ]
    df = df.filter(F.col("user_id").isin(known_user_ids))
    join_key = F.struct(*INPUT_FEATURES).alias("_inputs")
    predictions_df = model.transform(df.select(*INPUT_FEATURES).distinct()).select(
        join_key,
        F.col("predicted_class").cast("bigint").alias("predicted_user"),
        F.array_max("probabilities").alias("probability"),
    )
    scored_df = join_lookup(
        df.select("*", join_key), materialize(predictions_df), ["_inputs"]
    ).drop("_inputs", DUPLICATE_INDEX)
    return scored_df.withColumn(
        "is_correct", F.col("predicted_user") == F.col("user_id")
    )


def _compute_accuracy(scored_df: DataFrame) -> float | None:
    accuracy = scored_df.agg(F.avg(F.col("is_correct").cast("double"))).first()[0]
    logger.info("user classifier accuracy: %s", accuracy)
    return accuracy
