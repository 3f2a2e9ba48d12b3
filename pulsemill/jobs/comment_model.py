"""Train and save the linear comment model, and generate forecasts with it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pulsemill.declarations import POST_FEATURES, POST_TARGET
from pulsemill.ml.design import ONE_HOT_SLOTS, NUMBERS, DesignMatrix, DesignMatrixModel
from pulsemill.ml.features import FEATURES
from pulsemill.ml.history import record_runs
from pulsemill.ml.linear import (
    ADAM,
    LinearModel,
    SquaredError,
    fit_linear,
    init_normal_weights,
)
from pulsemill.ml.stages import load_model, save_model
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently
from pulsemill.sources.tables import read_table, table_path
from pulsemill.sources.versions import VersionStore

TRAIN_STEPS = 700
ADAM_LEARNING_RATE = 0.01

_METRICS = ("half_mse", "rmse", "r2")


def fit_design(posts: DataFrame) -> DesignMatrixModel:
    """Fit the design matrix model that cleans and encodes post features."""
    return DesignMatrix(spec=POST_FEATURES, targetCol=POST_TARGET).fit(posts)


def squared_error(design: DesignMatrixModel, posts: DataFrame) -> SquaredError:
    """Transform raw posts with ``design`` and aggregate them into sufficient statistics for regression."""
    return SquaredError.of(design.transform(posts), design.width)


def build_coefficient_table(
    spark: SparkSession, design: DesignMatrixModel, model: LinearModel
) -> DataFrame:
    """Return a linear model's coefficients as ``(slot, feature, weight)``, with the intercept after the last slot."""
    weights_df = create_local_dataframe(
        spark, enumerate(model.get("weights")), "slot int, weight double"
    )
    coefficients_df = weights_df.join(design.slots(spark), "slot", "left").fillna(
        {"feature": "intercept"}
    )
    return coefficients_df.select("slot", "feature", "weight")


def run_comment_training(
    spark: SparkSession,
    posts_path: str,
    model_folder: str,
    method: str = ADAM,
    steps: int = TRAIN_STEPS,
    rate: float = ADAM_LEARNING_RATE,
    start_seed: int | None = None,
    validation_path: str | None = None,
) -> DataFrame:
    """Fit the preprocessing stage and a linear comment model, and save both as a new version in ``model_folder``.

    Weights are initialized to zero, or from a standard normal if ``start_seed`` is set. The run is appended to the
    folder's ``history`` table. Returns the learning curve, with validation metrics if ``validation_path`` is set.
    """
    posts = read_table(spark, posts_path)
    design = fit_design(posts)
    initial_weights = (
        None if start_seed is None else init_normal_weights(design.width, start_seed)
    )
    validation_stats = (
        squared_error(design, read_table(spark, validation_path))
        if validation_path
        else None
    )
    model, run = fit_linear(
        squared_error(design, posts),
        method,
        steps,
        rate,
        initial_weights,
        validation_stats,
    )
    model_path = VersionStore(spark, model_folder).next_path()
    run_concurrently(
        spark,
        {
            "model": lambda: save_model(
                spark, PipelineModel([design, model]), model_path
            ),
            "history": lambda: record_runs(
                spark, table_path(model_folder, "history"), [run]
            ),
        },
    )
    return run.curve(
        spark, [*_METRICS, *[f"valid_{name}" for name in _METRICS if validation_stats]]
    )


def run_comment_forecast(
    spark: SparkSession, posts_path: str, model_folder: str
) -> DataFrame:
    """Score raw posts with the latest comment model; ``prediction`` is on the scale of the cleaned ``target``."""
    model = load_model(spark, VersionStore(spark, model_folder).newest_path())
    return model.transform(read_table(spark, posts_path)).drop(
        FEATURES, NUMBERS, ONE_HOT_SLOTS
    )
