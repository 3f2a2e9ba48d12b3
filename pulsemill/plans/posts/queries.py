"""Queries over ``post_stats`` (post features) and ``post_stat_lines`` (the raw CSV exports)."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, POST_FEATURES, POST_TARGET
from pulsemill.functions.numbers import fill_missing
from pulsemill.jobs.comment_model import (
    ADAM_LEARNING_RATE,
    TRAIN_STEPS,
    fit_design,
    build_coefficient_table,
    run_comment_forecast,
    run_comment_training,
    squared_error,
)
from pulsemill.jobs.comment_study import (
    TRAIN_FRACTION,
    run_comment_study,
    run_export_load,
)
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.design import TARGET, DesignMatrixModel, one_hot_columns
from pulsemill.ml.features import FEATURES
from pulsemill.ml.history import compare_runs, record_runs
from pulsemill.ml.linear import ADAM, GRADIENT_DESCENT, SquaredError, fit_linear
from pulsemill.operators import cleaning, metrics, profiling, sampling, selection
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import get_application_folder, new_work_folder
from pulsemill.sources.tables import load_table, table_path

_QUANTITATIVE_COLUMNS = get_feature_columns(POST_FEATURES, FeatureType.QUANTITATIVE)
_CATEGORICAL_COLUMNS = get_feature_columns(POST_FEATURES, FeatureType.CATEGORICAL)
_GD_LEARNING_RATE = 0.001


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "post_stats")


def _build_design_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DesignMatrixModel, DataFrame]:
    posts = _load_posts(spark, data_dir)
    design_model = fit_design(posts)
    return design_model, design_model.transform(posts)


def _prepare_regression(
    spark: SparkSession, data_dir: str
) -> tuple[DesignMatrixModel, SquaredError]:
    posts = _load_posts(spark, data_dir)
    design_model = fit_design(posts)
    return design_model, squared_error(design_model, posts)


def comment_regression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict comment counts from the raw exports with an all-feature model and the best single-feature model."""
    return run_comment_study(
        spark,
        table_path(data_dir, "post_stat_lines"),
        new_work_folder(spark, "comment_study"),
    )


def comment_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comment regression study and return each model's loss, RMSE and R2 on the test set."""
    output_folder = new_work_folder(spark, "comment_study")
    run_comment_study(spark, table_path(data_dir, "post_stat_lines"), output_folder)
    return load_table(spark, output_folder, "comparison")


def comment_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports, distinguishing empty fields from malformed lines."""
    parsed = run_export_load(
        spark,
        table_path(data_dir, "post_stat_lines"),
        new_work_folder(spark, "export_load"),
    )
    return parsed.select("line_id", "status", "measures")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct and missing values of each feature."""
    return profiling.column_profile(_load_posts(spark, data_dir), list(POST_FEATURES))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical features."""
    return profiling.value_counts(_load_posts(spark, data_dir), _CATEGORICAL_COLUMNS)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of the quantitative features."""
    return profiling.histogram(_load_posts(spark, data_dir), _QUANTITATIVE_COLUMNS)


def post_exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the posts into exactly 80 percent train and 20 percent test."""
    return sampling.exact_split(
        _load_posts(spark, data_dir).select("post_id"),
        ["post_id"],
        DEFAULT_SEED,
        TRAIN_FRACTION,
    )


def impute_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each feature according to its feature type."""
    return cleaning.impute_by_kind(_load_posts(spark, data_dir), POST_FEATURES)


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the quantitative features to [Q1 - 3 * IQR, Q3 + 3 * IQR]."""
    return cleaning.clip_outliers(
        _load_posts(spark, data_dir).select("post_id", *_QUANTITATIVE_COLUMNS),
        _QUANTITATIVE_COLUMNS,
    )


def scaled_post_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the clipped features to [0, 1] as named columns, without imputing missing values."""
    return cleaning.minmax_scale(clip_outliers(spark, data_dir), _QUANTITATIVE_COLUMNS)


def post_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features, treating missing values as category 0."""
    posts = _load_posts(spark, data_dir).select("post_id", *_CATEGORICAL_COLUMNS)
    imputed = selection.transform_columns(
        posts, _CATEGORICAL_COLUMNS, lambda column: fill_missing(column, 0.0)
    )
    return one_hot_columns(imputed, _CATEGORICAL_COLUMNS)


def post_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, clip, scale and one-hot encode the post features for linear regression."""
    _, design_df = _build_design_matrix(spark, data_dir)
    return design_df.select("post_id", FEATURES, TARGET)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each preprocessed feature with the comment target and flag strong correlations."""
    design_model, design_df = _build_design_matrix(spark, data_dir)
    return profiling.target_correlations(
        design_df, FEATURES, design_model.slots(spark), TARGET
    )


def best_feature_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line on the feature most correlated with the target, if there is one."""
    design_model, objective = _prepare_regression(spark, data_dir)
    best_feature = objective.strongest_feature()
    rows = [(*best_feature, *objective.line(best_feature[0]))] if best_feature else []
    schema = "slot int, correlation double, slope double, intercept double, rmse double"
    return (
        design_model.slots(spark)
        .join(create_local_dataframe(spark, rows, schema), "slot")
        .drop("slot")
    )


def linear_adam_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear comment model with full-batch Adam and return its learning curve."""
    return run_comment_training(
        spark,
        table_path(data_dir, "post_stats"),
        new_work_folder(spark, "comment_model"),
    )


def linear_descent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear comment model with plain gradient descent and return its coefficients."""
    design_model, objective = _prepare_regression(spark, data_dir)
    model, _ = fit_linear(objective, GRADIENT_DESCENT, TRAIN_STEPS, _GD_LEARNING_RATE)
    return build_coefficient_table(spark, design_model, model).filter(
        F.lit(objective.n_rows > 0)
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessing and linear comment models, then reload them and score the raw posts."""
    paths = table_path(data_dir, "post_stats"), new_work_folder(spark, "comment_model")
    run_comment_training(spark, *paths)
    return run_comment_forecast(spark, *paths).select("post_id", TARGET, "prediction")


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record four training runs in the history table and compare their recorded losses."""
    _, objective = _prepare_regression(spark, data_dir)
    param_grid = product(
        (ADAM, GRADIENT_DESCENT), (_GD_LEARNING_RATE, ADAM_LEARNING_RATE)
    )
    runs = [
        fit_linear(objective, optimizer, TRAIN_STEPS, learning_rate)[1]
        for optimizer, learning_rate in param_grid
    ]
    history = record_runs(
        spark, get_application_folder(spark, "training_history.parquet"), runs
    )
    return compare_runs(history, "half_mse", ["method", "rate"]).select(
        "method",
        F.col("rate").cast("double").alias("rate"),
        "n_steps",
        *[F.col(name).alias(f"{name}_loss") for name in ("first", "last", "lowest")],
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the comment count of the last 24 hours as a baseline forecast of the target."""
    return metrics.regression_metrics(
        _load_posts(spark, data_dir), "comm24", POST_TARGET
    )
