"""Load raw CSV exports of posts and compare two linear models that forecast comment counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, POST_FEATURES
from pulsemill.jobs.comment_model import (
    ADAM_LEARNING_RATE,
    TRAIN_STEPS,
    fit_design,
    build_coefficient_table,
    squared_error,
)
from pulsemill.kinds import FeatureType, get_feature_columns
from pulsemill.ml.design import TARGET, DesignMatrixModel
from pulsemill.ml.linear import ADAM, LinearModel, SquaredError, fit_linear
from pulsemill.operators.profiling import column_profile, histogram
from pulsemill.operators.sampling import SPLIT, TEST, TRAIN, exact_split
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently, ensure_min_partitions
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.csv_exports import (
    bad_lines,
    good_rows,
    parse_export_lines,
    read_export_lines,
    validate_parsed_lines,
)
from pulsemill.sources.tables import load_table, write_tables

TRAIN_FRACTION = 0.8


def run_export_load(
    spark: SparkSession, exports_path: str, folder: str, strict: bool = False
) -> DataFrame:
    """Load CSV exports of post features into the ``posts`` and ``bad_lines`` tables.

    If ``strict`` is set, a malformed line fails the job before anything is written. Returns all parsed lines.
    """
    parsed_df = materialize(
        parse_export_lines(
            ensure_min_partitions(read_export_lines(spark, exports_path)),
            len(POST_FEATURES),
        )
    )
    if strict:
        validate_parsed_lines(parsed_df)
    table_builders = {
        "posts": partial(good_rows, parsed_df, list(POST_FEATURES)),
        "bad_lines": partial(bad_lines, parsed_df),
    }
    write_tables(spark, folder, table_builders)
    return parsed_df


def run_comment_study(
    spark: SparkSession, exports_path: str, report_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare a linear comment model trained on all features with the best univariate model.

    Writes ``profile``, ``raw_histograms``, ``clean_histograms``, ``learning_curve``, ``weights`` and ``comparison``
    in addition to the ``run_export_load`` tables. Returns both models' predictions for every valid row.
    """
    run_export_load(spark, exports_path, report_folder)
    posts = load_table(spark, report_folder, "posts")
    prepared = run_concurrently(
        spark,
        {
            "design": partial(fit_design, posts),
            "rows": partial(exact_split, posts, ["line_id"], seed, TRAIN_FRACTION),
        },
    )
    design, split_df = prepared.values()
    stats_actions = {
        split: partial(squared_error, design, split_df.filter(F.col(SPLIT) == split))
        for split in (TRAIN, TEST)
    }
    train_stats, test_stats = run_concurrently(spark, stats_actions).values()
    full_model, run = fit_linear(
        train_stats, ADAM, TRAIN_STEPS, ADAM_LEARNING_RATE, validation=test_stats
    )
    slot, univariate_model = _fit_best_univariate_model(train_stats, test_stats)
    best_feature = (
        None
        if slot is None
        else design.slots(spark).filter(F.col("slot") == slot).first().feature
    )
    predictions_df = univariate_model.transform(
        full_model.transform(design.transform(split_df))
    ).select(
        "line_id",
        SPLIT,
        TARGET,
        F.col("prediction").alias("full_prediction"),
        F.lit(best_feature).cast("string").alias("line_feature"),
        "line_prediction",
    )

    def build_weights_table() -> DataFrame:
        slope, intercept, _ = train_stats.line(slot or 0)
        univariate_rows = [
            ("line", best_feature, slope),
            ("line", "intercept", intercept),
        ]
        full_weights_df = build_coefficient_table(spark, design, full_model).select(
            F.lit("full"), "feature", "weight"
        )
        return create_local_dataframe(
            spark, univariate_rows, "model string, feature string, weight double"
        ).union(full_weights_df)

    metric_aliases = {
        "half_mse": "train_loss",
        "valid_half_mse": "test_loss",
        "valid_rmse": "test_rmse",
        "valid_r2": "test_r2",
    }
    table_builders = {
        "profile": partial(column_profile, posts, list(POST_FEATURES)),
        "learning_curve": lambda: run.curve(
            spark, list(metric_aliases)
        ).withColumnsRenamed(metric_aliases),
        "weights": build_weights_table,
        "comparison": partial(
            _evaluate_models,
            spark,
            test_stats,
            {"full": full_model, "line": univariate_model},
        ),
    }
    run_concurrently(
        spark,
        {
            "tables": lambda: write_tables(spark, report_folder, table_builders),
            "histograms": lambda: write_tables(
                spark, report_folder, _build_histograms(posts, design)
            ),
        },
    )
    return predictions_df


def _build_histograms(
    posts: DataFrame, design: DesignMatrixModel
) -> dict[str, Callable[[], DataFrame]]:
    """Compute histograms of the raw and cleaned quantitative features in the same scans."""
    raw_cols = get_feature_columns(POST_FEATURES, FeatureType.QUANTITATIVE)
    cleaned_cols = {f"clean:{name}": design.cleaned(name) for name in raw_cols}
    histograms_df = materialize(
        histogram(posts.withColumns(cleaned_cols), [*raw_cols, *cleaned_cols])
    )
    is_raw = F.col("column_name").isin(raw_cols)
    feature_name = F.substring_index("column_name", ":", -1)
    return {
        "raw_histograms": lambda: histograms_df.filter(is_raw),
        "clean_histograms": lambda: histograms_df.filter(~is_raw).withColumn(
            "column_name", feature_name
        ),
    }


def _fit_best_univariate_model(
    train: SquaredError, test: SquaredError
) -> tuple[int | None, LinearModel]:
    """Return the most correlated feature's slot and model. If none correlates, any slot gives the same constant fit."""
    slot, _ = (train + test).strongest_feature() or (None, None)
    weights = [0.0] * (train.width + 1)
    weights[slot or 0], weights[-1], _ = train.line(slot or 0)
    return slot, LinearModel(weights=weights, predictionCol="line_prediction")


def _evaluate_models(
    spark: SparkSession, test: SquaredError, models: dict[str, LinearModel]
) -> DataFrame:
    """Compute each model's ``regression_metrics`` from the test split's sufficient statistics."""

    def compute_metrics(weights: list[float]) -> tuple:
        mse = test.at(weights)[0]
        variance = test.prediction_variance(weights)
        return (
            test.n_rows,
            *test.metrics(mse).values(),
            1 - mse / variance if variance else None,
        )

    rows = [
        (name, *compute_metrics(model.get("weights")))
        for name, model in models.items()
        if test.n_rows
    ]
    schema = "model string, n_rows bigint, half_mse double, rmse double, r2 double, r2_pred_var double"
    return create_local_dataframe(spark, rows, schema)
