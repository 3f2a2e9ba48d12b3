"""Churn queries over ``impressions``. A user has churned after more than 14 days of inactivity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED, FEED_FEATURES
from pulsemill.jobs import churn_data, churn_model, churn_study
from pulsemill.jobs.churn_study import LOGISTIC, TREE, ChurnStudy
from pulsemill.jobs.feed_streams import run_churn_stream
from pulsemill.ml.classifiers import WEIGHTS_SCHEMA, fit_logistic, get_logistic_weights
from pulsemill.operators import churn, sampling
from pulsemill.runtime import files
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import run_concurrently
from pulsemill.runtime.workspace import (
    get_application_folder,
    materialize,
    new_work_folder,
)
from pulsemill.sources.tables import read_table, table_path
from pulsemill.sources.versions import VersionStore


def _log_path(data_dir: str) -> str:
    return table_path(data_dir, "impressions")


def _load_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _log_path(data_dir))


def _fit_comparison_models(
    spark: SparkSession, data_dir: str, *model_names: str, user: str | None = None
) -> ChurnStudy:
    """Fit the named models from ``churn_model_comparison``; seeded sampling reproduces the same models."""
    split_df = churn_data.split_then_balance(
        churn_data.prepare_sampling_table(_load_impressions(spark, data_dir)),
        DEFAULT_SEED,
        user,
    )
    return ChurnStudy(split_df, model_names, new_work_folder(spark, "churn_models"))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every user by the days between their last impression and the end of the log."""
    return churn.churn_labels(
        _load_impressions(spark, data_dir), "user_id", "audit_timestamp"
    )


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same labels as ``churn_labels`` by reading the log as a stream."""
    return run_churn_stream(
        spark, _log_path(data_dir), new_work_folder(spark, "churn_stream")
    )


def churn_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user's churn label to their impressions and select the declared features."""
    return churn_data.build_training_table(_load_impressions(spark, data_dir)).drop(
        "user_id"
    )


def churn_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per class, using per-user totals to avoid a join."""
    users = churn.get_last_visits(
        _load_impressions(spark, data_dir),
        "user_id",
        "audit_timestamp",
        F.count("*").alias("n_rows"),
    )
    return churn.class_balance(churn.label_inactive_users(users), weight="n_rows")


def churn_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by keeping every churn row and randomly undersampling the rest."""
    return churn_data.run_churn_sample(
        spark, _log_path(data_dir), new_work_folder(spark, "churn_sample")
    )


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact 70/30 split, stratified by churn label."""
    labelled = churn_data.label_impressions(_load_impressions(spark, data_dir)).select(
        "impression_id", churn.LABEL
    )
    numbered = materialize(sampling.number_duplicates(labelled))
    return sampling.stratified_split(
        numbered, churn.LABEL, churn_data.ROW_KEY, DEFAULT_SEED
    ).drop(sampling.DUPLICATE_INDEX)


def churn_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic churn model on the full log and return its weights, or no rows if there is only one class."""
    training_df = materialize(
        churn_data.build_training_table(_load_impressions(spark, data_dir))
    )
    if not churn.class_balance(training_df).first().ratio:
        return create_local_dataframe(spark, [], WEIGHTS_SCHEMA)
    return get_logistic_weights(
        spark, fit_logistic(training_df, FEED_FEATURES, churn.LABEL)
    )


def churn_boosted_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the boosted-tree study and return each impression's churn probability."""
    scores = churn_study.run_boosted_study(
        spark, _log_path(data_dir), new_work_folder(spark, "boosted_study")
    )
    scores = scores.withColumnRenamed("tree_probability", "probability")
    return scores.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees with logistic regression and return both models' churn probabilities."""
    return churn_study.run_model_comparison(
        spark, _log_path(data_dir), new_work_folder(spark, "model_comparison")
    )


def churn_unseen_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on held-out users, since a row-level split inflates metrics through leakage."""
    study = _fit_comparison_models(spark, data_dir, TREE, LOGISTIC, user="user_id")
    return study.compare(study.scores())


def churn_tree_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values, in log-odds, for the tree model's 40 highest-risk test rows."""
    return _fit_comparison_models(spark, data_dir, TREE).explain(TREE)


def churn_sampled_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampled Shapley values for the logistic model's 40 highest-risk test rows."""
    return _fit_comparison_models(spark, data_dir, LOGISTIC).explain(LOGISTIC)


def churn_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six and bottom six features by contribution to churn for each model's highest-risk rows."""
    study = _fit_comparison_models(spark, data_dir, TREE, LOGISTIC)
    explanations = run_concurrently(
        spark, {name: partial(study.explain, name) for name in (TREE, LOGISTIC)}
    )
    return churn_study.summarize_explanations(explanations)


def churn_log_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and explain every impression with the saved tree model, training it first if none exists."""
    log_path = _log_path(data_dir)
    model_store = VersionStore(
        spark,
        get_application_folder(
            spark, f"churn_model-{files.fingerprint(spark, log_path)}"
        ),
    )
    if model_store.newest() < 0:
        churn_model.run_churn_training(spark, log_path, model_store.folder)
    if model_store.newest() < 0:
        null_scores = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in churn_model.SCORE_TYPES.items()
        ]
        return _load_impressions(spark, data_dir).select("impression_id", *null_scores)
    return churn_model.run_churn_scoring(
        spark, model_store.folder, log_path, new_work_folder(spark, "churn_scores")
    )
