"""Queries that run the stored network ``feed_net`` and the user classifier over ``impressions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.stored_networks import run_network_training
from pulsemill.jobs.user_classifier import PREDICT_MODE, TRAIN_MODE, run_user_classifier
from pulsemill.ml import network_training as training
from pulsemill.ml.network import NetworkModel, load_network
from pulsemill.runtime import files
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.workspace import get_application_folder, new_work_folder
from pulsemill.sources.tables import load_table, table_path
from pulsemill.sources.versions import VersionStore


def _load_feed_net_and_impressions(
    spark: SparkSession, data_dir: str
) -> tuple[NetworkModel, DataFrame]:
    model = load_network(load_table(spark, data_dir, "network_models"), "feed_net")
    return model, load_table(spark, data_dir, "impressions")


def _get_classifier_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return this application's user classifier folder, keyed by the log's fingerprint, and the log path."""
    log_path = table_path(data_dir, "impressions")
    return (
        get_application_folder(
            spark, f"user_classifier-{files.fingerprint(spark, log_path)}"
        ),
        log_path,
    )


def network_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's loss, accuracy and gradient for object type classification."""
    model, impressions = _load_feed_net_and_impressions(spark, data_dir)
    result = training.compute_network_gradient(
        model.examples(impressions, "object_type"), model.network
    )
    gradient_rows = (
        [
            (*entry, result.n_rows, result.loss, result.accuracy)
            for entry in enumerate(result.gradient)
        ]
        if result
        else []
    )
    return create_local_dataframe(
        spark,
        gradient_rows,
        "slot int, gradient double, n_rows bigint, loss double, accuracy double",
    )


def network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network for 50 full-batch steps, save it, and return its metrics and weights after each step."""
    log_path = table_path(data_dir, "impressions")
    networks_path = table_path(data_dir, "network_models")
    return run_network_training(
        spark,
        log_path,
        "object_type",
        networks_path,
        "feed_net",
        new_work_folder(spark, "feed_net"),
    )


def network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every impression: logits, class probabilities and the predicted object type."""
    model, impressions = _load_feed_net_and_impressions(spark, data_dir)
    return model.transform(impressions).select(
        "impression_id", "logits", "probabilities", "predicted_class"
    )


def network_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for each impression's class 1 probability, with the feature means as the baseline."""
    model, impressions = _load_feed_net_and_impressions(spark, data_dir)
    explanations = model.explain(
        impressions.select("impression_id", *model.get("inputCols")), class_index=1
    )
    return explanations.select(
        "impression_id", "probability", "base_value", "shapley_values"
    )


def user_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier that predicts which of the 100 most active users saw an impression."""
    scored = run_user_classifier(
        spark, TRAIN_MODE, *_get_classifier_paths(spark, data_dir)
    )
    return scored.select(
        "impression_id", "user_id", "split", "predicted_user", "probability"
    )


def user_classifier_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the known users' impressions with the saved classifier, training it first if none exists."""
    folder, log_path = _get_classifier_paths(spark, data_dir)
    if VersionStore(spark, folder).newest() < 0:
        run_user_classifier(spark, TRAIN_MODE, folder, log_path)
    scored = run_user_classifier(spark, PREDICT_MODE, folder, log_path)
    return scored.select(
        "impression_id", "user_id", "predicted_user", "probability", "is_correct"
    )
