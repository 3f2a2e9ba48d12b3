"""Queries over ``image_files``, the files of an image folder, and the stored network ``image_net``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.images import (
    classify_files,
    index_images,
    evaluate_model,
    run_image_training,
)
from pulsemill.ml.history import learning_curves, read_history
from pulsemill.ml.network import NetworkModel, load_network
from pulsemill.operators.images import preprocess_images
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import load_table, table_path


def _load_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "image_files")


def _load_image_net(spark: SparkSession, data_dir: str) -> NetworkModel:
    return load_network(load_table(spark, data_dir, "network_models"), "image_net")


def image_folder_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labelled files with their split, class and size."""
    return index_images(_load_image_files(spark, data_dir))


def image_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize every accepted image to 32x32 RGB and normalize pixel values to [0, 1]."""
    return preprocess_images(_load_image_files(spark, data_dir))


def image_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every file with the stored network, rejecting those that are not PNG or JPEG."""
    return classify_files(
        _load_image_files(spark, data_dir), _load_image_net(spark, data_dir)
    )


def image_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored network on the train and test splits."""
    return evaluate_model(
        _load_image_files(spark, data_dir), _load_image_net(spark, data_dir)
    )


def image_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new classifier on the train split, and classify all labelled files with it."""
    return run_image_training(
        spark,
        table_path(data_dir, "image_files"),
        new_work_folder(spark, "image_classifier"),
    )


def image_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the image classifier and return its per-epoch loss and accuracy on the train and test splits."""
    folder = new_work_folder(spark, "image_classifier")
    run_image_training(spark, table_path(data_dir, "image_files"), folder)
    history = read_history(spark, table_path(folder, "history"))
    return learning_curves(
        history, ["loss", "accuracy", "valid_loss", "valid_accuracy"]
    ).drop("run_id")
