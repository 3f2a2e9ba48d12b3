"""Index image folders, train a classifier on them, and classify submitted files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import DEFAULT_SEED
from pulsemill.functions.images import IMAGE_SIDE
from pulsemill.functions.vectors import top_class
from pulsemill.ml.categories import BY_TEXT, CategoryIndexer, CategoryIndexerModel
from pulsemill.ml.features import FEATURES
from pulsemill.ml.history import record_runs
from pulsemill.ml.network import NetworkClassifier, NetworkModel, load_network
from pulsemill.ml.stages import load_model, save_model, find_stage
from pulsemill.operators.images import decode_files, is_accepted, filter_labelled_files
from pulsemill.operators.metrics import multiclass_metrics
from pulsemill.operators.sampling import (
    SPLIT,
    TEST,
    TRAIN,
    repartition_deterministically,
)
from pulsemill.runtime import files
from pulsemill.runtime.batches import small_batches
from pulsemill.runtime.session import (
    run_concurrently,
    ensure_min_partitions,
    compute_task_count,
)
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.image_folders import read_image_files
from pulsemill.sources.tables import read_table, table_path
from pulsemill.sources.versions import VersionStore

logger = logging.getLogger(__name__)

NUM_PIXEL_FEATURES = IMAGE_SIDE * IMAGE_SIDE * 3
HIDDEN_UNITS = 32
BATCH_SIZE = 128
ADAM_LEARNING_RATE = 0.001

# Model averaging is only effective when each task runs many optimizer steps per epoch.
_IMAGES_PER_TASK = (1_000, 20_000)


def fit_class_indexer(labelled: DataFrame) -> CategoryIndexerModel:
    """Fit an indexer on the class folder names in code-point order, and log the classes."""
    indexer = CategoryIndexer(inputCols=["class_name"], order=BY_TEXT).fit(labelled)
    class_names = indexer.get("inline").get("class_name", "too many to list")
    logger.info("%d image classes: %s", indexer.size("class_name"), class_names)
    return indexer


def index_images(image_files: DataFrame) -> DataFrame:
    """List the labelled files with their split, class name, class index, readability and original dimensions."""
    labelled = filter_labelled_files(image_files)
    return (
        fit_class_indexer(labelled)
        .transform(decode_files(ensure_min_partitions(labelled), side=0))
        .select(
            "file_path",
            SPLIT,
            "class_name",
            F.col("class_name_index").alias("class_index"),
            F.isnotnull("height").alias("is_readable"),
            "height",
            "width",
        )
    )


def classify_files(image_files: DataFrame, model: NetworkModel) -> DataFrame:
    """Return ``(file_path, status, pred_class, pred_proba)``, where status is scored, rejected or unreadable."""
    submitted_df = image_files.select(
        "file_path",
        is_accepted().alias("is_accepted"),
        F.when(is_accepted(), F.col("file_bytes")).alias("file_bytes"),
    )
    scored_df = model.transform(
        decode_files(ensure_min_partitions(submitted_df)).withColumnRenamed(
            "pixels", FEATURES
        )
    )
    status = (
        F.when(~F.col("is_accepted"), "rejected")
        .when(F.isnull("height"), "unreadable")
        .otherwise("scored")
    )
    prediction = top_class("probabilities", model.get("classNames"))
    return scored_df.withColumn("answer", prediction).select(
        "file_path", status.alias("status"), "answer.*"
    )


def evaluate_model(image_files: DataFrame, model: NetworkModel) -> DataFrame:
    """Return ``(split, n_images, accuracy, cross_entropy)`` for readable files whose class is known to the model."""
    known_class_df = filter_labelled_files(image_files).filter(
        F.col("class_name").isin(model.get("classNames"))
    )
    scored_df = model.transform(
        _filter_readable_images(decode_files(ensure_min_partitions(known_class_df)))
    )
    metrics_df = multiclass_metrics(
        scored_df, "logits", model.class_index("class_name"), by=[SPLIT]
    )
    return metrics_df.withColumnRenamed("n_rows", "n_images")


def run_image_index(spark: SparkSession, images_path: str) -> DataFrame:
    """Index the labelled files in an image folder or a table of image files."""
    return index_images(read_image_files(spark, images_path))


def run_image_scoring(
    spark: SparkSession,
    images_path: str,
    model_path: str,
    model_name: str | None = None,
) -> DataFrame:
    """Classify every file with a saved model or, if ``model_name`` is set, that network from a table of networks."""
    model = (
        load_network(read_table(spark, model_path), model_name)
        if model_name
        else _load_classifier(spark, model_path)
    )
    return classify_files(read_image_files(spark, images_path), model)


def run_image_training(
    spark: SparkSession,
    images_path: str,
    model_folder: str,
    epochs: int = 30,
    patience: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a classifier on the ``train`` class folders, unless ``model_folder`` already contains a model.

    Classes, partitions and batches depend only on the training files; test files are used only for evaluation.
    If ``patience`` is set, training stops early after that many epochs without improved training accuracy.
    Per-epoch train and test metrics are written to the folder's ``history``, and skipped files are listed in
    ``unreadable``. Returns the prediction for every readable labelled file.
    """
    labelled = filter_labelled_files(read_image_files(spark, images_path)).drop(
        "content_type"
    )
    splits = {split: labelled.filter(F.col(SPLIT) == split) for split in (TRAIN, TEST)}
    decoded_splits = run_concurrently(
        spark,
        {split: partial(_shuffle_and_decode, df, seed) for split, df in splits.items()},
    )
    decoded_df = decoded_splits[TRAIN].union(decoded_splits[TEST])
    images = _filter_readable_images(decoded_df)
    if files.exists(spark, f"{model_folder}/model"):
        logger.info("%s already holds a model; training is skipped", model_folder)
        model = _load_classifier(spark, model_folder)
    else:
        model = _train_classifier(
            images, fit_class_indexer(splits[TRAIN]), epochs, patience, seed
        )
        unreadable_df = decoded_df.filter(F.isnull("pixels")).select(
            "file_path", SPLIT, "class_name"
        )
        run_concurrently(
            spark,
            {
                "unreadable": lambda: VersionStore(
                    spark, f"{model_folder}/unreadable"
                ).add(unreadable_df),
                "history": lambda: record_runs(
                    spark, table_path(model_folder, "history"), [model.run]
                ),
            },
        )
        save_model(spark, PipelineModel([model]), f"{model_folder}/model")
    prediction = top_class("probabilities", model.get("classNames"), digits=None)
    predictions_df = model.transform(images).withColumn("answer", prediction)
    with small_batches(spark):
        return materialize(
            predictions_df.select("file_path", SPLIT, "class_name", "answer.*")
        )


def _shuffle_and_decode(labelled: DataFrame, seed: int) -> DataFrame:
    num_partitions = compute_task_count(labelled.count(), *_IMAGES_PER_TASK)
    return materialize(
        decode_files(
            repartition_deterministically(labelled, ["file_path"], seed, num_partitions)
        )
    )


def _train_classifier(
    images: DataFrame,
    indexer: CategoryIndexerModel,
    epochs: int,
    patience: int | None,
    seed: int,
) -> NetworkModel:
    vocabulary = (
        indexer.vocabulary(images.sparkSession).select("value_index", "value").collect()
    )
    # The network needs at least one output unit, so use a placeholder class if the folder is empty.
    class_names = [name for _, name in sorted(vocabulary)] or [""]
    return NetworkClassifier(
        layers=[NUM_PIXEL_FEATURES, HIDDEN_UNITS, len(class_names)],
        classNames=class_names,
        labelCol="class_name",
        validationIndicatorCol="is_test",
        solver="adam",
        precision="float",
        maxIter=epochs,
        patience=patience,
        stepSize=ADAM_LEARNING_RATE,
        batchSize=BATCH_SIZE,
        seed=seed,
    ).fit(images.withColumn("is_test", F.col(SPLIT) == TEST))


def _load_classifier(spark: SparkSession, model_folder: str) -> NetworkModel:
    return find_stage(load_model(spark, f"{model_folder}/model"), NetworkModel)


def _filter_readable_images(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.isnotnull("pixels")).withColumnRenamed(
        "pixels", FEATURES
    )
