"""Queries that publish ``impressions`` as messages, or consume all available ``feed_messages`` as a stream."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.declarations import MESSAGE_FIELDS, MESSAGE_LAYOUT
from pulsemill.jobs import feed_streams
from pulsemill.runtime.workspace import new_work_folder
from pulsemill.sources.tables import read_table, table_path

_BASE_WEIGHT = 0.01
_PENALTY = 0.05
_SECOND_PUBLISH_MS = int(datetime(2024, 3, 1, tzinfo=UTC).timestamp()) * 1000
_MIN_MESSAGES_PER_BATCH = 100


def _topic_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_messages")


def feed_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every impression as a keyed JSON message, and read the topic back."""
    topic_path = new_work_folder(spark, "topic")
    messages = feed_streams.run_message_publish(
        spark, table_path(data_dir, "impressions"), topic_path
    )
    return messages.select("msg_key", "msg_value")


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed fields and flag malformed messages."""
    decoded = feed_streams.run_message_decoding(
        spark, _topic_path(data_dir), new_work_folder(spark, "decoded_messages")
    )
    return decoded.select("message_id", "is_valid", *MESSAGE_FIELDS)


def stream_featurize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features and a label from every valid message for online learning."""
    examples = feed_streams.run_message_features(
        spark, _topic_path(data_dir), new_work_folder(spark, "message_features")
    )
    return examples.filter("is_valid").select("message_id", "features", "label")


def online_photo_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an online regression of an object's photo count in one-second batches, returning the weights after each."""
    return feed_streams.run_online_regression(
        spark, _topic_path(data_dir), new_work_folder(spark, "online_regression")
    )


def online_regression_anchored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the online photo-count regression with its weights regularized towards a base model."""
    folder = new_work_folder(spark, "anchored_regression")
    base_weights = [_BASE_WEIGHT] * MESSAGE_LAYOUT.width
    return feed_streams.run_online_regression(
        spark, _topic_path(data_dir), folder, base_weights, _PENALTY
    )


def feed_topic_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish February's impressions, then the rest, and train on each message once in batches of 10% of the log."""
    log_path = table_path(data_dir, "impressions")
    folder = new_work_folder(spark, "topic_learning")
    batch_size = max(
        _MIN_MESSAGES_PER_BATCH, math.ceil(read_table(spark, log_path).count() / 10)
    )
    publish_and_train = partial(
        feed_streams.run_topic_learning,
        spark,
        log_path,
        f"{folder}/topic",
        f"{folder}/state",
        batch_size,
    )
    is_before_cutoff = F.col("audit_timestamp") < _SECOND_PUBLISH_MS
    publish_and_train(where=is_before_cutoff)
    impression_id = F.col("msg_key").cast("bigint").alias("impression_id")
    return publish_and_train(where=~is_before_cutoff).select(
        impression_id, "message_id", "batch_no", "label", "prediction"
    )
