"""Publish feed impressions as messages and run the streaming jobs that consume the feed.

A topic is a folder or ``kafka://host:port/name``. Without a trigger ``interval``, a stream processes the
available data and returns; with one, it runs until stopped. ``intake_limit`` is the maximum number of
messages per trigger; the rest are deferred to later triggers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from pulsemill.declarations import MESSAGE_FIELDS, MESSAGE_LAYOUT
from pulsemill.operators.messages import to_messages
from pulsemill.sources.tables import read_table, stream_table
from pulsemill.sources.topics import MAX_MESSAGES_PER_TRIGGER, KafkaTopic, open_topic
from pulsemill.streaming.churn import VISIT_SCHEMA, ChurnTracker
from pulsemill.streaming.messages import MessageTable
from pulsemill.streaming.online_regression import OnlineRegression, UpdateRule
from pulsemill.streaming.topic_learning import TopicLearner


def run_message_publish(
    spark: SparkSession, impressions_path: str, topic: str
) -> DataFrame:
    """Read Parquet impressions recursively, publish each as a JSON message and return the topic's contents."""
    impressions = read_table(spark, impressions_path, recursive=True)
    destination = open_topic(topic)
    destination.publish(to_messages(impressions, MESSAGE_FIELDS, "impression_id"))
    return destination.read(spark)


def run_message_decoding(
    spark: SparkSession,
    topic: str,
    state_folder: str,
    interval: str | None = None,
    intake_limit: int = MAX_MESSAGES_PER_TRIGGER,
) -> DataFrame:
    """Append each message's typed fields to a table, flagging malformed messages."""
    table = MessageTable.decoded(
        open_topic(topic, intake_limit).read_stream(spark), MESSAGE_LAYOUT, state_folder
    )
    table.start(interval).awaitTermination()
    return table.read()


def run_message_features(
    spark: SparkSession,
    topic: str,
    state_folder: str,
    interval: str | None = None,
    intake_limit: int = MAX_MESSAGES_PER_TRIGGER,
) -> DataFrame:
    """Append each message's features and label to a table, flagging malformed messages."""
    table = MessageTable.featurized(
        open_topic(topic, intake_limit).read_stream(spark), MESSAGE_LAYOUT, state_folder
    )
    table.start(interval).awaitTermination()
    return table.read()


def run_online_regression(
    spark: SparkSession,
    topic: str,
    state_folder: str,
    base_weights: Sequence[float] | None = None,
    penalty: float = 0.0,
    interval: str | None = None,
    intake_limit: int = MAX_MESSAGES_PER_TRIGGER,
) -> DataFrame:
    """Train online on messages to predict an object's photo count; return the weights after each one-second batch."""
    learner = OnlineRegression(
        spark, state_folder, MESSAGE_LAYOUT, UpdateRule(base_weights, penalty)
    )
    learner.start(
        open_topic(topic, intake_limit).read_stream(spark), interval
    ).awaitTermination()
    return learner.weight_updates()


def run_topic_learning(
    spark: SparkSession,
    impressions_path: str,
    topic: str,
    state_folder: str,
    intake_limit: int = MAX_MESSAGES_PER_TRIGGER,
    where: Column | None = None,
) -> DataFrame:
    """Publish impressions to a topic, then train on all of the topic's unprocessed messages.

    ``where`` filters the impressions to publish. Batch size is capped at ``intake_limit``. Returns every message
    trained on so far, with its batch, its label and the prediction made immediately after that batch.
    """
    impressions = read_table(spark, impressions_path, recursive=True)
    source = open_topic(topic, intake_limit)
    if isinstance(source, KafkaTopic):
        source = replace(source, starting_offsets="earliest")
    filtered_df = impressions if where is None else impressions.filter(where)
    source.publish(to_messages(filtered_df, MESSAGE_FIELDS, "impression_id"))
    learner = TopicLearner(spark, state_folder, MESSAGE_LAYOUT, intake_limit)
    learner.start(source.read_stream(spark)).awaitTermination()
    return learner.predictions()


def run_churn_stream(
    spark: SparkSession,
    impressions_path: str,
    state_folder: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each user's churn label from a stream of impressions, and return the labels."""
    tracker = ChurnTracker(spark, state_folder)
    tracker.start(
        stream_table(spark, impressions_path, VISIT_SCHEMA), interval
    ).awaitTermination()
    return tracker.labels()
