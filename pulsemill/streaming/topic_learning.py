"""Train a linear model once on each message of a topic, in size-limited batches as messages are consumed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.vectors import array_sum
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.messages import MessageLayout, featurize_messages
from pulsemill.operators.ordering import number_rows
from pulsemill.runtime.batches import create_local_dataframe
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import materialize
from pulsemill.sources.versions import VERSION, VersionStore
from pulsemill.streaming.online_regression import (
    UpdateRule,
    train_sequentially,
    build_training_example,
    sum_by_batch,
)
from pulsemill.streaming.runner import start_stream

_WEIGHTS_SCHEMA = "batch_no int, n_rows bigint, weights array<double>"
_PREDICTIONS_SCHEMA = (
    "msg_key string, message_id bigint, batch_no int, label double, prediction double"
)


class TopicLearner:
    """Persists each training batch's ``weights`` and post-update predictions in a state directory.

    A micro-batch forms one training batch, or is split by message id if it has more than ``batch_limit`` valid
    messages. Training batches are numbered consecutively from 1, and invalid messages are skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: MessageLayout, batch_limit: int
    ):
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._batch_limit = batch_limit
        self._weights = VersionStore(spark, f"{folder}/weights")
        self._predictions = VersionStore(spark, f"{folder}/predictions")

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start training on a stream of messages."""
        return start_stream(
            messages.writeStream.foreachBatch(self.take_delivery),
            self._folder,
            interval,
        )

    def predictions(self) -> DataFrame:
        """Return ``(msg_key, message_id, batch_no, label, prediction)`` for every message trained on so far."""
        if self._predictions.newest() < 0:
            return create_local_dataframe(self._spark, [], _PREDICTIONS_SCHEMA)
        return (
            self._spark.read.schema(_PREDICTIONS_SCHEMA)
            .parquet(self._predictions.folder)
            .drop(VERSION)
        )

    def take_delivery(self, messages: DataFrame, batch_id: int) -> None:
        """Train on one micro-batch. This is idempotent, so it is safe to retry after a restart."""
        last_batch_no, initial_weights = self._state_before(batch_id)
        examples = featurize_messages(
            ensure_min_partitions(messages), self._layout
        ).withColumn("batch_no", F.lit(last_batch_no + 1))
        materialized = materialize(
            examples.select("msg_key", "message_id", "batch_no", "features", "label")
        )
        batched = materialized.filter(F.isnotnull("label"))
        n_batches = -(-batched.count() // self._batch_limit)
        if n_batches > 1:
            batch_no = F.col("batch_no") + F.floor(
                (F.col("place") - 1) / self._batch_limit
            ).cast("int")
            batched = number_rows(batched, ["message_id"], "place").withColumn(
                "batch_no", batch_no
            )

        model_states = train_sequentially(
            sum_by_batch(batched.select("batch_no", build_training_example())),
            UpdateRule(),
            initial_weights,
        )
        self._weights.put(model_states.drop("products"), batch_id)
        with_weights = join_lookup(
            batched, self._weights_of(batch_id), ["batch_no"], max_rows=n_batches
        )
        prediction = array_sum(
            F.zip_with("features", "weights", lambda feature, weight: feature * weight)
        )
        columns = [
            "msg_key",
            "message_id",
            "batch_no",
            "label",
            prediction.alias("prediction"),
        ]
        self._predictions.put(with_weights.select(columns), batch_id)

    def _weights_of(self, batch_id: int) -> DataFrame:
        return self._spark.read.schema(_WEIGHTS_SCHEMA).parquet(
            self._weights.path(batch_id)
        )

    def _state_before(self, batch_id: int) -> tuple[int, np.ndarray]:
        for previous_id in reversed(range(batch_id)):
            if (
                latest_state := self._weights_of(previous_id)
                .orderBy(F.desc("batch_no"))
                .first()
            ):
                return latest_state.batch_no, np.array(latest_state.weights)
        return 0, np.zeros(self._layout.width)
