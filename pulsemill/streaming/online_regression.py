"""Online linear regression over a message stream, in one-second windows of arrival time.

A *training batch* holds all valid messages in one window. Its weight update depends only on the sum of
the outer products of ``(features, label, 1)``, which the executors compute and the job persists. A
late message is added to its window's sum, and the weights are recomputed from that window onward
without rereading earlier messages. Recomputation is sequential and reads one row of sums per window,
so a message that is a day late costs 86,400 small updates in one task, regardless of message volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsemill.operators.activity import collect_series
from pulsemill.operators.messages import MessageLayout, featurize_messages
from pulsemill.runtime.batches import from_matrix, to_matrix
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import cached, materialize
from pulsemill.sources.versions import ChangeLog, VersionStore
from pulsemill.streaming.runner import start_stream

_MODEL_STATE_FIELDS = "products array<double>, n_rows bigint, weights array<double>"
_STATE_SCHEMA = f"batch_at timestamp, {_MODEL_STATE_FIELDS}"


@dataclass(frozen=True)
class UpdateRule:
    """Gradient descent update rule for a linear model without an intercept.

    Attributes:
        base: Initial weights, also used as the regularization target. Defaults to zeros.
        penalty: Strength of the L2 regularization toward ``base``.
        rate: Initial learning rate. Step ``t`` of a training batch uses ``rate / sqrt(t)``.
        max_steps: Maximum number of steps per training batch.
        tolerance: Convergence tolerance. From the second step on, training on a batch stops once the
            update's norm is below ``tolerance * max(norm(weights), 1)``.
    """

    base: Sequence[float] | None = None
    penalty: float = 0.0
    rate: float = 0.1
    max_steps: int = 50
    tolerance: float = 0.001

    def start(self, n_features: int) -> np.ndarray:
        """Return the initial weights."""
        if self.base is not None and len(self.base) != n_features:
            raise ValueError(
                f"the base model needs {n_features} weights, got {len(self.base)}"
            )
        return (
            np.zeros(n_features)
            if self.base is None
            else np.array(self.base, dtype=float)
        )

    def learn(self, weights: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Return the updated weights, given a training batch's summed outer products."""
        n_features = len(weights)
        base_weights = self.start(len(weights))
        means = (
            products.reshape(n_features + 2, n_features + 2)[:n_features] / products[-1]
        )
        for step in range(1, self.max_steps + 1):
            gradient = (
                means[:, :n_features] @ weights
                - means[:, n_features]
                + self.penalty * (weights - base_weights)
            )
            update = self.rate / math.sqrt(step) * gradient
            weights = weights - update
            if step > 1 and np.linalg.norm(update) < self.tolerance * max(
                np.linalg.norm(weights), 1.0
            ):
                break
        return weights


class OnlineRegression:
    """Persists each training batch's weights in a state directory. Invalid messages are quarantined in ``invalid``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: MessageLayout,
        rule: UpdateRule | None = None,
    ):
        self._folder = folder
        self._layout = layout
        self._rule = rule or UpdateRule()
        self._start = self._rule.start(layout.width)
        self._batches = ChangeLog(
            spark, f"{folder}/batches", _STATE_SCHEMA, ["batch_at"]
        )
        self._invalid = VersionStore(spark, f"{folder}/invalid")

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start training on a stream of messages."""
        return start_stream(
            messages.writeStream.foreachBatch(self.take_delivery),
            self._folder,
            interval,
        )

    def weight_updates(self) -> DataFrame:
        """Return ``(batch_at, slot, n_rows, weight)`` for every training batch that had valid messages."""
        weights_df = self._batches.read().select(
            "batch_at", "n_rows", F.posexplode("weights").alias("slot", "weight")
        )
        return weights_df.select("batch_at", "slot", "n_rows", "weight")

    def take_delivery(self, messages: DataFrame, batch_id: int) -> None:
        """Train on one micro-batch. This is idempotent, so it is safe to retry after a restart."""
        parsed = featurize_messages(
            ensure_min_partitions(messages), self._layout
        ).select(
            F.date_trunc("second", "arrived_at").alias("batch_at"),
            build_training_example(),
            F.when(~F.col("is_valid"), F.struct(*messages.columns)).alias("invalid"),
        )
        with cached(parsed):
            self._invalid.put(
                parsed.filter(F.isnotnull("invalid")).select("invalid.*"), batch_id
            )
            self._batches.put(
                self._relearn(sum_by_batch(parsed.drop("invalid")), batch_id), batch_id
            )

    def _relearn(self, batch_sums: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the state rows for the earliest window with new messages and all later windows."""
        initial_weights = self._start
        if batch_id:
            batch_sums = materialize(batch_sums)
            earliest_micros = batch_sums.agg(F.unix_micros(F.min("batch_at"))).first()[
                0
            ]
            is_affected = F.col("batch_at") >= F.timestamp_micros(
                F.lit(earliest_micros)
            )
            last_unaffected = self._batches.read(
                batch_id - 1, lambda df: _filter_latest_batch(df.filter(~is_affected))
            ).first()
            initial_weights = (
                np.array(last_unaffected.weights)
                if last_unaffected
                else initial_weights
            )
            affected = self._batches.read(
                batch_id - 1, lambda df: df.filter(is_affected)
            )
            batch_sums = batch_sums.unionByName(affected.select(batch_sums.columns))
        return train_sequentially(batch_sums, self._rule, initial_weights)


def build_training_example() -> Column:
    """Return ``(features, label, 1)`` of a featurized message as ``example``, or null if the message is invalid."""
    return F.concat("features", F.array("label", F.lit(1.0))).alias("example")


def sum_by_batch(examples: DataFrame) -> DataFrame:
    """Sum outer products by key within each Arrow batch, reducing ``(<key>, example)`` to ``(<key>, products)``."""
    batch_col = examples.columns[0]

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for valid_batch in filter(len, (batch.drop_null() for batch in batches)):
            keys = valid_batch[batch_col].dictionary_encode()
            matrix = to_matrix(valid_batch["example"])
            group_ids = keys.indices.to_numpy()
            groups = np.split(
                matrix[np.argsort(group_ids, kind="stable")],
                np.cumsum(np.bincount(group_ids))[:-1],
            )
            products = np.array([(group.T @ group).ravel() for group in groups])
            yield pa.record_batch(
                {batch_col: keys.dictionary, "products": from_matrix(products)}
            )

    return examples.mapInArrow(
        sum_outer_products, f"{' '.join(examples.dtypes[0])}, products array<double>"
    )


def train_sequentially(
    batch_sums: DataFrame, rule: UpdateRule, initial_weights: np.ndarray
) -> DataFrame:
    """Merge ``sum_by_batch`` partial sums and train on each batch in order, adding ``n_rows`` and ``weights``."""
    batch_col = batch_sums.columns[0]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = initial_weights
        for batch in batches:
            products = to_matrix(batch["products"])
            weight_history = []
            for product_sum in products:
                weights = rule.learn(weights, product_sum)
                weight_history.append(weights)
            with_counts = batch.append_column(
                "n_rows", pa.array(products[:, -1].astype(np.int64))
            )
            yield with_counts.append_column(
                "weights", from_matrix(np.array(weight_history))
            )

    cells = batch_sums.select(
        batch_col, F.posexplode("products").alias("cell", "product")
    )
    totals = cells.groupBy(batch_col, "cell").agg(F.sum("product").alias("product"))
    merged = collect_series(
        totals, [batch_col], {"cells": "cell", "products": "product"}
    ).drop("cells")
    # Each batch depends on the previous weights, so train in a single task. It reads a row per batch, not per message.
    return (
        merged.repartition(1)
        .sortWithinPartitions(batch_col)
        .mapInArrow(
            train_partition, f"{' '.join(batch_sums.dtypes[0])}, {_MODEL_STATE_FIELDS}"
        )
    )


def _filter_latest_batch(df: DataFrame) -> DataFrame:
    return df.filter(F.col("batch_at") == df.agg(F.max("batch_at")).scalar())
