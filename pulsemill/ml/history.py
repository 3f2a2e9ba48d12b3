"""Track the parameters and learning curves of all training runs in a single history table."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.runtime.batches import create_local_dataframe

HISTORY_SCHEMA = (
    "run_id string, params map<string,string>, step int, metric string, value double"
)


@dataclass(frozen=True)
class TrainingRun:
    """A training run's parameters and metrics. Metrics are keyed by step, then by name."""

    params: Mapping[str, object]
    metrics: dict[int, dict[str, float | None]] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def curve(self, spark: SparkSession, metric_names: Sequence[str]) -> DataFrame:
        """Return ``step`` and one column per requested metric, null where it was not recorded."""
        rows = [
            (step, *map(values.get, metric_names))
            for step, values in self.metrics.items()
        ]
        return create_local_dataframe(
            spark,
            rows,
            ", ".join(["step int", *[f"{name} double" for name in metric_names]]),
        )


def record_runs(
    spark: SparkSession, path: str, runs: Sequence[TrainingRun]
) -> DataFrame:
    """Append runs to the history table at ``path`` and return their rows, read back from the table."""
    rows = [
        (
            run.run_id,
            [(name, str(value)) for name, value in run.params.items()],
            [
                (step, *metric)
                for step, values in run.metrics.items()
                for metric in values.items()
            ],
        )
        for run in runs
    ]
    schema = "run_id string, params map<string,string>, points array<struct<step:int,metric:string,value:double>>"
    create_local_dataframe(spark, rows, schema).select(
        "run_id", "params", F.inline("points")
    ).write.mode("append").parquet(path)
    return read_history(spark, path).filter(
        F.col("run_id").isin([run.run_id for run in runs])
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history table at ``path``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def learning_curves(history_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot a history table to ``(run_id, step, *metrics)``."""
    return (
        history_df.groupBy("run_id", "step")
        .pivot("metric", list(metrics))
        .agg(F.max("value"))
    )


def compare_runs(
    history_df: DataFrame, metric: str, params: Sequence[str]
) -> DataFrame:
    """Summarize one metric per run as ``(run_id, *params, n_steps, first, last, lowest)``."""
    return (
        history_df.filter(F.col("metric") == metric)
        .groupBy(
            "run_id",
            *[F.try_element_at("params", F.lit(name)).alias(name) for name in params],
        )
        .agg(
            F.count("*").cast("int").alias("n_steps"),
            F.min_by("value", "step").alias("first"),
            F.max_by("value", "step").alias("last"),
            F.min("value").alias("lowest"),
        )
    )
