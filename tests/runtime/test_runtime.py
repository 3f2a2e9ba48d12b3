"""Tests for batch processing, the shared checkpoint directory and atomic publishing."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.runtime import (
    batches,
    files,
    java_functions,
    session,
    task_files,
    workspace,
)
from tests.helpers.tables import evaluate


@pytest.mark.parametrize("fan_in", [2, 64])
def test_sum_partitions_aggregates_at_any_tree_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr(batches, "FAN_IN", fan_in)

    def count_and_sum(record_batches):
        return (
            np.array([batch.num_rows, batch["id"].to_numpy().sum()])
            for batch in record_batches
        )

    df = spark.range(100, numPartitions=5)
    assert batches.sum_partitions(df.filter("id >= 20"), count_and_sum).tolist() == [
        80,
        sum(range(20, 100)),
    ]
    assert batches.sum_partitions(df.filter("id < 0"), count_and_sum) is None


@pytest.mark.parametrize("vectors", [[None, [1.0, 2.0], None, [3.0, 4.0]] * 3, [None]])
def test_map_vectors_passes_nulls_through(spark, vectors):
    reversed_vectors = evaluate(
        spark,
        "array<double>",
        vectors,
        batches.map_vectors("x", lambda batch: batch[:, ::-1]),
    )
    assert reversed_vectors == [vector and vector[::-1] for vector in vectors]


def test_materialize_checkpoints_to_shared_dir_and_prevents_recomputation(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(
        spark.range(3).select(F.expr("java_method('java.lang.System', 'nanoTime')"))
    )
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.collect() == materialized_df.select("*").collect()
    assert workspace.new_work_folder(spark, "job").startswith(str(checkpoint_dir))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_publish_is_atomic_and_does_not_overwrite(spark, tmp_path):
    target = str(tmp_path / "result")

    def write_and_fail(staging_path):
        spark.range(1).write.parquet(staging_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        files.publish(spark, target, write_and_fail)
    assert not files.exists(spark, target)
    files.publish(spark, target, spark.range(2).write.parquet)
    with pytest.raises(FileExistsError):
        files.publish(spark, target, spark.range(3).write.parquet)
    assert spark.read.parquet(target).count() == 2


def test_fingerprint_changes_with_content(spark, tmp_path):
    (tmp_path / "part").write_text("one")
    original_fingerprint = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "part").write_text("one more")
    assert files.fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(100, numPartitions=50)
    assert session.ensure_min_partitions(many_partitions_df) is many_partitions_df
    assert (
        session.ensure_min_partitions(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_task_count_depends_only_on_row_count():
    assert [
        session.compute_task_count(n_rows, 10, 100) for n_rows in (0, 25, 90, 1000)
    ] == [1, 2, 8, 10]


def test_failed_task_attempt_leaves_no_visible_file(tmp_path):
    with pytest.raises(ConnectionError), task_files.create(
        f"file:{tmp_path}/shard.bin"
    ) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard.bin").exists()
    with task_files.create(f"file:{tmp_path}/shard.bin") as stream:
        stream.write(b"whole")
    assert (tmp_path / "shard.bin").read_bytes() == b"whole"


def test_missing_java_compiler_error_includes_class_name(spark, monkeypatch):
    monkeypatch.setattr(java_functions, "_NEEDED_CLASSES", ["absent.Compiler"])
    with pytest.raises(RuntimeError, match="absent.Compiler on its class path"):
        java_functions.register_java_source(spark, "Unbuilt", "", "int")


def test_run_concurrently_returns_results_and_propagates_exceptions(spark):
    assert session.run_concurrently(
        spark, {"a": spark.range(2).count, "b": spark.range(3).count}
    ) == {"a": 2, "b": 3}
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, {"a": lambda: 1, "b": lambda: 1 / 0})


def test_map_vectors_limits_batch_size_for_wide_vectors(spark):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id", "if(id = 7, null, array_repeat(float(id), 3072)) AS v"
    )
    mapped_col = batches.map_vectors(
        "v",
        lambda batch: np.column_stack([batch[:, 0], np.full(len(batch), batch.nbytes)]),
    )
    actual = dict(df.select("id", mapped_col).collect())
    assert actual.pop(7) is None and len(actual) == 999
    assert all(
        first_value == row_id and n_bytes <= 2**23
        for row_id, (first_value, n_bytes) in actual.items()
    )
