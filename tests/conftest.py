"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pulsemill.operators import joins
from pulsemill.runtime.session import build_session
from tests.helpers.shuffles import get_shuffle_schemas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that splits small inputs across partitions and batches, retries tasks and uses an unusual time zone."""
    settings = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Lower the broadcast and hot key thresholds so that small tables use the large-table join paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Capture the shuffle schemas of every checkpointed or written DataFrame, with auto-broadcast disabled."""
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget
    schemas = []
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: schemas.extend(get_shuffle_schemas(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        DataFrame,
        "write",
        property(
            lambda df: schemas.extend(get_shuffle_schemas(df)) or original_write(df)
        ),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield schemas
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
