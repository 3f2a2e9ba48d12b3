"""Tests for the command-line interface."""

import pytest

from pulsemill.cli import build_parser, main
from pulsemill.jobs.feed_streams import run_online_regression


def test_job_parameters_are_exposed_as_cli_arguments():
    arguments = "online-regression topic state --base-weights 1 2.5 --penalty 0.1 --intake-limit 100".split()
    assert vars(build_parser().parse_args(arguments)) == {
        "job": run_online_regression,
        "topic": "topic",
        "state_folder": "state",
        "base_weights": [1.0, 2.5],
        "penalty": 0.1,
        "interval": None,
        "intake_limit": 100,
        "output": None,
    }


@pytest.mark.parametrize(
    "arguments",
    ["", "unknown-job", "user-classifier train", "image-training a b --epochs many"],
)
def test_invalid_arguments_are_rejected(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_query_command_prints_or_writes_result(
    spark, small_data_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("pulsemill.cli.build_session", lambda: spark)
    main(["query", "search_quality_metrics", small_data_dir])
    assert "searches_count" in capsys.readouterr().out
    main(
        [
            "query",
            "search_quality_metrics",
            small_data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1
    with pytest.raises(ValueError, match="top_liked_objects"):
        main(["query", "absent", small_data_dir])


def test_job_settings_fields_are_exposed_as_cli_arguments(
    spark, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulsemill.cli.build_session", lambda: spark)
    impressions_path = f"{small_data_dir}/impressions.parquet"
    main(
        [
            "churn-sample",
            impressions_path,
            str(tmp_path),
            "--wait-days",
            "-1",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).filter("is_churn = 0").isEmpty()
