"""Tests for the corpus query CLI."""

import pytest

from pulsemill.llm.__main__ import main
from tests.helpers.tables import read_parquet_pandas


def test_writes_query_output_and_rejects_unknown_query(
    spark, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulsemill.llm.__main__.build_session", lambda: spark)
    main(["repetition_quality", small_data_dir, str(tmp_path / "scores.parquet")])
    assert len(read_parquet_pandas(tmp_path, "scores")) == len(
        read_parquet_pandas(small_data_dir, "documents")
    )
    with pytest.raises(SystemExit):
        main(["load_table", small_data_dir, str(tmp_path / "other")])
