"""Check that every query runs on empty tables, with no unscalable operators in its intermediate or final plans."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from pulsemill.plans.registry import all_queries

# Expected row counts for summary queries, which return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "all_user_chi_square": 2,
    "churn_class_balance": 1,
    "click_position_counts": 6,
    "column_profile": 28,
    "exact_quartiles": 12,
    "feature_slot_names": 42,
    "feed_analytics_report": 5,
    "like_binary_metrics": 1,
    "like_roc_auc": 2,
    "regression_metrics": 1,
    "search_quality_metrics": 1,
    "stream_click_metrics": 1,
    "target_correlations": 24,
    "top_user_chi_square_tests": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_data_dir):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_data_dir).glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "network_models" else table.slice(0, 0),
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.fixture
def explained_steps(monkeypatch):
    """Print the plan of every checkpointed or written DataFrame, since the final plan omits these steps."""
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or write(df))
    )


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, explained_steps, capsys, name):
    result = all_queries()[name](spark, empty_dir)
    result.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
