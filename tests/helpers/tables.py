"""Test helpers for building, reading and comparing tables."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from pulsemill.runtime.batches import create_local_dataframe

NAN = math.nan
START = datetime(2024, 3, 1, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def create_df(spark, schema, rows):
    return create_local_dataframe(spark, rows, schema)


def records(df):
    """Return a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(record.values()) for record in records(df)]


def evaluate(spark, value_type, values, expression):
    """Evaluate an expression over column ``x`` for each value, preserving input order."""
    df = create_df(spark, f"n int, x {value_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("n", expression.alias("result")))
        )
    ]


def read_parquet_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_parquet_pandas(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def pairwise_auc(scores, is_positive):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(is_positive, bool)
    return (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats within a tolerance. ``actual`` may be a DataFrame."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact_values = [repr(value) for value in row if isinstance(value, (bool, int, str))]
    return (
        exact_values,
        [
            value
            for value in row
            if isinstance(value, (float, datetime)) and value == value
        ],
        repr(row),
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    return actual == expected
