"""Helpers for inspecting shuffles and Arrow UDF metrics in executed query plans."""

import json

from pyspark.sql.types import StructType


def get_shuffle_columns(df):
    """Execute a DataFrame and return the column names of each non-empty shuffle."""
    return [schema.names for schema in get_shuffle_schemas(df)]


def get_shuffle_schemas(df):
    exchanges = [
        node
        for node in _find_executed_nodes(df, "Exchange")
        if _get_metric(node, "shuffleRecordsWritten")
    ]
    return [StructType.fromJson(json.loads(node.schema().json())) for node in exchanges]


def count_arrow_udf_rows(df):
    """Execute a DataFrame and count the rows processed by Arrow UDFs."""
    return sum(
        _get_metric(node, "pythonNumRowsReceived")
        for node in _find_executed_nodes(df, "ArrowEvalPython")
    )


def _find_executed_nodes(df, name):
    df.collect()
    return [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == name
    ]


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def _get_metric(node, name):
    return node.metrics().apply(name).value()
