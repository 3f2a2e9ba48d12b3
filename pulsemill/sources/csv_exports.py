"""Numeric CSV exports: a header followed by lines of unquoted fields that are numeric or empty.

Lines are parsed with column expressions because Spark's CSV reader does not report the line number
or reason for a malformed record, skips blank lines and accepts "NaN" as a number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemill.functions.numbers import DECIMAL_PATTERN
from pulsemill.operators.ordering import RANGE_ID, number_across_ranges
from pulsemill.sources.tables import is_parquet_path, read_table

OK = "ok"
BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"

_PADDING = " \t\r\n"
_CELL = rf"[{_PADDING}]*+(?:{DECIMAL_PATTERN})?+[{_PADDING}]*+"
_NUMERIC_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"


class BadLineError(ValueError):
    """Raised in strict mode for a line with the wrong field count or an invalid number."""


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, file_name, line_no, line_text)``, numbering each file's lines from 1.

    Large files are still read in parallel, with each task numbering its own split. ``line_id`` is the string
    ``<file_name>:<line_no>``. A ``*.parquet`` path is read as a table that already has this schema.
    """
    if is_parquet_path(path):
        return read_table(spark, path)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias(RANGE_ID),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered = number_across_ranges(lines, ["read_order"], "line_no", by=["file_name"])
    line_id = F.concat_ws(":", "file_name", "line_no")
    return numbered.select(
        line_id.alias("line_id"), "file_name", "line_no", "line_text"
    )


def parse_export_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    """Drop each file's header and add ``status`` and ``measures`` columns to the remaining lines.

    For a valid line, ``measures`` is an array of ``n_fields`` doubles, with nulls for empty fields. The array
    itself is null if the line has the wrong field count or a value that is not a finite number.
    """
    values = F.split("line_text", ",").try_cast("array<double>")
    parsed = lines.filter(F.col("line_no") != 1).withColumn("_numbers", values)
    max_abs = F.greatest(F.array_max("_numbers"), -F.array_min("_numbers"), F.lit(0.0))
    is_numeric = F.col("line_text").rlike(_NUMERIC_LINE) & (max_abs < math.inf)
    status = (
        F.when(F.size("_numbers") != n_fields, BAD_WIDTH)
        .when(is_numeric, OK)
        .otherwise(BAD_NUMBER)
    )
    measures = F.when(F.col("status") == OK, F.col("_numbers"))
    return (
        parsed.withColumn("status", status)
        .withColumn("measures", measures)
        .drop("_numbers")
    )


def good_rows(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the valid lines as ``line_id`` plus one double column per name in ``columns``."""
    value_columns = [
        F.get("measures", index).alias(name) for index, name in enumerate(columns)
    ]
    return parsed.filter(F.col("status") == OK).select("line_id", *value_columns)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source location, raw text and rejection ``reason``."""
    rejected = parsed.filter(F.col("status") != OK)
    return rejected.select(
        "line_id", "file_name", "line_no", F.col("status").alias("reason"), "line_text"
    )


def validate_parsed_lines(parsed: DataFrame) -> None:
    """Raise ``BadLineError`` for the first malformed line, if there is one."""
    bad_line = bad_lines(parsed).orderBy("file_name", "line_no").first()
    if bad_line:
        raise BadLineError(
            f"{bad_line.file_name}, line {bad_line.line_no}: {bad_line.reason}"
        )


def read_numeric_csv(
    spark: SparkSession, path: str, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Read CSV exports into named double columns. Malformed lines raise if ``strict`` and are skipped otherwise."""
    parsed = parse_export_lines(read_export_lines(spark, path), len(columns))
    if strict:
        validate_parsed_lines(parsed)
    return good_rows(parsed, columns)
