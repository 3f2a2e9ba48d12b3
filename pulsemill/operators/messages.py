"""JSON message serialization, parsing and feature extraction for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemill.functions.columns import expand_struct_once
from pulsemill.functions.json_objects import (
    CORRUPT_RECORD_COL,
    extract_raw_fields,
    is_single_json_object,
    may_be_respelled,
    parse_json_object,
)
from pulsemill.functions.numbers import parse_number, scale_fixed_range
from pulsemill.functions.vectors import concat_feature_arrays, one_hot_fixed
from pulsemill.operators.selection import missing_as_null


@dataclass(frozen=True)
class MessageLayout:
    """Message fields and their encodings, declared up front because a stream cannot be scanned in advance.

    Attributes:
        vocabularies: The known values of each text field.
        ranges: The min-max scaling bounds of each numeric field, which map to 0 and 1.
        label: The numeric target field; the remaining fields are the features, in declaration order.
    """

    vocabularies: Mapping[str, Sequence[str]]
    ranges: Mapping[str, tuple[float, float]]
    label: str

    @property
    def width(self) -> int:
        """The number of features."""
        return (
            sum(len(values) + 1 for values in self.vocabularies.values())
            + len(self.ranges)
            - 1
        )


def to_messages(df: DataFrame, fields: Sequence[str], key: str) -> DataFrame:
    """Serialize rows to ``(msg_key, msg_value)``, with ``fields`` as a JSON object and missing values as nulls."""
    record = F.struct(*[missing_as_null(df, name) for name in fields])
    value = F.to_json(record, {"ignoreNullFields": "false"})
    return df.select(
        F.col(key).cast("string").alias("msg_key"), value.alias("msg_value")
    )


def decode_messages(messages: DataFrame, layout: MessageLayout) -> DataFrame:
    """Add ``is_valid`` and the layout's fields. The fields are null unless ``msg_value`` is one complete JSON object.

    Text fields accept any value verbatim. Numeric fields accept quoted or unquoted numbers.
    """
    names = [*layout.vocabularies, *layout.ranges]
    parsed = messages.select(
        "*", expand_struct_once(parse_json_object("msg_value", names))
    )
    needs_raw_text = F.array_contains(
        F.array(F.lit(False), *map(may_be_respelled, layout.vocabularies)), True
    )
    checked = parsed.withColumn(
        "_settled",
        is_single_json_object("msg_value", CORRUPT_RECORD_COL) & ~needs_raw_text,
    )
    raw_values = extract_raw_fields(
        F.when(~F.col("_settled"), F.col("msg_value")), names
    )
    decoded = checked.withColumn(
        "_values", F.when(F.col("_settled"), F.array(*names)).otherwise(raw_values)
    )
    values = {name: F.get("_values", position) for position, name in enumerate(names)}
    fields = [
        (parse_number(value) if name in layout.ranges else value).alias(name)
        for name, value in values.items()
    ]
    return decoded.select(
        *messages.columns, F.isnotnull("_values").alias("is_valid"), *fields
    )


def featurize_messages(messages: DataFrame, layout: MessageLayout) -> DataFrame:
    """Add ``is_valid``, ``features`` and ``label``; the last two are null for an invalid message.

    Text fields are one-hot encoded, each with index 0 reserved for unknown values. Numeric fields
    follow, min-max scaled using their declared ranges.
    """
    scaled = {
        name: scale_fixed_range(name, low, high)
        for name, (low, high) in layout.ranges.items()
    }
    label = scaled.pop(layout.label)
    one_hot_cols = [
        one_hot_fixed(name, values) for name, values in layout.vocabularies.items()
    ]
    return decode_messages(messages, layout).select(
        *messages.columns,
        "is_valid",
        F.when(
            F.col("is_valid"),
            concat_feature_arrays(*one_hot_cols, F.array(*scaled.values())),
        ).alias("features"),
        F.when(F.col("is_valid"), label).alias("label"),
    )
