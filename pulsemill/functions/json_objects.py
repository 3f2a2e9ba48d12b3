"""Strict parsing of the top-level fields of JSON objects.

Parsing uses ``from_json``, which ignores trailing content after the first value, normalizes non-string values
(``3.00`` becomes ``3.0``), and rejects very long numbers and very deep nesting. Trailing content is detected with
a column expression. The few records that the other limitations could affect are reparsed token by token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsemill.functions.columns import ColumnOrName, to_column

# The field of the parsed struct that is populated when the input is malformed.
CORRUPT_RECORD_COL = "_malformed"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COL,
}
_JSON_WHITESPACE = " \t\r\n"
_MAYBE_NORMALIZED_PATTERN = r'\A(?:[\[{]|0\z|-?\d++\.|"-?Infinity")'

# Token types: string (s), other scalar (v), punctuation, or invalid input (x). A closed container reduces to v.
_TOKEN_RE = re.compile(
    r"""(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<v>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | [][{}:,]
      | (?P<x>[^ \t\r\n].*)""",
    re.VERBOSE | re.DOTALL,
)
_FLAT_CONTAINER_RE = re.compile(
    r"\{(?:s:[sv](?:,s:[sv])*+)?\}|\[(?:[sv](?:,[sv])*+)?\]"
)


def parse_json_object(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse JSON into a struct of ``fields`` as strings (null when absent), plus ``CORRUPT_RECORD_COL``."""
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, CORRUPT_RECORD_COL)]
    )
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_single_json_object(text: ColumnOrName, corrupt_record: ColumnOrName) -> Column:
    """Return whether ``parse_json_object`` accepted the text and it is one JSON object with no trailing content."""
    trimmed = F.btrim(text, F.lit(_JSON_WHITESPACE))
    length = F.length(trimmed)
    # The object ends at the last closing brace if that is the only one, or if removing it makes the JSON invalid.
    ends_at_last_brace = (F.instr(trimmed, "}") == length) | F.isnull(
        F.json_object_keys(F.left(trimmed, length - 1))
    )
    is_valid = (
        F.isnull(corrupt_record)
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & ends_at_last_brace
    )
    return F.coalesce(is_valid, F.lit(False))


def may_be_respelled(parsed: ColumnOrName) -> Column:
    """Return whether ``parse_json_object`` may have normalized a field so that it differs from the raw JSON."""
    return F.coalesce(to_column(parsed).rlike(_MAYBE_NORMALIZED_PATTERN), F.lit(False))


def extract_raw_fields(text: ColumnOrName, fields: Sequence[str]) -> Column:
    """Return an array of the values of ``fields``, with strings decoded and other non-null values as raw JSON.

    Returns null unless the input is exactly one valid JSON object.
    """

    @F.arrow_udf("array<string>")
    def read_fields(texts: pa.Array) -> pa.Array:
        objects = (
            None if raw_json is None else _parse_raw_members(raw_json)
            for raw_json in texts.to_pylist()
        )
        values = [
            (
                None
                if obj is None
                else [_decode_raw_value(obj.get(name, "null")) for name in fields]
            )
            for obj in objects
        ]
        return pa.array(values, pa.list_(pa.string()))

    return read_fields(F.make_valid_utf8(text))


def _parse_raw_members(text: str) -> dict[str, str] | None:
    """Map each top-level key to its raw JSON value, or return None if the text is not one valid object.

    Duplicate keys keep the last value. There is no limit on nesting depth or value length.
    """
    stack: list[list[tuple[str, int, int]]] = [[]]
    container_tokens = []
    for token in _TOKEN_RE.finditer(text):
        token_type = token.lastgroup or token[0]
        if token_type in "[{":
            stack.append([])
        stack[-1].append((token_type, *token.span()))
        if token_type in "]}":
            container_tokens = stack.pop()
            if not _FLAT_CONTAINER_RE.fullmatch(
                "".join(token_type for token_type, _, _ in container_tokens)
            ):
                return None
            stack[-1].append(("v", container_tokens[0][1], token.end()))
    if (
        list(map(len, stack)) != [1]
        or not container_tokens
        or container_tokens[0][0] != "{"
    ):
        return None
    raw_tokens = [text[start:end] for _, start, end in container_tokens[1:-1]]
    return dict(zip(map(json.loads, raw_tokens[::4]), raw_tokens[2::4], strict=True))


def _decode_raw_value(raw_value: str) -> str | None:
    if raw_value.startswith('"'):
        return json.loads(raw_value).encode(errors="replace").decode()
    return None if raw_value == "null" else raw_value
