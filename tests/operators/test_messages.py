"""Tests for encoding and decoding JSON messages."""

import json

from pulsemill.operators.messages import (
    MessageLayout,
    decode_messages,
    featurize_messages,
    to_messages,
)
from tests.helpers.tables import NAN, create_df, collect_tuples

LAYOUT = MessageLayout(
    {"kind": ("a", "3")}, {"size": (-10, 10), "goal": (0, 4)}, label="goal"
)

# Synthetic messages that are intentionally malformed.
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"kind": "a"}]',
    '{"kind": "a"',
    '{"kind": "a",}',
    "{'kind': 'a'}",
    '{kind: "a"}',
    '{"size": NaN}',
    '{"size": 01}',
    '{"kind": "a"} x',
    '{"kind": "a"}}',
    "{}{}",
    '{"x": {}} {}',
    '{"kind": "\\q}',
    '{"other": "\\q"}',
    '{"kind": "a\nb"}',
]


def decode(spark, payloads):
    decoded_df = decode_messages(
        create_df(spark, "n int, msg_value string", enumerate(payloads)), LAYOUT
    )
    return collect_tuples(decoded_df.orderBy("n").select("is_valid", "kind", "size"))


def test_payload_must_be_a_single_well_formed_json_object(spark):
    assert dict(
        zip(MALFORMED_MESSAGES, decode(spark, MALFORMED_MESSAGES), strict=True)
    ) == dict.fromkeys(MALFORMED_MESSAGES, (False, None, None))


def test_text_fields_preserve_raw_json_values(spark):
    raw_values = [
        "3",
        "3.0",
        "3.00",
        "1e2",
        "-0",
        "1e999",
        "true",
        "[1, 2.50]",
        '{"a" : ["}"]}',
        "12345678901234567890.5",
    ]
    payloads = [
        f'\n{{"x": {{"kind": 1.10}}, "note": "\\"kind\\": 2.20", "kind" : {value} }} '
        for value in raw_values
    ]
    assert [kind for _, kind, _ in decode(spark, payloads)] == raw_values


def test_decode_handles_deep_nesting_escaped_keys_and_long_numbers(spark):
    nested = "[" * 3000 + "1.0" + "]" * 3000
    payloads = [
        f'{{"x": {extra}, "kind": 3.00, "size": 1}}'
        for extra in ("[[[[[[[[[0]]]]]]]]]", nested, "7" * 1500)
    ]
    assert (
        decode(spark, [*payloads, '{"\\u006bind": 3.00, "size": "1"}'])
        == [(True, "3.00", 1.0)] * 4
    )
    assert decode(spark, [f'{{"kind": {nested}}}', f'{{"kind": {nested}]}}']) == [
        (True, nested, None),
        (False, None, None),
    ]


def test_decode_handles_strings_missing_fields_and_duplicate_keys(spark):
    cases = {
        "{}": None,
        '{"kind": null, "Kind": "a"}': None,
        '{"kind": " \\u00e9}\\n"}': " é}\n",
        '{"kind": "3.50"}': "3.50",
        '{"kind": 1.50, "kind": 2.50}': "2.50",
        json.dumps({"note": '\\"' * 100_000})[:-1] + ', "kind": 1.50}': "1.50",
    }
    assert decode(spark, cases) == [(True, kind, None) for kind in cases.values()]


def test_numeric_fields_accept_quoted_and_unquoted_numbers(spark):
    cases = {"5": 5.0, "-1.5E+1": -15.0, '" +2. "': 2.0} | dict.fromkeys(
        ['"n/a"', '""', '"NaN"', "true", "[1]", "1e999"]
    )
    assert [
        size for *_, size in decode(spark, [f'{{"size": {text}}}' for text in cases])
    ] == list(cases.values())


def test_features_use_declared_vocabularies_and_ranges(spark):
    payloads = [
        '{"kind": 3, "size": 30, "goal": 1}',
        '{"kind": 3.0, "size": "big"}',
        "ping",
    ]
    examples_df = featurize_messages(
        create_df(spark, "msg_value string", [(payload,) for payload in payloads]),
        LAYOUT,
    )
    assert LAYOUT.width == 4
    assert collect_tuples(examples_df.drop("msg_value")) == [
        (True, [0, 0, 1, 2], 0.25),
        (True, [1, 0, 0, 0.5], 0.5),
        (False, None, None),
    ]


def test_to_messages_serializes_all_fields_in_order(spark):
    df = create_df(
        spark,
        "id bigint, kind string, size double, goal int",
        [(1, ' é"', NAN, 3), (2, None, 0.1 + 0.2, None)],
    )
    messages = [
        (key, list(json.loads(value).items()))
        for key, value in collect_tuples(to_messages(df, df.columns[1:], "id"))
    ]
    assert messages == [
        ("1", [("kind", ' é"'), ("size", None), ("goal", 3)]),
        ("2", [("kind", None), ("size", 0.1 + 0.2), ("goal", None)]),
    ]
