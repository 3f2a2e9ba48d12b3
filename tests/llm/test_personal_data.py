"""Tests for plain and obfuscated PII detection. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsemill.llm.personal_data import PII_TYPES, detect_pii, find_spans, mask_pii
from pulsemill.llm.queries import personal_data_spans
from pulsemill.llm.transducers import RewrittenText, default_cascade
from tests.helpers.tables import records, read_parquet_records
from tests.llm.corpus import documents, with_clashing_columns

CASCADE = default_cascade()
FRAGMENTS = "a B _ @ . - + ( ) 0 1 25 256 0001 4111 1111 x.com 1.2 one un dot at [at] (dot) plus ７ о \u200b".split()
FUZZ_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, " ", " ", " ", "4111111111111111"]), max_size=30
).map("".join)


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in detectors.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if detectors[kind][1](match[0])
    ]


def detect_pii_spans(text):
    return find_spans(pa.array(["before", text, "after"])[1:], CASCADE)[0]


@given(st.lists(FUZZ_TEXT_STRATEGY, min_size=10, max_size=10))
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_plain_spans_equal_validated_leftmost_regex_matches(texts):
    actual = [
        [span[:3] for span in spans if not span.disguised]
        for spans in find_spans(pa.array(texts), CASCADE)
    ]
    assert actual == list(map(plain_spans, texts))


@given(FUZZ_TEXT_STRATEGY)
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
def test_transducer_only_edits_text_matching_its_trigger(text):
    for transducer in CASCADE:
        if any(transducer.edits(text)):
            assert pc.match_substring_regex(
                text, transducer.trigger, ignore_case=True
            ).as_py()


def test_unobfuscated_text_triggers_no_transducers():
    text = "Ask Søren, ann@example.com, at 192.0.2.17 or +1 (555) 555-0123"
    assert not any(
        pc.match_substring_regex(text, transducer.trigger, ignore_case=True).as_py()
        for transducer in CASCADE
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example [dot] test"),
        ("email", "ann(AT)example(DOT)org"),
        ("email", "ann dot lee at mail dot example dot com"),
        *(
            ("email", f"ann dot lee at example dot {tld}")
            for tld in "pl se it in me dev ai museum".split()
        ),
        ("email", "ann at example dot pl"),
        ("email", "ann at example dot co dot za"),
        ("email", "ann at my dot example dot se"),
        ("email", "ann dot lee at example.pl"),
        ("email", "ann@example dot pl"),
        ("email", "ann [at] example dot pl"),
        ("email", "ann at example [dot] pl"),
        ("email", "ann arobase example point be"),
        ("email", "ann at example [dot] com"),
        ("email", "ann.lee at example.com"),
        ("email", "ann AT example.com"),
        ("email", "ann @ example . com"),
        ("email", "аnn＠ехаmple．соm"),
        ("email", "a\u200bnn@exa\u00admple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot One Seven"),
        ("card", "𝟒𝟏𝟏𝟏\u00a01111–١١١١ １１１１"),
        ("card", "four 111 1111 1111 111 one"),
        ("phone", "plus one (five five five) five-five-five oh one two three"),
        ("phone", "+49 drei null fünf fünf fünf null eins zwo drei"),
        ("phone", "+33 un neuf neuf zéro zéro un deux trois quatre"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_span(kind, disguise):
    text = f"🙂 ⓐ\u200b un {disguise}, and so on"
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_pii_spans(text)
    ] == [(kind, disguise)]


@pytest.mark.parametrize(
    "text",
    [
        "find us at example.com",
        "FIND US AT EXAMPLE.COM",
        "look at the dot product",
        "the dot product at this point is zero",
        "water at boiling point is hot",
        "we met at home . Then we left",
        "ask ann@example.com point taken",
        "one two three, at one point four of them",
        "the server at 192.0.2.17 un jour",
        "write to me at ann.co@example.com",
        "+1 (555) 555-0123 un peu",
    ],
)
def test_ordinary_text_is_not_flagged_as_obfuscated_pii(text):
    assert not any(span.disguised for span in detect_pii_spans(text))


@pytest.mark.parametrize("ending", ["com", "pl"])
def test_spelled_out_email_span_excludes_adjacent_at_tokens(ending):
    address = f"ann dot may dot lee at example dot {ending}"
    text = f"write to me at {address} at noon"
    assert [text[span.start : span.end] for span in detect_pii_spans(text)] == [address]


def test_source_span_handles_copied_replaced_and_deleted_characters():
    rewritten = RewrittenText("ab--one.c", [(2, 4, ""), (4, 7, "1")])
    assert rewritten.text == "ab1.c"
    assert [rewritten.source_span(i, i + 1) for i in range(5)] == [
        (0, 1),
        (1, 2),
        (4, 7),
        (7, 8),
        (8, 9),
    ]


def test_detect_pii_handles_edge_cases_and_long_text(spark):
    long_text = (
        "a" * 300_000
        + " "
        + "1" * 300_000
        + " one two "
        + "b." * 100_000
        + " ann [at] example.org"
    )
    docs_df = with_clashing_columns(
        documents(spark, [None, "", long_text, "a@b.c_d@e.f", "a@b.c_d@e.f"]), "spans"
    )
    actual = [
        [tuple(span.values()) for span in row["spans"]]
        for row in records(detect_pii(docs_df))
    ]
    adjacent_spans = [("email", 0, 5, False), ("email", 5, 11, False)]
    assert actual == [
        [],
        [],
        [("email", len(long_text) - 20, len(long_text), True)],
        adjacent_spans,
        adjacent_spans,
    ]
    assert detect_pii(documents(spark, [])).count() == 0


def test_mask_pii_replaces_obfuscated_spans_and_preserves_other_text(spark):
    texts = [
        "Ask ann [dot] lee@example.com, оr +1 555 555 01 two three.",
        None,
        "nothing hеre",
    ]
    masked = [row["text"] for row in records(mask_pii(documents(spark, texts)))]
    assert masked == ["Ask <EMAIL>, оr <PHONE>.", "", "nothing hеre"]


def test_pii_query_matches_reference_for_every_document(spark, data_dir):
    rows_by_id = {
        row["doc_id"]: row for row in records(personal_data_spans(spark, data_dir))
    }
    for document in read_parquet_records(data_dir, "documents"):
        row = rows_by_id.pop(document["doc_id"])
        spans = plain_spans(document["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PII_TYPES] == [
            sum(span[0] == kind for span in spans) for kind in PII_TYPES
        ]
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
    assert not rows_by_id
