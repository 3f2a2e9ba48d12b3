"""Detect and mask PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

Each text is scanned in its original form and again after every transducer that modifies it. Matches in rewritten
text are mapped back to offsets in the original. A vectorised regex prefilter limits each transducer to the texts
that match its trigger. No shuffle is required.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pulsemill.llm.texts import map_texts
from pulsemill.llm.transducers import RewrittenText, Transducer, default_cascade

PII_TYPES = ("email", "ip", "card", "phone")

# PII patterns, written to run in linear time on any input.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class PiiSpan(NamedTuple):
    """A PII match as code point offsets into the original text, with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add a ``spans`` column of ``(kind, start, end, disguised)`` matches, sorted by ``PII_TYPES`` order, then start.

    Unobfuscated spans are the leftmost matches of each type in the original text that pass validation: octets of at
    most 255 for IPs, 13 to 19 digits with a valid Luhn checksum for cards, and 9 to 15 digits for phone numbers. An
    obfuscated (``disguised``) span is added unless a span of the same type already covers it. Spans may overlap.

    Null and empty texts have no spans, texts are never truncated, and duplicate rows get identical results. Empty
    input gives empty output. An existing ``spans`` column is overwritten.
    """
    result_type = (
        "array<struct<kind string, start bigint, end bigint, disguised boolean>>"
    )
    return docs.withColumn(
        "spans", _map_with_cascade(text, find_spans, cascade, result_type)
    )


def mask_pii(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each PII match, including any obfuscation, with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Other characters are unchanged, and null texts
    become empty strings.
    """
    return docs.withColumn(
        text, _map_with_cascade(text, _mask_texts, cascade, "string")
    )


def find_spans(texts: pa.Array, cascade: Sequence[Transducer]) -> list[list[PiiSpan]]:
    """Return the PII spans for each text in a batch."""
    states = [_CascadeState(text) for text in texts.to_pylist()]
    for transducer in cascade:
        is_triggered = pc.match_substring_regex(
            texts, transducer.trigger, ignore_case=True
        )
        if rewritten := [
            state.rewrite(transducer)
            for state in compress(states, is_triggered.to_pylist())
        ]:
            texts = pc.replace_with_mask(
                texts, is_triggered, pa.array(rewritten, texts.type)
            )
    return [_drop_covered_spans(state.spans) for state in states]


class _CascadeState:
    """The current rewritten form of a text and the spans detected so far, in original-text offsets."""

    def __init__(self, text: str):
        self._text = text
        self._rewrites: list[RewrittenText] = []
        self.spans = [PiiSpan(*match, False) for match in _detect_identifiers(text)]

    def rewrite(self, transducer: Transducer) -> str:
        if edits := list(transducer.edits(self._text)):
            self._rewrites.append(RewrittenText(self._text, edits))
            self._text = self._rewrites[-1].text
            for kind, start, end in _detect_identifiers(self._text):
                for rewrite in reversed(self._rewrites):
                    start, end = rewrite.source_span(start, end)
                self.spans.append(PiiSpan(kind, start, end, True))
        return self._text


def _map_with_cascade(
    text: str,
    batch_fn: Callable,
    cascade: Sequence[Transducer] | None,
    result_type: str,
) -> Column:
    batch_fn = partial(
        batch_fn, cascade=default_cascade() if cascade is None else cascade
    )
    return map_texts(text, batch_fn, result_type, slice_bytes=2**22)


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    search_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(character) for character in found if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _drop_covered_spans(spans: list[PiiSpan]) -> list[PiiSpan]:
    filtered_spans = []
    max_end_by_kind = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.disguised)):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            filtered_spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return sorted(
        filtered_spans,
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _mask_texts(texts: pa.Array, cascade: Sequence[Transducer]) -> list[str]:
    return list(map(_mask_spans, texts.to_pylist(), find_spans(texts, cascade)))


def _mask_spans(text: str, spans: list[PiiSpan]) -> str:
    segments = []
    cursor = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]])
