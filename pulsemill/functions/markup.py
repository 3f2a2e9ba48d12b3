"""A lenient HTML tokenizer that emits tags and text. It consumes any input in full, in linear time."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

START = "start"
END = "end"
TEXT = "text"

# Void elements, which cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<code>script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</(?P=code)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>?
         )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")
_LONG_CHARREF_RE = re.compile("(?<=&#)[0-9]{9,}")


def tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(START, tag, raw attributes)``, ``(END, tag, "")`` and ``(TEXT, "", decoded text)`` in document order.

    Tag names are lowercased. Comments, declarations, scripts and styles are skipped. A void or self-closing tag
    is immediately followed by its ``END`` token.
    """
    offset = 0
    for match in _MARKUP_RE.finditer(page):
        if match.start() > offset:
            yield TEXT, "", decode_references(page[offset : match.start()])
        offset = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            tag = tag.lower()
            if not slash:
                yield START, tag, attributes
            if (
                slash
                or tag in VOID_TAGS
                or f" {attributes}".endswith(_SELF_CLOSING_SUFFIXES)
            ):
                yield END, tag, ""
    if offset < len(page):
        yield TEXT, "", decode_references(page[offset:])


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Return a tag's decoded attributes keyed by lowercase name. Duplicate attributes keep the first value."""
    matches = reversed(_ATTRIBUTE_RE.findall(raw_attributes))
    return {
        name.lower(): decode_references("".join(value_groups))
        for name, *value_groups in matches
    }


def decode_references(text: str) -> str:
    """Decode HTML character references. Out-of-range code points of any length become the replacement character."""
    if "&#" in text:
        text = _LONG_CHARREF_RE.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    return html.unescape(text)
