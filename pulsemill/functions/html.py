"""HTML element selection by class or tag, and visible text extraction."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pulsemill.functions.markup import END, START, parse_attributes, tokenize_html

# Elements whose start and end tags insert a line break.
LINE_BREAK_TAGS = frozenset("br p div ul li h1 h2 h3 h4 h5 h6".split())


@dataclass(frozen=True)
class Selector:
    """Matches elements by a class token, the exact class attribute, or the tag name."""

    class_token: str | None = None
    whole_class: str | None = None
    tag: str | None = None

    def matches(self, element: Element) -> bool:
        classes = element.attributes.get("class", "")
        return (
            element.tag == self.tag
            or classes == self.whole_class
            or self.class_token in classes.split()
        )


@dataclass
class Element:
    """An HTML element, with the index ranges of its descendants and text fragments in the page's flat lists."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first_child: int
    first_piece: int
    end_child: int | None = None
    end_piece: int | None = None


class ParsedPage:
    """A parsed HTML page. An end tag also closes any unclosed descendants, and unmatched end tags are ignored."""

    def __init__(self, html: str):
        self.root = self._current = Element("", {}, None, 0, 0)
        self._elements: list[Element] = []
        self._pieces: list[str] = []
        self._open_tags: Counter[str] = Counter()
        for token_type, tag, content in tokenize_html(html):
            if token_type == START:
                self._open(tag, parse_attributes(content))
            elif token_type == END:
                self._close(tag)
            else:
                self._pieces.append(content.replace("\n", " "))

    def find_all(self, selector: Selector, within: Element) -> Iterator[Element]:
        """Yield the matching descendants of an element, in document order."""
        return filter(
            selector.matches, self._elements[within.first_child : within.end_child]
        )

    def find(
        self, *selectors: Selector, within: Element | None = None
    ) -> Element | None:
        """Apply each selector within the previous selector's first match, and return the final match or None."""
        element = within or self.root
        for selector in selectors:
            element = element and next(self.find_all(selector, element), None)
        return element

    def lines(self, element: Element) -> list[str]:
        """Return an element's non-empty lines of visible text, with whitespace trimmed and collapsed."""
        text = "".join(self._pieces[element.first_piece : element.end_piece])
        return [" ".join(words) for line in text.split("\n") if (words := line.split())]

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        self._current = Element(
            tag, attributes, self._current, len(self._elements) + 1, len(self._pieces)
        )
        self._elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in LINE_BREAK_TAGS:
            self._pieces.append("\n")

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_current() != tag:
                pass

    def _close_current(self) -> str:
        element = self._current
        self._current = self._current.parent
        element.end_child = len(self._elements)
        element.end_piece = len(self._pieces)
        self._open_tags[element.tag] -= 1
        if element.tag in LINE_BREAK_TAGS:
            self._pieces.append("\n")
        return element.tag
