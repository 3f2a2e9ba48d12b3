"""Split an HTML page into leaf blocks of visible text and build a feature vector for each block."""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemill.functions.markup import END, START, parse_attributes, tokenize_html
from pulsemill.llm.texts import split_words

# Block-level tags, tags whose content is not visible, and the open tags that each start tag implicitly closes.
BLOCK_TAGS = """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr
    ul""".split()
NON_CONTENT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template textarea title video".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Page regions, mapped to the tag names and class/id/role keywords that indicate them.
REGION_KEYWORDS = {
    "article": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related share side sidebar social tags trending widget",
    "notice": "alert banner consent cookie cookies dialog gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement promo sponsor sponsored",
    "form": "button form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
}
NUM_WORD_BUCKETS = 64

# A tag path is encoded as a bitmask: one bit per block tag, one per region, and a final bit for links.
_TAG_BITS = {tag: 1 << index for index, tag in enumerate(BLOCK_TAGS)}
_REGION_BITS = {
    region: 1 << index for index, region in enumerate(REGION_KEYWORDS, len(BLOCK_TAGS))
}
_REGION_MASK = sum(_REGION_BITS.values())
_KEYWORD_BITS = {
    word: _REGION_BITS[region]
    for region, words in REGION_KEYWORDS.items()
    for word in words.split()
}
_NUM_PATH_BITS = len(BLOCK_TAGS) + len(REGION_KEYWORDS) + 1
_LINK_BIT = 1 << (_NUM_PATH_BITS - 1)
_NUM_SHAPE_FEATURES = 9
VECTOR_SIZE = 2 * _NUM_PATH_BITS + _NUM_SHAPE_FEATURES + NUM_WORD_BUCKETS

_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block's text, bitmasks for its full tag path and its nearest tag and region, and its shape features."""

    text: str
    path: int
    near: int
    shape: tuple[float, ...]

    @property
    def is_marked_as_article(self) -> bool:
        """Whether the markup places the block in an article and no other region, except the article's own header."""
        allowed_header_bit = (
            _REGION_BITS["header"] if self.path & _TAG_BITS["article"] else 0
        )
        return self.path & _REGION_MASK & ~allowed_header_bit == _REGION_BITS["article"]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    outer_box: _Element | None
    path: int
    region: int
    depth: int
    is_unseen: bool
    first_leaf: int
    end_leaf: float = math.inf

    @property
    def box(self) -> _Element:
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in _TAG_BITS else self.outer_box


class _LeafBlock(NamedTuple):
    text: str
    path: int
    box: _Element
    link_share: float

    @property
    def near(self) -> int:
        return _TAG_BITS[self.box.tag] | self.box.region

    @property
    def holder(self) -> _Element:
        return self.box.outer_box or self.box


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser(html)
    leaves = parser.leaves
    if not leaves:
        return []
    non_link_chars = Counter()
    for leaf in leaves:
        non_link_chars[leaf.holder] += len(leaf.text) * (1 - leaf.link_share)
    total_non_link_chars = non_link_chars.total() + 1
    largest_container = max(non_link_chars, key=non_link_chars.get)
    h1_container = next(
        (leaf.holder for leaf in reversed(leaves) if leaf.box.tag == "h1"),
        largest_container,
    )
    # Mask out regions that wrap the whole page including its article (e.g. a page-wide form): they carry no signal.
    wrapper_bits = reduce(
        operator.and_,
        (leaf.path for leaf in leaves),
        _REGION_MASK & ~_REGION_BITS["article"],
    )
    path_mask = (
        ~wrapper_bits
        if any(leaf.path & _REGION_BITS["article"] for leaf in leaves)
        else -1
    )

    def compute_shape_features(
        index: int, leaf: _LeafBlock, prev_leaf: _LeafBlock
    ) -> tuple[float, ...]:
        return (
            min(math.log(len(leaf.text)) / 4, 2),
            leaf.link_share,
            leaf.text[-1] in ".!?。",
            parser.title.startswith(leaf.text) or parser.title.endswith(leaf.text),
            non_link_chars[leaf.holder] / total_non_link_chars,
            largest_container.first_leaf <= index < largest_container.end_leaf,
            h1_container.first_leaf <= index < h1_container.end_leaf,
            leaf.holder is prev_leaf.holder,
            math.tanh(leaf.box.depth - prev_leaf.box.depth),
        )

    return [
        Block(
            leaf.text,
            leaf.path & path_mask,
            leaf.near & path_mask,
            compute_shape_features(index, leaf, prev_leaf),
        )
        for index, (leaf, prev_leaf) in enumerate(zip(leaves, [leaves[0], *leaves]))
    ]


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return ``VECTOR_SIZE`` features per block: tag path bits, shape features and hashed term frequencies."""
    paths = np.array([(block.path, block.near) for block in blocks], np.int64)
    bits = (paths[:, :, None] >> np.arange(_NUM_PATH_BITS)) & 1
    words, block_indices = split_words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        % NUM_WORD_BUCKETS
    )
    flat_indices = (
        block_indices * NUM_WORD_BUCKETS + buckets[encoded.indices.to_numpy()]
    )
    counts = np.bincount(
        flat_indices, minlength=len(blocks) * NUM_WORD_BUCKETS
    ).reshape(-1, NUM_WORD_BUCKETS)
    term_freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.hstack(
        [bits.reshape(len(blocks), -1), [block.shape for block in blocks], term_freqs],
        dtype=np.float32,
    )


class _BlockParser:
    """Lenient parser that tracks open elements. End tags close unclosed descendants; unmatched ones are ignored."""

    def __init__(self, html: str):
        self.leaves: list[_LeafBlock] = []
        self.title = ""
        self._current = _Element("body", None, None, 0, 0, 0, False, 0)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, int]] = []
        for kind, tag, content in tokenize_html(html):
            if tag in ("html", "head", "body"):
                continue
            if kind == START:
                self._open(tag, parse_attributes(content) if content else {})
            elif kind == END:
                self._close(tag)
            elif not self._current.is_unseen:
                self._pieces.append((content, self._current.path))
            elif self._current.tag == "title":
                self.title = self.title or " ".join(content.split())
        self._end_leaf()

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TAG_BITS and not self._current.is_unseen:
            self._end_leaf()
            self._close("p")
            while self._current.box.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.box.tag)
        elif tag == "br":
            self._pieces.append((" ", 0))
        parent = self._current
        region = _KEYWORD_BITS.get(tag, 0)
        is_hidden = parent.is_unseen or tag in NON_CONTENT_TAGS
        if attributes:
            attribute_text = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            for word in _NAME_TOKEN_RE.findall(_STATE_CLASS_RE.sub("", attribute_text)):
                region |= _KEYWORD_BITS.get(word.lower(), 0)
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
            )
        path = (
            parent.path
            | region
            | _TAG_BITS.get(tag, 0)
            | (_LINK_BIT if "href" in attributes else 0)
        )
        depth = parent.depth + (tag in _TAG_BITS)
        nearest_region = region or parent.region
        self._current = _Element(
            tag,
            parent,
            parent.box,
            path,
            nearest_region,
            depth,
            is_hidden,
            len(self.leaves),
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            if self._current.tag in _TAG_BITS and not self._current.is_unseen:
                self._end_leaf()
            self._current.end_leaf = len(self.leaves)
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_leaf(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(fragment for fragment, _ in self._pieces)
        if text := " ".join(raw_text.split()):
            shared_path = reduce(
                operator.and_,
                (path for fragment, path in self._pieces if fragment.strip()),
            )
            link_chars = sum(
                len(fragment) for fragment, path in self._pieces if path & _LINK_BIT
            )
            self.leaves.append(
                _LeafBlock(
                    text, shared_path, self._current.box, link_chars / len(raw_text)
                )
            )
        self._pieces = []
