"""Generate synthetic training pages with exact labels by rendering an article's blocks in random layouts.

Crawled pages are unlabelled, and only some have semantic markup. Each layout surrounds the same article with menus,
sidebars, notices, forms and reader comments, with regions marked by tags, by classes or not at all. This trains
the labeller to use semantic markup when present and fall back on context otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from pulsemill.llm.extraction.blocks import BLOCK_TAGS, REGION_KEYWORDS

# Probability of each region appearing before, within or after the article, or at the end of the page.
BEFORE_ARTICLE_PROBS = {
    "notice": 0.25,
    "header": 0.5,
    "menu": 0.8,
    "advert": 0.4,
    "form": 0.1,
    "sidebar": 0.2,
}
WITHIN_ARTICLE_PROBS = {
    "advert": 0.2,
    "sidebar": 0.15,
    "form": 0.08,
    "notice": 0.05,
    "menu": 0.08,
}
AFTER_ARTICLE_PROBS = {"comments": 0.45, "form": 0.25, "footer": 0.1}
PAGE_END_PROBS = {
    "sidebar": 0.4,
    "advert": 0.2,
    "menu": 0.15,
    "footer": 0.85,
    "notice": 0.15,
}

# HTML templates for article blocks, weighted towards paragraphs.
_BLOCK_TEMPLATES = ["<p>{}</p>"] * 24 + [
    *(
        f"<{tag}>{{}}</{tag}>"
        for tag in ("h2", "h2", "h3", "h4", "h5", "h6", "pre", "div", "blockquote")
    ),
    *(
        f"<{outer}><{inner}>{{}}</{inner}></{outer}>"
        for outer, inner in [("ul", "li"), ("ol", "li"), ("dl", "dt")]
    ),
    *(
        f"<{outer}><{inner}>{{}}</{inner}></{outer}>"
        for outer, inner in [("dl", "dd"), ("figure", "figcaption")]
    ),
    *(f"<{outer}><p>{{}}</p></{outer}>" for outer in ("blockquote", "section", "div")),
    *(f"<table><tr><{cell}>{{}}</{cell}></tr></table>" for cell in ("td", "th")),
]
_ADJACENT_LISTS_RE = re.compile(r"</(ul|ol|dl|table)><\1>")


class SyntheticLayout:
    """A randomly generated page containing an article. All boilerplate text is sampled from ``words``."""

    def __init__(self, article: Sequence[str], words: Sequence[str], rng: Random):
        self._words = words
        self._random = rng
        self._naming = rng.choice(("tags", "tags", "classes", "classes", "none"))
        self._names_article = self._chance(0.85)
        self._article = [self._phrase(2, 10), *article]
        self.html = self._page()
        self.main_text = "\n\n".join(self._article)

    def _page(self) -> str:
        title = escape(self._article[0])
        head = f"<title>{title}</title>" if self._chance(0.7) else ""
        heading = self._random.choice(
            ["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", "<p>{}</p>"]
        ).format(title)
        has_semantic_markup = self._naming != "none"
        if has_semantic_markup and self._chance(0.2):
            heading = self._named("header", heading)
        blocks = list(self._blocks())
        for region in self._regions(
            WITHIN_ARTICLE_PROBS if has_semantic_markup else {}, unnamed=0
        ):
            blocks.insert(self._random.randint(0, len(blocks)), region)
        suffix = "".join(self._regions(AFTER_ARTICLE_PROBS, unnamed=0))
        inner_suffix, outer_suffix = (
            (suffix, "") if has_semantic_markup and self._chance(0.35) else ("", suffix)
        )
        body = (
            heading
            + self._nested(_ADJACENT_LISTS_RE.sub("", "".join(blocks)), 0.3)
            + inner_suffix
        )
        article = (
            self._named("article", body)
            if self._names_article
            else f"<div>{body}</div>"
        )
        main_html = article + outer_suffix
        main_html = (
            self._named("article", main_html)
            if self._chance(0.3)
            else self._nested(main_html, 0.3)
        )
        unmarked_prob = 0.15 if self._names_article else 0
        page = self._nested(
            "".join(
                [
                    *self._regions(BEFORE_ARTICLE_PROBS, unmarked_prob),
                    main_html,
                    *self._regions(PAGE_END_PROBS, unmarked_prob),
                ]
            ),
            0.3,
        )
        if self._chance(0.1):
            page = self._named(
                self._random.choice(("form", "sidebar", "article")), page
            )
        return f"<html><head>{head}</head><body>{page}</body></html>"

    def _blocks(self) -> Iterator[str]:
        template = _BLOCK_TEMPLATES[0]
        for text in self._article[1:]:
            words = escape(text).split(" ")
            if self._chance(0.2):
                link_index = self._random.randrange(len(words))
                words[link_index] = f'<a href="/">{words[link_index]}</a>'
            template = (
                template if self._chance(0.4) else self._random.choice(_BLOCK_TEMPLATES)
            )
            yield template.format(" ".join(words))

    def _regions(self, region_probs: dict[str, float], unnamed: float) -> Iterator[str]:
        for region in (
            region
            for region, probability in region_probs.items()
            if self._chance(probability)
        ):
            content = self._filling(region)
            if self._chance(unnamed):
                yield f"<div>{content}</div>"
            else:
                yield self._named(
                    region,
                    self._named("article", content) if self._chance(0.08) else content,
                )

    def _filling(self, region: str) -> str:
        heading = (
            self._line(self._random.choice(("h2", "h3", "h4")), 1, 3)
            if self._chance(0.6)
            else ""
        )
        body = self._line(
            self._random.choice(("span", "span", "p", "div")),
            1,
            self._random.choice((8, 25, 60)),
        )
        match region:
            case "menu":
                return self._links(2)
            case "header":
                return self._line(
                    self._random.choice(("h1", "div", "p")), 1, 4
                ) + self._links(2) * self._chance(0.5)
            case "sidebar":
                return heading + self._random.choice(
                    (self._links(8), self._links(8), body, body + self._links(4))
                )
            case "form":
                return (
                    heading
                    + body * self._chance(0.5)
                    + self._line("label", 1, 4)
                    + self._line("button", 1, 2)
                )
            case "comments":
                return heading + self._comments()
        return body + self._links(3) * self._chance(0.3)

    def _comments(self) -> str:
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._naming == "tags" else "div")
        )
        has_author = self._naming == "none" or self._chance(0.6)
        comments = (
            f"<{tag}>{self._line('div', 1, 4) * has_author}{self._line('p', 3, 90)}</{tag}>"
            for _ in range(self._random.randint(1, 6))
        )
        return "".join(comments)

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{escape(self._phrase(1, max_words))}</a>'
            for _ in range(self._random.randint(1, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _named(self, region: str, content: str) -> str:
        keywords = REGION_KEYWORDS[region].split()
        tags = [keyword for keyword in keywords if keyword in BLOCK_TAGS]
        if self._naming == "tags" and tags and self._chance(0.9):
            tag = self._random.choice(tags)
            return f"<{tag}>{content}</{tag}>"
        tag = self._random.choice(("div", "div", "div", "section"))
        class_name = ("main-" if self._chance(0.15) else "") + self._random.choice(
            keywords
        )
        return f'<{tag} class="{"" if self._naming == "none" else class_name}">{content}</{tag}>'

    def _nested(self, content: str, probability: float) -> str:
        while self._chance(probability):
            content = (
                f"<div>{content}</div>"
                if self._chance(0.9)
                else f"<table><tr><td>{content}</td></tr></table>"
            )
        return content

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        punctuation = "." if max_words > 4 and self._chance(0.7) else ""
        return (
            f"<{tag}>{escape(self._phrase(min_words, max_words))}{punctuation}</{tag}>"
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
