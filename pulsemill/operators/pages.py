"""Document extraction from crawled pages.

A crawl is a table of fetches: ``(fetch_id, crawl_at, site_section, page_kind, url, html)``. A listing
page contains cards, and each card links to a detail page, which may link to an external page. Each
fetch is parsed once, map-side; links are then followed with two joins on the extracted fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pulsemill.functions.columns import expand_struct_once
from pulsemill.functions.html import Element, ParsedPage, Selector
from pulsemill.functions.text import flatten_text
from pulsemill.operators.joins import join_lookup
from pulsemill.operators.ranking import latest_per_key
from pulsemill.runtime.session import ensure_min_partitions
from pulsemill.runtime.workspace import materialize

LISTING = "listing"
DETAIL = "detail"
EXTERNAL = "external"

_ORIGIN_SCHEMA = "fetch_id bigint, crawl_at timestamp, site_section string, page_kind string, url string"
_EXTRACT_SCHEMA = "cards array<struct<title:string,uri:string>>, description string, external_links map<string,string>"
FETCH_SCHEMA = f"{_ORIGIN_SCHEMA}, html string"
PARSED_SCHEMA = f"{_ORIGIN_SCHEMA}, {_EXTRACT_SCHEMA}"

_BODY = Selector(tag="body")


@dataclass(frozen=True)
class SectionRule:
    """Extraction settings for the pages of one site section.

    Attributes:
        section: The ``site_section`` that the rule applies to.
        card: Matches each card of a listing page.
        description: Selector path to a detail page's description, taking the first match at each step.
        title_element: Selector path from a card to its title element; empty selects the card itself.
        title_attributes: The attributes that make up the title; if empty, the visible text lines are used.
        title_separator: The separator between those attributes or lines.
        title_suffix: Text appended to the title.
        link_element: Selector path from a card to the element whose ``href`` is its link.
        link_on_parent: Whether the link is the ``href`` of the card's parent instead.
        title_leads_content: Whether to prepend the title to the description in a document's content.
        external_link: Matches the link that is followed when a detail page has no description.
    """

    section: str
    card: Selector
    description: tuple[Selector, ...]
    title_element: tuple[Selector, ...] = ()
    title_attributes: tuple[str, ...] = ()
    title_separator: str = " "
    title_suffix: str = ""
    link_element: tuple[Selector, ...] = ()
    link_on_parent: bool = False
    title_leads_content: bool = False
    external_link: Selector | None = None


def parse_pages(fetches: DataFrame, rules: Sequence[SectionRule]) -> DataFrame:
    """Replace each fetch's ``html`` with ``cards``, ``description`` and ``external_links`` (keyed by section).

    Fields missing from a page are null, as are all extracted fields of a failed fetch. Supports streaming.
    """
    schema = StructType.fromDDL(_EXTRACT_SCHEMA)
    arrow_type = to_arrow_type(schema)
    rules_by_section = {rule.section: rule for rule in rules}

    @F.arrow_udf(schema)
    def extract(
        kind: pa.Array, section: pa.Array, url: pa.Array, html: pa.Array
    ) -> pa.Array:
        pages = zip(
            *(column.to_pylist() for column in (kind, section, url, html)), strict=True
        )
        return pa.array(
            [_extract_page_fields(rules_by_section, *page) for page in pages],
            arrow_type,
        )

    extracted = expand_struct_once(extract("page_kind", "site_section", "url", "html"))
    parsed = ensure_min_partitions(fetches).select(
        *[name for name in fetches.columns if name != "html"], extracted
    )
    cards = F.transform(
        "cards",
        lambda card: card.withField("title", _normalize_title(card["title"], rules)),
    )
    return parsed.withColumns(
        {"cards": cards, "description": flatten_text("description")}
    )


def extract_links(fetches: DataFrame, rules: Sequence[SectionRule]) -> DataFrame:
    """Parse the listing fetches and return one row per card, as in ``explode_cards``."""
    return explode_cards(
        parse_pages(fetches.where(F.col("page_kind") == LISTING), rules)
    )


def extract_content(fetches: DataFrame, rules: Sequence[SectionRule]) -> DataFrame:
    """Return ``(fetch_id, url, description)`` for detail and external fetches; external pages use their body text."""
    parsed = parse_pages(
        fetches.where(F.col("page_kind").isin(DETAIL, EXTERNAL)), rules
    )
    return parsed.select("fetch_id", "url", "description")


def build_documents(parsed: DataFrame, rules: Sequence[SectionRule]) -> DataFrame:
    """Build one document per card in the ``parse_pages`` output, adding ``content`` and ``content_source``.

    Links are followed within one crawl, using only the latest fetch of each URL, even if it failed.
    The content is the description on the card's detail page. If that is missing, it falls back to the
    linked external page's text (empty if not fetched), or to the title if there is no external link.
    """
    pages = materialize(get_latest_fetches(parsed))
    return describe_cards(explode_cards(pages), pages, rules)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each URL in each crawl."""
    return latest_per_key(fetches, ["crawl_at", "url"], ["fetch_id"])


def describe_cards(
    cards: DataFrame, pages: DataFrame, rules: Sequence[SectionRule]
) -> DataFrame:
    """Join ``explode_cards`` rows to their linked, parsed pages from ``get_latest_fetches``.

    See ``build_documents`` for how the content is selected.
    """
    kind = F.col("page_kind")
    url = F.col("url")
    detail_pages = pages.where(kind == DETAIL).select(
        "crawl_at", url.alias("uri"), "description", "external_links"
    )
    external_pages = pages.where(kind == EXTERNAL).select(
        "crawl_at",
        url.alias("external_uri"),
        F.col("description").alias("external_text"),
    )
    joined = join_lookup(cards, detail_pages, ["crawl_at", "uri"])
    joined = joined.withColumn(
        "external_uri", F.try_element_at("external_links", "site_section")
    )
    joined = join_lookup(joined, external_pages, ["crawl_at", "external_uri"])

    has_description = F.isnotnull("description")
    has_external_link = F.isnotnull("external_uri")
    should_prepend_title = F.col("site_section").isin(
        [rule.section for rule in rules if rule.title_leads_content]
    )
    content = (
        F.when(
            has_description & should_prepend_title,
            F.concat_ws(" ", "title", "description"),
        )
        .when(has_description, F.col("description"))
        .when(has_external_link, F.coalesce("external_text", F.lit("")))
        .otherwise(F.col("title"))
    )
    source = (
        F.when(has_description, "description")
        .when(has_external_link, "external")
        .otherwise("title")
    )
    return joined.select(
        *cards.columns, content.alias("content"), source.alias("content_source")
    )


def explode_cards(parsed: DataFrame) -> DataFrame:
    """Return the cards of parsed pages as ``(fetch_id, crawl_at, site_section, url, card_no, title, uri)``."""
    fetch_cols = ["fetch_id", "crawl_at", "site_section", "url"]
    cards = parsed.select(*fetch_cols, F.posexplode("cards").alias("position", "card"))
    return cards.select(
        *fetch_cols, (F.col("position") + 1).alias("card_no"), "card.title", "card.uri"
    )


def _normalize_title(title: Column, rules: Sequence[SectionRule]) -> Column:
    """Format a card's title using its section's rule: join text lines into one and keep attribute values verbatim."""

    def format_title(rule: SectionRule) -> Column:
        if rule.title_attributes:
            return F.concat(title, F.lit(rule.title_suffix))
        return flatten_text(
            title, rule.title_separator, collapse=False, suffix=rule.title_suffix
        )

    return F.coalesce(
        *[
            F.when(F.col("site_section") == rule.section, format_title(rule))
            for rule in rules
        ],
        title,
    )


def _extract_page_fields(
    rules: dict[str, SectionRule], kind: str, section: str, url: str, html: str | None
) -> dict:
    page = ParsedPage(html or "")
    rule = rules.get(section)
    if kind == LISTING and rule:
        return {
            "cards": [
                _parse_card(page, card, rule, url)
                for card in page.find_all(rule.card, page.root)
            ]
        }
    if kind == DETAIL:
        # Cards from any section may link to this page, and the card's rule determines which link to follow.
        link_selectors = {
            r.section: r.external_link for r in rules.values() if r.external_link
        }
        links = [
            (name, _resolve_link(url, page.find(selector)))
            for name, selector in link_selectors.items()
        ]
        return {
            "description": _text(page, rule and page.find(*rule.description)),
            "external_links": links,
        }
    return {"description": _text(page, page.find(_BODY))} if kind == EXTERNAL else {}


def _parse_card(page: ParsedPage, card: Element, rule: SectionRule, url: str) -> dict:
    title_element = page.find(*rule.title_element, within=card)
    if rule.title_attributes:
        attributes = title_element.attributes if title_element else {}
        title = rule.title_separator.join(
            attributes.get(name, "") for name in rule.title_attributes
        )
    else:
        title = _text(page, title_element) or ""
    link = (
        card.parent
        if rule.link_on_parent
        else page.find(*rule.link_element, within=card)
    )
    return {"title": title, "uri": _resolve_link(url, link)}


def _text(page: ParsedPage, element: Element | None) -> str | None:
    return ("\n".join(page.lines(element)) or None) if element else None


def _resolve_link(url: str, link: Element | None) -> str | None:
    href = link.attributes.get("href") if link else None
    if href is None:
        return None
    try:
        return urljoin(url, href.strip())
    except ValueError:
        return href
