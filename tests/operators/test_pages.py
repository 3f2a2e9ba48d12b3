"""Tests for page parsing, documents, embeddings and the catalog, using synthetic pages with intentional defects."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsemill.declarations import PORTAL_RULES
from pulsemill.functions.html import ParsedPage, Selector
from pulsemill.operators import catalog, pages
from pulsemill.operators.embedding import Encoder, embed_text
from tests.helpers.portal import SITE, detail, make_fetch, listing
from tests.helpers.shuffles import count_arrow_udf_rows, get_shuffle_columns
from tests.helpers.tables import (
    assert_same_rows,
    at,
    evaluate,
    create_df,
    collect_tuples,
)


def create_fetches_df(spark, fetches):
    return create_df(
        spark, pages.FETCH_SCHEMA, [tuple(row.values()) for row in fetches]
    )


def build_documents_from_fetches(spark, fetches):
    return pages.build_documents(
        pages.parse_pages(create_fetches_df(spark, fetches), PORTAL_RULES), PORTAL_RULES
    )


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<DIV CLASS=x>a<b>b</b>\n c&nbsp;&nbsp;&lt;d&#37;<BR>e<br/></DIV>f",
            ["ab c <d%", "e"],
        ),
        ("<div class='w x'><ul><li>a<li>b</ul>c<p>d</div>e", ["a", "b", "c", "d"]),
        (
            '<div class="x">a<script>"</div>"</script><style>p {}</style><!-- <p> -->b</div>',
            ["ab"],
        ),
        (
            '<div class="x"><div>a</div>b</span>c<span><p>d</span>e',
            ["a", "bc", "d", "e"],
        ),
        (
            '<p class="X">a</p><p class="x-1">b</p><p class="x">c</p><p class="x">d</p>',
            ["c"],
        ),
        ('<![broken]><div class="x">a<![if b]>c</div>', ["ac"]),
        ('<div class="x">' + "<i>" * 5000 + "deep</div>", ["deep"]),
        (
            f'<div class="x">a&#{"9" * 5000};<p title="&#{"9" * 5000};">&#{"0" * 5000}98;<p>c',
            ["a\ufffd", "b", "c"],
        ),
    ],
    ids=[
        "spaces",
        "unclosed",
        "hidden",
        "stray",
        "look-alikes",
        "marked",
        "deep",
        "overlong",
    ],
)
def test_extracts_visible_lines(html, lines):
    page = ParsedPage(html)
    assert page.lines(page.find(Selector("x"))) == lines


def test_extract_links_applies_section_specific_card_rules(spark):
    listings = {
        "partners": '<a href="../p"><p class="partner-title">A<br>B</a><p class="partner-title">',
        "offers": '<p class="offer-item"><i class="offer-head" title="A&amp;B"></i><a class="offer-link" href="?q"></p>'
        '<p class="offer-item"></p><a class="offer-link" href="outside">',
        "gifts": '<a class="gift-card tile" href="//o.test/">A<br>B</a><a class="gift-card tile new">C</a>',
        "coupons": '<!-- <a class="coupon-card">Z</a> --><a class="x coupon-card" href="http://[">A<br>5</a>',
        "unknown": '<a class="coupon-card">A</a>',
    }
    fetches = [
        make_fetch(n, "listing", "a/b", html, section)
        for n, (section, html) in enumerate(listings.items())
    ]
    links_df = pages.extract_links(
        create_fetches_df(spark, [*fetches, make_fetch(9, "listing", "c", None)]),
        PORTAL_RULES,
    )
    expected = [
        (0, 1, "A B", f"{SITE}/p"),
        (0, 2, "", None),
        (1, 1, "A&B - ", f"{SITE}/a/b?q"),
        (1, 2, " - ", None),
    ]
    expected += [(2, 1, "A - B", "https://o.test/"), (3, 1, "A - 5 points", "http://[")]
    assert_same_rows(links_df.select("fetch_id", "card_no", "title", "uri"), expected)


def test_content_falls_back_to_external_site_then_title(spark, nothing_fits_broadcast):
    fetches = [
        listing(1, "replaced"),
        listing(
            2,
            "own",
            "own",
            "own",
            "own",
            "outside",
            "dead",
            "bare",
            "failed",
            "other-crawl",
        ),
        detail(3, "own", "About", site="https://shop.test/"),
        detail(4, "outside", " ", site="https://shop.test/"),
        detail(5, "dead", site="https://gone.test/"),
        detail(6, "bare"),
        detail(7, "failed", "Before"),
        make_fetch(8, "detail", "failed", None),
        detail(9, "other-crawl", "Later", crawl=1),
        make_fetch(
            10, "external", "https://shop.test/", "<title>Head</title><body>Shop<p>text"
        ),
        make_fetch(
            11,
            "listing",
            "gifts",
            '<a class="gift-card tile" href="own">G</a>',
            "gifts",
        ),
        make_fetch(
            12,
            "listing",
            "coupons",
            '<a class="coupon-card" href="outside">C</a>',
            "coupons",
        ),
    ]
    expected = [("own", "About", "description")] * 4 + [("G", "G About", "description")]
    expected += [("outside", "Shop text", "external"), ("dead", "", "external")]
    expected += [
        (title, title, "title")
        for title in ("bare", "failed", "other-crawl", "C points")
    ]
    assert_same_rows(
        build_documents_from_fetches(spark, fetches).select(
            "title", "content", "content_source"
        ),
        expected,
    )


def test_catalog_deduplicates_titles_keeping_last_by_crawl_then_section(spark):
    gifts_html = '<a class="gift-card tile" href="1">A</a><a class="gift-card tile">A</a><a class="gift-card tile">B</a>'
    fetches = [
        listing(1, "B", crawl=1),
        make_fetch(2, "listing", "gifts", gifts_html, "gifts"),
        listing(3, "A", "a"),
    ]
    entries_df = catalog.build_catalog_entries(
        build_documents_from_fetches(spark, fetches), PORTAL_RULES
    )
    expected = [
        ("A", None, at(0)),
        ("a", f"{SITE}/a", at(0)),
        ("B", f"{SITE}/B", at(3600)),
    ]
    assert_same_rows(entries_df.select("title", "uri", "written_at"), expected)


def test_upsert_embeds_only_inserted_and_updated_documents(spark):
    existing_df = create_df(
        spark,
        catalog.CATALOG_SCHEMA,
        [(key, "t", "u", "c", at(0), None, [9.0]) for key in "ab"],
    )
    entries_df = create_df(
        spark, catalog.ENTRY_SCHEMA, [(key, "new", None, "", at(1)) for key in "bc"]
    )
    length_encoder = Encoder(
        "length", lambda: lambda texts: [[len(text)] for text in texts]
    )
    merged_df = catalog.upsert_documents(existing_df, entries_df, length_encoder)
    assert sorted(collect_tuples(merged_df)) == [
        ("a", "t", "u", "c", at(0), None, [9.0], "kept"),
        ("b", "new", None, "", at(1), "length", [4.0], "updated"),
        ("c", "new", None, "", at(1), "length", [4.0], "inserted"),
    ]


def test_upsert_shuffles_only_existing_documents_and_keys(spark, shuffles):
    existing_df = create_df(
        spark, catalog.CATALOG_SCHEMA, [("a", "t", "u", "c", at(0), None, [9.0])]
    )
    entries_df = catalog.build_catalog_entries(
        build_documents_from_fetches(spark, [listing(1, "A", "B")]), PORTAL_RULES
    )
    shuffles.clear()
    merged_df = catalog.upsert_documents(existing_df, entries_df)
    shuffled_cols = [schema.names for schema in shuffles] + get_shuffle_columns(
        merged_df
    )
    assert shuffled_cols == [
        *get_shuffle_columns(entries_df),
        ["doc_key", "action"],
        existing_df.columns,
        ["doc_key"],
    ]


def test_upsert_skips_encoder_for_unchanged_documents(spark):
    rows = [(str(key), "t", None, "c", at(0), "other", [9.0]) for key in range(20)]
    existing_df = create_df(spark, catalog.CATALOG_SCHEMA, rows)
    entries_df = create_df(
        spark, catalog.ENTRY_SCHEMA, [("0", "new", None, "text", at(1))]
    )
    unchanged_rows = [(*row, "kept") for row in rows]
    strict_encoder = Encoder(
        "one", lambda: lambda texts: [{"new text": [1.0]}[text] for text in texts]
    )
    updated_row = ("0", "new", None, "text", at(1), "one", [1.0], "updated")
    assert_same_rows(
        catalog.upsert_documents(existing_df, entries_df, strict_encoder),
        [updated_row, *unchanged_rows[1:]],
    )
    assert (
        count_arrow_udf_rows(
            catalog.upsert_documents(existing_df, entries_df, strict_encoder)
        )
        == 1
    )
    failing_encoder = Encoder("unloadable", lambda: 1 / 0)
    assert_same_rows(
        catalog.upsert_documents(existing_df, entries_df.limit(0), failing_encoder),
        unchanged_rows,
    )


def test_upsert_handles_null_keys_duplicate_keys_and_null_text(spark):
    nulls = (None,) * 4
    existing = [
        (None, *nulls, "other", [9.0]),
        ("bare", *nulls, None, None),
        *[("twice", *nulls, None, [])] * 2,
    ]
    entries = [
        (None, *nulls),
        ("twice", "t", None, None, at(1)),
        *[("new", "", None, "", at(1))] * 2,
    ]
    length_encoder = Encoder(
        "length", lambda: lambda texts: [[len(text)] for text in texts]
    )
    merged_df = catalog.upsert_documents(
        create_df(spark, catalog.CATALOG_SCHEMA, existing),
        create_df(spark, catalog.ENTRY_SCHEMA, entries),
        length_encoder,
    )
    expected = [
        (*existing[0], "kept"),
        (*existing[1], "kept"),
        (*entries[0], "length", [0.0], "inserted"),
    ]
    expected += [
        (*entries[1], "length", [1.0], "updated"),
        (*entries[2], "length", [1.0], "inserted"),
    ] * 2
    assert_same_rows(merged_df, expected)


def test_default_encoder_reflects_word_overlap_without_truncation(spark):
    texts = [
        "Кофе and tea",
        "TEA, кофе and!",
        "coffee or juice",
        "🎁 _",
        "filler " * 50_000,
        "filler " * 50_000 + "end",
    ]
    baseline, reordered, unrelated, no_tokens, long, long_with_suffix = map(
        np.array, evaluate(spark, "string", texts, embed_text([F.col("x")]))
    )
    assert baseline @ reordered == pytest.approx(1)
    assert abs(baseline @ unrelated) < 0.2
    assert not no_tokens.any()
    assert not np.allclose(long, long_with_suffix)
