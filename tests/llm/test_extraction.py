"""Tests for leaf block parsing, LSTM gradients and main text extraction on held-out pages. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulsemill.llm.extraction.blocks import extract_leaf_blocks
from pulsemill.llm.extraction.layouts import SyntheticLayout
from pulsemill.llm.extraction.lstm import SequenceLabeller, train_labeller
from pulsemill.llm.extraction.main_text import (
    extract_main_text,
    fit_block_labeller,
    main_texts,
)
from pulsemill.llm.queries import page_main_text
from pulsemill.sources.tables import load_table
from tests.helpers.tables import records, read_parquet_records, create_df
from tests.llm.corpus import VOCABULARY, generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE = [
    "Bridge reopens after repairs",
    "The old stone bridge opened again on Monday, four months after a flood had torn away one of its piers.",
    "Cheers.",
    "Engineers said that the new pier rests on rock & should outlast the rest, which dates from 1788.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(
    *map(html.escape, ARTICLE)
)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "World", "Sport")
    )
    + "</ul>"
)
COMMENT_HTML = "<p>I cross it every day and I must say that the detour was the worst part of my year so far.</p>"
COOKIE_NOTICE = (
    "We use cookies to make this site work, and by reading on you agree to all of them."
)
PAGES = {
    "tags": f"<header><h1>Valley News</h1>{NAV_LINKS_HTML}</header><dialog open>{COOKIE_NOTICE}</dialog><main><article>{ARTICLE_HTML}"
    f'<footer>Filed under roads</footer></article><section id="comments"><h2>1 comment</h2><article>{COMMENT_HTML}</article>'
    f"</section><form><p>Get our letter every week.</p><button>Join</button></form></main><aside>{COMMENT_HTML}</aside>"
    "<footer><p>© Valley News. All rights reserved.</p></footer>",
    "classes": f'<body class="has-sidebar"><div class="cookieBar">{COOKIE_NOTICE}</div><div id="top-menu">{NAV_LINKS_HTML}</div>'
    f'<div class="post tag-social">{ARTICLE_HTML}<div class="ad-slot">Buy two boots and pay for one.</div></div>'
    f'<div class="comments">{COMMENT_HTML}{COMMENT_HTML}</div><div class="sidebar"><h3>Most read</h3>{NAV_LINKS_HTML}</div>',
    "unnamed": f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3"><h3>Most read</h3>{NAV_LINKS_HTML}'
    '</div><div class="x4">© Valley News</div>',
    "in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div><div id=footer>© Valley News</div></form>",
}


@pytest.fixture(scope="module")
def labeller(spark, small_data_dir):
    return fit_block_labeller(load_table(spark, small_data_dir, "pages"))


def marked_article(page):
    fragments = re.split(
        "</?(?:p|h1)>",
        "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL)),
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", x)).split())
                for x in fragments
            ),
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<title>T</title><P>a<b>b\n c<br>d<p>&lt;e&gt;&nbsp;&#x41;<div>f</div>g",
            ["ab c d", "<e> A", "f", "g"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x -->a<span hidden><p>b</p></span>c',
            ["ac"],
        ),
        (
            '<ul><li>a<li title="1>0">b</ul></div><select><option>x</select><svg/>1 < 2',
            ["a", "b", "1 < 2"],
        ),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + "; end", ["deep \ufffd end"]),
    ],
    ids=["spaces", "unseen", "loose", "deep"],
)
def test_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = SequenceLabeller.untrained(3, 4, 2, rng)
    model = SequenceLabeller(
        *(5.0 * param.astype(float) for param in vars(untrained).values())
    )
    vectors = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.random(9) < 0.5

    def compute_loss():
        logits = model.logits(model.embed(vectors), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in vars(model.gradients(vectors, lengths, labels)).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            vars(model)[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_labeller_uses_bidirectional_context():
    def make_span_example(start, end):
        vectors = np.zeros((12, 2), np.float32)
        vectors[start, 0] = vectors[end, 1] = 5
        return vectors, (start <= np.arange(12)) & (np.arange(12) <= end)

    unclosed_span = make_span_example(2, 9)[0] * np.float32([1, 0]), np.zeros(12, bool)
    sequences = [
        make_span_example(start, end) for end in range(12) for start in range(end)
    ]
    model = train_labeller([*sequences, *[unclosed_span] * 20], steps=200, seed=0)
    for vectors, labels in (make_span_example(2, 9), unclosed_span):
        assert (
            model.logits(model.embed(vectors), np.array([12])) > 0
        ).tolist() == labels.tolist()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_handwritten_pages(labeller, name):
    assert main_texts(pa.array([PAGES[name]]), labeller) == ["\n\n".join(ARTICLE)]


def test_held_out_accuracy(labeller, data_dir):
    pages = [row["html"] or "" for row in read_parquet_records(data_dir, "pages")]
    assert main_texts(pa.array(pages), labeller) == list(map(marked_article, pages))

    articles = (
        [
            generate_text(5 + 7 * (n + i) % 60, f"{n} {i}") + "."
            for i in range(1 + n % 9)
        ]
        for n in range(300)
    )
    layouts = [
        SyntheticLayout(article, VOCABULARY, Random(f"held out {n}"))
        for n, article in enumerate(articles)
    ]
    extracted = main_texts(pa.array([layout.html for layout in layouts]), labeller)
    assert (
        np.mean(
            [
                text == layout.main_text
                for text, layout in zip(extracted, layouts, strict=True)
            ]
        )
        > 0.9
    )


def test_handles_edge_case_rows_and_very_long_page(spark, labeller):
    paragraphs = [f"Paragraph {number} of a very long story." for number in range(6000)]
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>The end</footer>"
    rows = [
        (None, None),
        (1, ""),
        (2, "<p> </p>"),
        (3, PAGES["tags"]),
        (3, PAGES["tags"]),
        (4, long_page),
    ]
    pages = with_clashing_columns(create_df(spark, PAGE_SCHEMA, rows), "text")
    expected = ["", "", "", *["\n\n".join(ARTICLE)] * 2, "\n\n".join(paragraphs)]
    assert [
        row["text"] for row in records(extract_main_text(pages, labeller))
    ] == expected


def test_training_and_extraction_handle_empty_table(spark):
    pages = create_df(spark, PAGE_SCHEMA, [])
    assert (
        extract_main_text(
            pages, fit_block_labeller(pages, n_layouts=5, steps=2)
        ).count()
        == 0
    )


def test_page_main_text_query_extracts_every_article(spark, small_data_dir):
    expected = {
        row["page_id"]: marked_article(row["html"])
        for row in read_parquet_records(small_data_dir, "pages")
    }
    rows = records(page_main_text(spark, small_data_dir))
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
