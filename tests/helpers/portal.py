"""Builders for synthetic portal pages."""

from tests.helpers.tables import at

SITE = "https://portal.test"


def make_fetch(fetch_id, page_kind, path, html, section="partners", crawl=0):
    url = path if "://" in path else f"{SITE}/{path}"
    columns = ("fetch_id", "crawl_at", "site_section", "page_kind", "url", "html")
    return dict(
        zip(
            columns,
            (fetch_id, at(3600 * crawl), section, page_kind, url, html),
            strict=True,
        )
    )


def listing(fetch_id, *titles, crawl=0, path="list"):
    cards = "".join(
        f'<a href="/{title}"><b class="partner-title">{title}</b></a>'
        for title in titles
    )
    return make_fetch(fetch_id, "listing", path, cards, crawl=crawl)


def detail(fetch_id, title, description="", site=None, crawl=0):
    link = f'<a class="partner-site" href="{site}">site</a>' if site else ""
    return make_fetch(
        fetch_id,
        "detail",
        title,
        f'<div class="partner-about">{description}</div>{link}',
        crawl=crawl,
    )
