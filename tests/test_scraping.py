"""List-page jobs against a plain Python reading of the same pages."""

import html as htmllib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from natalis.operators.html_lists import anchor_items, list_block
from natalis.plans import scraping
from natalis.sources.tables import list_pages
from tests.conftest import data_dir

ITEM = re.compile(r"<li>\s*<a\b[^>]*>([^<]*)</a>((?:(?!<li>).)*?)</li>", re.S)
LIST = re.compile(r'<ul class="prenoms"([^>]*)>')


def brute_force_lists(rows):
    """Current version per url by a full scan, then its list items."""
    best = {}
    for r in rows:
        if r["http_status"] != 200 or r["html"] is None:
            continue
        key = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r)
    out = set()
    for url, (_, r) in best.items():
        page = r["html"]
        m = LIST.search(page)
        if not m:
            continue
        cat = re.search(r'data-origine="([^"]*)"', m.group(1))
        body = page[m.end():]
        end = body.find("</ul>")
        body = body if end < 0 else body[:end]
        for raw, _ in ITEM.findall(body):
            name = htmllib.unescape(raw).strip()
            if name:
                out.add((url, r["page_id"], cat.group(1) if cat else "", name))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_name_lists_match_brute_force(spark, dataset):
    pages = list_pages(spark, data_dir(dataset))
    expected = brute_force_lists([r.asDict() for r in pages.collect()])
    got = {tuple(r) for r in scraping.name_lists(pages).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_site_report_counts(spark, dataset):
    pages = list_pages(spark, data_dir(dataset))
    rows = [r.asDict() for r in pages.collect()]
    lists = brute_force_lists(rows)
    report = {r.site: r for r in scraping.scrape_site_report(spark, data_dir(dataset)).collect()}
    by_site = defaultdict(list)
    for r in rows:
        by_site[r["site"]].append(r)
    url_site = {r["url"]: r["site"] for r in rows}
    for site, rs in by_site.items():
        rep = report[site]
        assert rep.n_fetches == len(rs)
        assert rep.n_failed == sum(1 for r in rs if r["http_status"] != 200 or r["html"] is None)
        assert rep.n_urls == len({r["url"] for r in rs})
        assert rep.n_names == sum(1 for item in lists if url_site[item[0]] == site)


def test_late_fetch_replaces_only_older_versions(spark):
    import datetime as dt
    t0 = dt.datetime(2022, 1, 1)
    page = '<html><ul class="prenoms" data-origine="latin"><li><a href="/x">{}</a></li></ul></html>'
    rows = [
        (1, "s", "u", t0, t0, 200, page.format("Old")),
        (2, "s", "u", t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=9), 200, page.format("New")),
        (3, "s", "u", t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=10), 200, page.format("Mid")),
        (4, "s", "u", t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=11), 503, None),
    ]
    schema = "page_id bigint, site string, url string, fetched_at timestamp, stored_at timestamp, http_status int, html string"
    pages = spark.createDataFrame(rows, schema)
    got = scraping.name_lists(pages).collect()
    assert [(r.page_id, r.name) for r in got] == [(2, "New")]


def test_cut_item_is_not_returned(spark):
    import datetime as dt
    t0 = dt.datetime(2022, 1, 1)
    body = ('<html><ul class="prenoms" data-origine="greek"><li><a href="/1">&Eacute;lia</a> <span class="g">f</span></li>\n'
            '<li><a href="/2">  Theo </a></li>\n<li><a href="/4">Ana</a> <span class="g">f</sp')
    pages = spark.createDataFrame([(1, "s", "u", t0, t0, 200, body)],
                                  "page_id bigint, site string, url string, fetched_at timestamp, "
                                  "stored_at timestamp, http_status int, html string")
    got = sorted(r.name for r in scraping.name_lists(pages).collect())
    assert got == ["Theo", "Élia"]
    assert scraping.name_lists(pages).where(F.col("category") != "greek").count() == 0


def test_references_decode_and_blank_items_drop(spark):
    import datetime as dt
    t0 = dt.datetime(2022, 1, 1)
    # Made-up pages: one list with odd items, and one page without a list.
    body = ('<html><ul class="prenoms" data-origine="latin">'
            '<li><a href="/1">&#32;&nbsp;</a></li><li><a href="/2"></a></li>'
            '<li><a href="/3">Ma&#235;l</a></li><li><a href="/4">Lo&#xEF;c</a></li>'
            '<li><a href="/5">Zoé</a></li><li><a href="/6">R&amp;B</a></li></ul></html>')
    pages = spark.createDataFrame([(1, "s", "u1", t0, t0, 200, body), (2, "s", "u2", t0, t0, 200, "<html></html>")],
                                  "page_id bigint, site string, url string, fetched_at timestamp, "
                                  "stored_at timestamp, http_status int, html string")
    got = sorted((r.url, r.category, r.name) for r in scraping.name_lists(pages).collect())
    assert got == [("u1", "latin", n) for n in sorted(["Loïc", "Maël", "R&B", "Zoé"])]


def test_items_with_much_markup_after_their_name(spark):
    # A made-up page: the first item is closed after thousands of tags, the last one never.
    more = "<b>x</b> " * 20_000
    page = f'<ul class="prenoms"><li><a href="#">ANNA</a>{more}</li>\n<li ><li> <a>EVA</a></li><li><a>LEO</a>{more}'
    rows = spark.createDataFrame([(page,)], "html string")
    assert rows.select(anchor_items(list_block(rows.html, "prenoms"))).first()[0] == ["ANNA", "EVA"]
