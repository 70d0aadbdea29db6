"""Tables that are brought up to date part by part: list histories and editions of the counts.

All pages and counts are made up for these tests.
"""

import datetime as dt
import os
import random

from natalis.plans import editions, scraping
from natalis.sources.parted import PartedTable, spread
from natalis.streaming.latest_pages import PAGE_SCHEMA
from natalis.streaming.name_lists import listings_table, run_name_lists
from natalis.sources.tables import NATIONAL_SCHEMA

DAY = dt.datetime(2022, 1, 1)


def page(page_id, url, day, names, category="latin", status=200, late=0):
    items = "".join(f'<li><a href="/x">{name}</a></li>' for name in names or [])
    html = None if names is None else f'<html><ul class="prenoms" data-origine="{category}">{items}</ul></html>'
    return page_id, "s", url, DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=day + late), status, html


def test_parts_change_alone_and_together(spark, scratch_dir):
    table = PartedTable(spark, scratch_dir, "k string, v int", spread(8, "k"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k string, v int")
    read = lambda: sorted(tuple(r) for r in table.rows().collect())
    assert read() == []
    first = rows(("a", 1), ("b", 2), ("c", 3), ("c", 3))
    table.replace(range(8), first)
    assert read() == [("a", 1), ("b", 2), ("c", 3), ("c", 3)]
    part = table.parts_of(rows(("b", 0)))
    table.replace(part, table.rows(part).where("k <> 'b'"))
    assert read() == [("a", 1), ("c", 3), ("c", 3)]
    # A write that did not reach the log is not seen.
    rows(("z", 9)).withColumn("_part", table.part).write.partitionBy("_part").parquet(f"{scratch_dir}/data/_commit=9-x")
    assert len(read()) == 3
    assert table.log().count() == 9


def plain_history(pages):
    """Listing history by going through all pages at once."""
    good = sorted((p for p in pages if p[5] == 200 and p[6] is not None), key=lambda p: (p[3], p[0]))
    current = {p[2]: p[0] for p in good}
    out = {}
    for page_id, _, url, fetched, _, _, html in good:
        if "<ul" in html:
            for name in {x.split("</a>")[0] for x in html.split('"/x">')[1:]}:
                first = out.get((url, name), (None, fetched))[1]
                out[url, name] = (html.split('"')[3], first, fetched, current[url] == page_id)
    return {(*key, *value) for key, value in out.items()}


def test_streamed_lists_keep_their_history(spark, scratch_dir):
    rng = random.Random(4)
    pages = [page(i, f"u{rng.randrange(9)}", rng.randrange(40), rng.choice([None, [], rng.sample("ABCDEFG", 3)]),
                  rng.choice(["latin", "greek"]), rng.choice([200, 200, 200, 503]), rng.randrange(9)) for i in range(60)]
    folders = [os.path.join(scratch_dir, name) for name in ("landing", "lists", "aside", "checkpoint")]
    land = lambda rows: spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
    read = lambda: {tuple(r) for r in run_name_lists(spark, *folders).select(
        "url", "name", "category", "first_listed_at", "last_listed_at", "is_current").collect()}
    for i in range(0, 50, 25):
        land(pages[i:i + 25])
    assert read() == plain_history(pages[:50])
    commits = listings_table(spark, folders[1]).log()
    before = commits.count()
    assert read() == plain_history(pages[:50]) and commits.count() == before  # nothing is processed twice
    land(pages[50:])  # some of them fetched before pages that are stored already
    assert read() == plain_history(pages)
    aside = spark.read.parquet(folders[2]).collect()
    assert sorted(r.page_id for r in aside) == [p[0] for p in pages if p[5] != 200 or p[6] is None]
    assert all(r.reason for r in aside)


def test_a_new_fetch_replaces_only_its_own_list(spark, scratch_dir):
    lists = scraping.stored_lists(spark, scratch_dir)
    update = lambda *rows: scraping.update_name_lists(spark.createDataFrame(rows, PAGE_SCHEMA), lists)
    read = lambda: sorted((r.url, r.page_id, r.name) for r in lists.rows().where("name IS NOT NULL").collect())
    old = page(1, "u", 1, ["Ana", "Ana", "Bo"]), page(2, "v", 1, ["Cid"]), page(3, "w", 5, ["Dan"])
    update(*old)
    update(*old, page(4, "u", 3, ["Eva"]), page(5, "w", 2, ["Late"]), page(6, "v", 9, None))
    assert read() == [("u", 4, "Eva"), ("v", 2, "Cid"), ("w", 3, "Dan")]
    commits = lists.log().count()
    update(*old)
    assert lists.log().count() == commits
    update(page(7, "v", 10, []))  # a later page without names empties the list
    assert read() == [("u", 4, "Eva"), ("w", 3, "Dan")]


def test_editions_apply_once_and_list_their_changes(spark, scratch_dir):
    counts = editions.counts_table(spark, scratch_dir)
    edition = lambda *rows: spark.createDataFrame(rows, NATIONAL_SCHEMA)
    first = edition(("1", "A", "1900", 5), ("1", "A", "1900", 5), ("2", None, "XXXX", None), ("2", "B", None, 7))
    second = edition(("1", "A", "1900", 9), ("2", None, "XXXX", 0), ("1", None, "XXXX", 3))
    assert {r.status for r in editions.apply_edition(first, counts).collect()} == {"added"}
    changes = {tuple(r) for r in editions.apply_edition(second, counts).collect()}
    assert changes == {("1", "A", "1900", "revised", 10, 9), ("2", "B", None, "withdrawn", 7, None),
                       ("1", None, "XXXX", "added", None, 3)}
    expected = {tuple(r) for r in editions.count_cells(second).collect()}
    assert {tuple(r) for r in counts.rows().collect()} == expected
    commits = counts.log().count()
    assert editions.apply_edition(second, counts).count() == 0 and counts.log().count() == commits
