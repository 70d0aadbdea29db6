"""Extraction of list items from stored HTML pages with regular expressions.

The pages are generated listings with regular markup (one ``<ul>`` per list,
one anchor per item), which regular expressions read reliably; everything is
a built-in JVM expression except decoding HTML entities, which only decodes
the few item texts that contain '&'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions.text import decode_entities_in, trim_space


def list_block(html: Column, list_class: str) -> Column:
    """Text after ``<ul class="list_class"`` up to the next ``</ul>`` or the end of a cut page.

    Plain substring search, no regular expression: pages can be large.  A
    page without the list gives NULL.
    """
    opening = f'<ul class="{list_class}"'
    after = F.substring_index(html, opening, -1)
    return F.when(html.contains(opening), F.substring_index(after, "</ul>", 1))


def list_attribute(html: Column, list_class: str, attribute: str) -> Column:
    return F.regexp_extract(html, rf'<ul class="{list_class}"[^>]*\b{attribute}="([^"]*)"', 1)


def anchor_items(block: Column) -> Column:
    """Texts of the anchors of complete list items.

    An item counts only up to its closing ``</li>``: on a page cut short, the
    last, unfinished item is not returned, even when its anchor closed.
    Possessive repeats (``*+``) read every character once.
    """
    return F.regexp_extract_all(block, F.lit(r"<li>\s*+<a\b[^>]*+>([^<]*+)</a>[^<]*+(?:<(?!/?li>)[^<]*+)*+</li>"), 1)


def list_names(pages: DataFrame, html: str, list_class: str, attribute: str, keep: list[str]) -> DataFrame:
    """One row per page: ``keep`` columns, ``category`` and ``names``, the items of the named list.

    Names are entity-decoded and trimmed; empty names are dropped.
    """
    with_list = pages.select(*keep,
                             list_attribute(F.col(html), list_class, attribute).alias("category"),
                             anchor_items(list_block(F.col(html), list_class)).alias("_items"))
    # Decoding, trimming and dropping empty names happen inside each page's
    # array, so no row filter refers to the Python helper (the optimizer
    # would copy it into the filter and run it twice).
    names = F.filter(F.transform(decode_entities_in(F.col("_items")), trim_space), lambda t: t != "")
    return with_list.select(*keep, "category", names.alias("names"))


def extract_items(pages: DataFrame, html: str, list_class: str, attribute: str,
                  keep: list[str]) -> DataFrame:
    """One row per item of the named list: ``keep`` columns, ``category`` and ``name``."""
    # explode_outer, since an inner explode makes the optimizer repeat the array
    # expression in a filter on its size; a page without items gives one NULL row.
    items = list_names(pages, html, list_class, attribute, keep).select(
        *keep, "category", F.explode_outer("names").alias("name"))
    return items.where(F.col("name").isNotNull())


def items_and_page(pages: DataFrame, html: str, list_class: str, attribute: str, keep: list[str]) -> DataFrame:
    """Like :func:`extract_items`, with one more row per page whose ``name`` is NULL."""
    names = F.concat(F.coalesce("names", F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    return list_names(pages, html, list_class, attribute, keep).select(
        *keep, "category", F.explode(names).alias("name"))
