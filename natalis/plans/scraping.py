"""Name lists by origin from stored list pages.

Pages are fetched repeatedly; each url's *current* version is its successful
fetch (status 200 with a body) that was fetched last, ties going to the larger
page id, whatever order the fetches were stored in.  From that page the list
``<ul class="prenoms" data-origine="...">`` gives a category and its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import category_label, name_key
from natalis.operators.html_lists import extract_items, items_and_page
from natalis.operators.latest import latest_per_key
from natalis.plans.classification import build_name_lookup
from natalis.session import checkpoint_dir, run_path, store
from natalis.sources.parted import PartedTable, spread
from natalis.sources.tables import list_pages

LIST_CLASS = "prenoms"
CATEGORY_ATTRIBUTE = "data-origine"
LIST_PARTS = 32  # of a stored table; more keep the parts of a very large one small


def is_successful(df: DataFrame):
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def current_pages(pages: DataFrame) -> DataFrame:
    """Current version of each url: ``url, page_id, site, fetched_at, html``."""
    return latest_per_key(pages, "url", ["fetched_at", "page_id"], ["page_id", "site", "fetched_at", "html"],
                          where=is_successful(pages))


def name_lists(pages: DataFrame) -> DataFrame:
    """``url, page_id, category, name``: one row per url and distinct name of its current list."""
    items = extract_items(current_pages(pages), "html", LIST_CLASS, CATEGORY_ATTRIBUTE, ["url", "page_id"])
    return items.dropDuplicates(["url", "name"]).select("url", "page_id", "category", "name")


def quarantined_fetches(pages: DataFrame) -> DataFrame:
    """Fetches set aside, with the reason: a failed status or a missing body."""
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_status "), F.col("http_status").cast("string")))
              .when(F.col("html").isNull(), F.lit("empty body")))
    return (pages.select("page_id", "site", "url", "fetched_at", "stored_at", "http_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def stored_lists(spark: SparkSession, table_dir: str, n_parts: int = LIST_PARTS) -> PartedTable:
    """The table that keeps each url's current list; a row without a name stands for the page itself."""
    return PartedTable(spark, table_dir, "url string, page_id bigint, fetched_at timestamp, category string, name string",
                       spread(n_parts, "url"))


def update_name_lists(pages: DataFrame, lists: PartedTable) -> None:
    """Replace the stored lists of the urls that ``pages`` holds a later successful fetch of.

    Only those pages are extracted.  A fetch replaces an earlier one whenever it
    was stored, and a rerun finds nothing to do.
    """
    checkpoint_dir(pages.sparkSession)
    newest = pages.where(is_successful(pages)).groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("new"))
    seen = lists.rows().where("name IS NULL").select("url", F.struct("fetched_at", "page_id").alias("old"))
    later = (newest.join(seen, "url", "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
             .select("url", "new.*").checkpoint())
    fetched = pages.where(is_successful(pages)).join(later, ["url", "page_id", "fetched_at"], "left_semi")
    rows = items_and_page(fetched, "html", LIST_CLASS, CATEGORY_ATTRIBUTE, ["url", "page_id", "fetched_at"])
    parts = lists.parts_of(later)
    kept = lists.rows(parts).join(later, "url", "left_anti")
    lists.replace(parts, kept.unionByName(rows.dropDuplicates(["url", "name"])))


def extract_name_lists(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current name lists of every url: ``url, page_id, category, name``.

    ``table_dir`` holds the lists stored so far, which are brought up to date;
    without it a new table is made.  Failed and empty fetches are set aside with
    their reason.
    """
    pages = list_pages(spark, data_dir)
    store(quarantined_fetches(pages), "list_fetch_quarantine")
    lists = stored_lists(spark, table_dir or run_path(spark, "name_lists"))
    update_name_lists(pages, lists)
    return lists.rows().where("name IS NOT NULL").select("url", "page_id", "category", "name")


def scrape_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: fetches, failures, urls, current urls, extracted names and cut pages."""
    pages = list_pages(spark, data_dir)
    fetches = pages.groupBy("site").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
        F.count_if(~F.coalesce(is_successful(pages), F.lit(False))).cast("bigint").alias("n_failed"),
        F.count_distinct("url").cast("bigint").alias("n_urls"),
    )
    current = current_pages(pages)
    cur = current.groupBy("site").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_current"),
        F.count_if(~F.col("html").contains("</html>")).cast("bigint").alias("n_truncated"),
    )
    names = (name_lists(pages).join(current.select("url", "site"), "url", "inner")
             .groupBy("site").agg(F.count(F.lit(1)).cast("bigint").alias("n_names")))
    out = fetches.join(cur, "site", "left").join(names, "site", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("site", "n_fetches", "n_failed", "n_urls",
                      F.coalesce("n_current", zero).alias("n_current"),
                      F.coalesce("n_names", zero).alias("n_names"),
                      F.coalesce("n_truncated", zero).alias("n_truncated"))


def lists_vs_sheet_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin given by the scraped lists against the one in the sheet, per name key."""
    lists = name_lists(list_pages(spark, data_dir))
    list_side = (lists.select(name_key("name").alias("name_key"), category_label("category").alias("c"))
                 .groupBy("name_key").agg(F.min("c").alias("_lo"), F.max("c").alias("_hi"))
                 .select("name_key", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
                         .otherwise(F.lit("multiple")).alias("list_category")))
    sheet_side = build_name_lookup(spark, data_dir).select("name_key", F.col("category").alias("sheet_category"))
    both = list_side.join(sheet_side, "name_key", "full_outer")
    status = (F.when(F.col("list_category").isNull(), F.lit("sheet_only"))
              .when(F.col("sheet_category").isNull(), F.lit("list_only"))
              .when(F.col("list_category") == F.col("sheet_category"), F.lit("agree"))
              .otherwise(F.lit("differ")))
    return both.select("name_key", "list_category", "sheet_category", status.alias("status"))
