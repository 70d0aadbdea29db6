"""Name lists of every url, with when each name was listed, from a stream of fetched pages.

For each url and name the table keeps the first and the last successful fetch
that lists it, and for each url its last successful fetch.  These are minima and
maxima: they do not depend on the order or grouping of the fetches, and a batch
that is processed again after a stop changes nothing.  Each micro-batch rewrites
only the parts of the table that hold its urls, all in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators.html_lists import items_and_page
from natalis.plans.scraping import CATEGORY_ATTRIBUTE, LIST_CLASS, LIST_PARTS, is_successful, quarantined_fetches
from natalis.sources.parted import PartedTable, spread
from natalis.streaming.changelog import batch_writer
from natalis.streaming.latest_pages import PAGE_SCHEMA

LISTING_SCHEMA = ("url string, name string, first_listed_at timestamp, "
                  "last struct<fetched_at: timestamp, page_id: bigint, category: string>")


def listings_table(spark: SparkSession, table_dir: str, n_parts: int = LIST_PARTS) -> PartedTable:
    return PartedTable(spark, table_dir, LISTING_SCHEMA, spread(n_parts, "url"))


def listings(pages: DataFrame) -> DataFrame:
    """One row per item of every successful fetch, and one without a name for the fetch itself."""
    rows = items_and_page(pages.where(is_successful(pages)), "html", LIST_CLASS, CATEGORY_ATTRIBUTE,
                          ["url", "page_id", "fetched_at"])
    return rows.select("url", "name", F.col("fetched_at").alias("first_listed_at"),
                       F.struct("fetched_at", "page_id", "category").alias("last"))


def add_listings(pages: DataFrame, table: PartedTable) -> None:
    """Bring the stored listings of the urls in ``pages`` up to date."""
    parts = table.parts_of(pages.where(is_successful(pages)))
    merged = table.rows(parts).unionByName(listings(pages)).groupBy("url", "name").agg(
        F.min("first_listed_at").alias("first_listed_at"), F.max("last").alias("last"))
    table.replace(parts, merged)


def listing_history(table: PartedTable) -> DataFrame:
    """``url, name, category, first_listed_at, last_listed_at, is_current`` from the stored listings."""
    rows = table.rows()
    fetched = rows.where("name IS NULL").select("url", F.struct("last.fetched_at", "last.page_id").alias("current"))
    return rows.where("name IS NOT NULL").join(fetched, "url").select(
        "url", "name", F.col("last.category").alias("category"), "first_listed_at",
        F.col("last.fetched_at").alias("last_listed_at"),
        (F.struct("last.fetched_at", "last.page_id") == F.col("current")).alias("is_current"))


def run_name_lists(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Process every page file that is new in ``source_dir`` and return the listing history.

    The checkpoint records the files that were read, so a restart processes none
    twice.  Failed and empty fetches go to ``quarantine_dir`` with their reason.
    """
    set_aside = batch_writer(quarantine_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        set_aside(quarantined_fetches(batch), batch_id)
        add_listings(batch, listings_table(batch.sparkSession, table_dir))

    query = (spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source_dir)
             .writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return listing_history(listings_table(spark, table_dir))
