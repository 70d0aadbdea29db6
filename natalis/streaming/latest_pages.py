"""Current successful version of every url from a stream of fetched pages.

The state per url is an aggregate that does not depend on arrival order: the
successful fetch with the largest (fetched_at, page_id) and the number of
fetches.  A fetch stored days late therefore replaces an older version only
if it was fetched later.  Failed fetches are also written, with their status,
to a quarantine folder by a second query with its own checkpoint; both sinks
are exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.streaming.changelog import batch_writer, current_view

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])


def _successful() -> F.Column:
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def latest_pages_stream(pages: DataFrame) -> DataFrame:
    ok = _successful()
    version = F.when(ok, F.struct("page_id", "fetched_at"))
    order = F.when(ok, F.struct("fetched_at", "page_id"))
    return pages.groupBy("url").agg(
        F.max_by(version, order).alias("current"),
        F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
    ).select("url", F.col("current.page_id").alias("page_id"), F.col("current.fetched_at").alias("fetched_at"),
             "n_fetches")


def run_latest_pages(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                     checkpoint: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Process every page file now in ``source_dir``; return one row per url with a successful fetch."""
    def source():
        return (spark.readStream.schema(PAGE_SCHEMA)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_dir))

    versions = (latest_pages_stream(source())
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{checkpoint}/versions")
                .foreachBatch(batch_writer(table_dir))
                .trigger(availableNow=True)
                .start())
    failed = (source().where(~F.coalesce(_successful(), F.lit(False)))
              .select("page_id", "site", "url", "fetched_at", "stored_at", "http_status")
              .writeStream.format("parquet")
              .option("path", quarantine_dir)
              .option("checkpointLocation", f"{checkpoint}/quarantine")
              .trigger(availableNow=True)
              .start())
    versions.awaitTermination()
    failed.awaitTermination()
    current = current_view(spark, table_dir, ["url"], ["page_id", "fetched_at", "n_fetches"])
    return current.where(F.col("page_id").isNotNull())
