"""Running regional birth totals per year and department from arriving files.

Files of regional rows land in a folder in any order.  A streaming
aggregation keeps ``births`` and ``n_rows`` per year and department in the
state store; its checkpoint records which files were read, so a restart after
a stop counts no file twice.  Each micro-batch's changed totals are written to
a change log (see :mod:`natalis.streaming.changelog`).  Sums and counts do not
depend on the order or grouping of the files, so the final table equals the
same totals computed in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.sources.tables import REGIONAL_SCHEMA
from natalis.streaming.changelog import batch_writer, current_view

KEYS = ["annais", "dpt"]
VALUES = ["births", "n_rows"]


def regional_totals_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    rows = (spark.readStream.schema(REGIONAL_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))
    return rows.groupBy(*KEYS).agg(
        F.sum("nombre").cast("bigint").alias("births"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def run_regional_totals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Process every file now in ``source_dir`` and return the current totals table."""
    query = (regional_totals_stream(spark, source_dir, max_files_per_trigger)
             .writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(batch_writer(table_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_view(spark, table_dir, KEYS, VALUES)
