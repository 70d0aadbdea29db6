"""An upsert table kept as a change log of micro-batches.

A streaming aggregation in update mode emits, per micro-batch, the new full
value of every key that changed.  Each batch is written to its own partition
``batch_id=N``; writing a batch again (after a restart replays it) replaces
that partition, so nothing is counted twice.  The current table is the row of
the highest batch for each key, which a partial aggregate (``max_by``) reads
without gathering a key's history in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def batch_writer(path: str):
    """A ``foreachBatch`` function that stores each micro-batch idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
    return write


def current_view(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value of each key over all stored batches."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
