"""Joins with a table that was grouped to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_one_per_key(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table`` on ``key``, where one key may hold most of ``rows``.

    Adaptive execution splits such a key only if both sides are shuffled for the
    join.  A table grouped by the key lies in its partitions already and would
    stay there, so the join also compares a hash of the key, which makes Spark
    shuffle it once more.  ``table`` is the smaller side, one row per key.
    """
    hashed = lambda side: side.withColumn("_key_hash", F.hash(key))
    return hashed(rows).join(hashed(table), [key, "_key_hash"], how).drop("_key_hash")
