"""Reducing a hand-kept lookup to one value per key and attaching it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.operators.one_per_key import join_one_per_key

CONFLICT = "multiple"
MISSING = "unclassified"


def reduce_lookup(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """One row per key: the value if all rows agree, else 'multiple'; and ``n_rows``.

    Rows with a NULL value, a NULL key or an empty key are ignored.
    """
    rows = df.select(key.alias("name_key"), value.alias("category"))
    rows = rows.where(F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("category").isNotNull())
    agg = rows.groupBy("name_key").agg(
        F.min("category").alias("_lo"), F.max("category").alias("_hi"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return agg.select("name_key",
                      F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit(CONFLICT)).alias("category"),
                      "n_rows")


def conflicting_keys(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Keys with two or more distinct values, listed sorted, with their row count."""
    rows = df.select(key.alias("name_key"), value.alias("category"))
    rows = rows.where(F.col("name_key").isNotNull() & (F.col("name_key") != "") & F.col("category").isNotNull())
    # Values per key are collected after a distinct, so a list holds at most
    # the number of distinct categories.
    per_value = rows.groupBy("name_key", "category").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_value.groupBy("name_key").agg(
        F.array_sort(F.collect_list("category")).alias("categories"),
        F.sum("_n").cast("bigint").alias("n_rows"))
    return agg.where(F.size("categories") >= 2)


def attach(df: DataFrame, key: Column, lookup: DataFrame, out: str = "category",
           carry: Sequence[str] = ()) -> DataFrame:
    """Left join of ``lookup`` (one row per ``name_key``) on ``key``; misses get 'unclassified'.

    ``carry`` names more columns of the lookup to add.  It has one row per key, so the row count of ``df`` is unchanged.
    Adaptive execution broadcasts the lookup when it is small and otherwise
    splits a key that holds many rows (such as a rare-names bucket).
    """
    keyed = df.withColumn("_key", key)
    table = lookup.select(F.col("name_key").alias("_key"), F.col("category").alias("_cat"), *carry)
    joined = join_one_per_key(keyed, table, "_key", "left")
    return joined.withColumn(out, F.coalesce(F.col("_cat"), F.lit(MISSING))).select(*df.columns, out, *carry)
