"""Stored tables whose parts are replaced on their own, any number of them in one step.

A table is a folder of commits.  Each commit holds new versions of some parts,
and a log says which commit holds a part now.  Readers follow the log, so they
see all new versions of a commit at once, when its one log file appears, and a
job that stops before that changes nothing.  Unchanged parts are not rewritten.
One job may write at a time; versions that are no longer current stay readable
and are yours to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = "number long, commit string, part int"


def spread(n_parts: int, *keys: str) -> Column:
    """A part number from 0 below ``n_parts`` that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_parts)).cast("int")


class PartedTable:
    """``part`` says which part a row belongs to; it must stay the same for the life of the table."""

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.schema = T.StructType.fromDDL(schema)

    def log(self) -> DataFrame:
        """``number, commit, part``: every replacement of a part so far."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def rows(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Current rows, of all parts or of some."""
        # One entry per part, of which a table has a fixed number.
        current = {r["part"]: r["commit"] for r in self.log().groupBy("part").agg(
            F.max_by("commit", "number").alias("commit")).collect()}
        if parts is not None:
            current = {part: current[part] for part in set(parts) & set(current)}
        if not current:
            return self.spark.createDataFrame([], self.schema)
        stored = (self.spark.read.schema(T.StructType([
            *self.schema.fields, T.StructField("_commit", T.StringType()), T.StructField("_part", T.IntegerType())]))
            .option("basePath", f"{self.path}/data")
            .parquet(*(f"{self.path}/data/_commit={commit}" for commit in sorted(set(current.values())))))
        live = [f"{commit} {part}" for part, commit in current.items()]
        # Both columns are folder names, so folders of older versions are not read.
        return stored.where(F.concat_ws(" ", "_commit", "_part").isin(live)).select(self.schema.names)

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Parts that hold any of ``rows`` (with the columns that ``part`` needs)."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def replace(self, parts: Iterable[int], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``parts``; it may be computed from the current rows."""
        parts = sorted(set(parts))
        if not parts:
            return
        number = (self.log().agg(F.max("number")).first()[0] or 0) + 1
        commit = f"{number}-{uuid.uuid4().hex[:12]}"
        (rows.select(self.schema.names).withColumn("_part", self.part).hint("rebalance", "_part")
         .write.partitionBy("_part").parquet(f"{self.path}/data/_commit={commit}"))
        log = self.spark.createDataFrame([(number, commit, part) for part in parts], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
