"""Loading comma-separated extracts into typed stored tables.

The reader binds columns by position to a declared schema and never infers
types.  Its options reproduce the usual CSV import rules: an unquoted empty
field is NULL, a quoted empty field is the empty string, a doubled quote
inside quotes is one quote, and text keeps its spaces.  ``FAILFAST`` makes a
malformed line (a non-integer count, a wrong number of fields) fail the job;
writing the table parses every column of every line, so nothing is loaded
partially or silently skipped.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A NUL character never occurs in the extracts; using it as the NULL marker
# keeps a quoted empty field as the empty string.
_NULL_MARKER = "\u0000"

PART_COLUMN = "load_part"


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, header: bool) -> DataFrame:
    """Read comma-separated files with a declared schema, failing on malformed lines."""
    return (spark.read.schema(schema)
            .option("header", header)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _NULL_MARKER)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_csv(df: DataFrame, path: str, header: bool) -> None:
    """Write rows as comma-separated files that :func:`read_csv` reads back unchanged."""
    (df.write.mode("overwrite")
     .option("header", header)
     .option("sep", ",")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the database for the loaded tables if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def declare_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType, location: str,
                  partition_by: str | None = None) -> str:
    """Declare a typed Parquet table at ``location``; returns its qualified name."""
    qualified = f"`{namespace}`.`{table}`"
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
        current = rows[0]["data_type"] if rows else None
        if current is not None and current.rstrip("/").split(":", 1)[-1] != location.rstrip("/").split(":", 1)[-1]:
            # The table is external: dropping its definition leaves its files in place.
            spark.sql(f"DROP TABLE {qualified}")
    cols = _ddl(schema) + (f", `{partition_by}` STRING" if partition_by else "")
    partitioned = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{partitioned} LOCATION '{location}'")
    return qualified


def load_table(spark: SparkSession, path: str, schema: T.StructType, namespace: str, table: str,
               location: str, header: bool = True) -> DataFrame:
    """Load one extract into a declared table, replacing its content.

    The rows are validated while they are written; a rerun replaces the
    table, so after a stop and a rerun each row is stored once.
    """
    create_namespace(spark, namespace, os.path.dirname(location.rstrip("/")))
    qualified = declare_table(spark, namespace, table, schema, location)
    read_csv(spark, path, schema, header).write.mode("overwrite").insertInto(qualified)
    spark.sql(f"REFRESH TABLE {qualified}")
    return spark.table(qualified)


def delivery(spark: SparkSession, path: str) -> str:
    """What tells one delivery of a file (or folder of files) from another: names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    seen = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"),
                     F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return " ".join(map(str, seen))


def load_parts(spark: SparkSession, parts: list[tuple[str, bool]], schema: T.StructType, namespace: str,
               table: str, location: str) -> DataFrame:
    """Load parts (path, has_header) into one declared table, each delivery exactly once.

    Every part is a partition with a folder of its own under ``location``, and a
    manifest says which folder holds which delivery.  A restart loads only what
    the manifest lacks.  A part that was delivered again under the same name takes
    the place of the old one.
    """
    create_namespace(spark, namespace, os.path.dirname(location.rstrip("/")))
    manifest = f"{location.rstrip('/')}_manifest"
    done = {}
    if _exists(spark, manifest):
        # The manifest holds one row per delivered part, so it is small by construction.
        done = {r["delivery"]: r["folder"] for r in spark.read.parquet(manifest).collect()}
    folders = []
    for path, header in parts:
        name = f"{path} {header} {delivery(spark, path)}"
        if name not in done:
            done[name] = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
            read_csv(spark, path, schema, header).write.parquet(done[name])
            entry = spark.createDataFrame([(name, done[name], datetime.datetime.now(datetime.timezone.utc))],
                                          "delivery string, folder string, loaded_at timestamp")
            entry.coalesce(1).write.mode("append").parquet(manifest)
        folders.append(done[name])
    # The table is external: dropping its name leaves the files of earlier parts.
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")
    qualified = declare_table(spark, namespace, table, schema, location, partition_by=PART_COLUMN)
    for index, folder in enumerate(folders, start=1):
        spark.sql(f"ALTER TABLE {qualified} ADD PARTITION ({PART_COLUMN} = '{index:05d}') LOCATION '{folder}'")
    return spark.table(qualified).drop(PART_COLUMN)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
