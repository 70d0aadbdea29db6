"""Loading the raw extracts into stored tables.

The national extract is one file (or folder of files) with a header line; the
regional one arrives in parts of which only the first starts with a header.
Both are bound by position to their declared schemas and validated value by
value as they are written.  The catalog jobs store the extracts in a database of
their own, as the first steps of the analysis do.  It is dropped at the end; the
tables' files stay, and the result reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.plans.clean import clean_rows
from natalis.session import table_path
from natalis.sources.csv_extracts import create_namespace as create_database
from natalis.sources.csv_extracts import declare_table, load_parts, load_table
from natalis.sources.tables import CLEAN_SCHEMA, NATIONAL_SCHEMA, REGIONAL_SCHEMA, national, regional

NAMESPACE = "prenoms"


def load_national_extract(spark: SparkSession, csv_path: str, namespace: str = NAMESPACE,
                          location: str | None = None) -> DataFrame:
    """Declare ``namespace.national_raw`` and load the national file into it."""
    location = location or table_path(spark, f"{namespace}.db/national_raw")
    return load_table(spark, csv_path, NATIONAL_SCHEMA, namespace, "national_raw", location, header=True)


def load_regional_extract(spark: SparkSession, part_paths: list[str], namespace: str = NAMESPACE,
                          location: str | None = None) -> DataFrame:
    """Load the regional parts in order; only the first starts with a header line."""
    location = location or table_path(spark, f"{namespace}.db/regional_raw")
    parts = [(p, i == 0) for i, p in enumerate(part_paths)]
    return load_parts(spark, parts, REGIONAL_SCHEMA, namespace, "regional_raw", location)


# --- stored tables of the extracts ------------------------------------------------

@contextmanager
def _own_namespace(spark: SparkSession) -> Iterator[tuple[str, str]]:
    """A new database for one run, and a folder outside it for its tables' files."""
    name = f"{NAMESPACE}_{uuid.uuid4().hex[:10]}"
    create_database(spark, name, table_path(spark, f"{name}.db"))
    try:
        yield name, table_path(spark, name)
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def _append(rows: DataFrame, namespace: str, root: str, table: str, schema: T.StructType) -> DataFrame:
    """Declare a typed table, write ``rows`` into it by position and return its files' rows."""
    spark = rows.sparkSession
    location = f"{root}/{table}"
    rows.write.insertInto(declare_table(spark, namespace, table, schema, location))
    return spark.read.schema(schema).parquet(location)


def create_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, make it current, store the national extract in it and return it read back.

    The session's current database is restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    with _own_namespace(spark) as (name, root):
        spark.catalog.setCurrentDatabase(name)
        try:
            return _append(national(spark, data_dir), name, root, "national_raw", NATIONAL_SCHEMA)
        finally:
            spark.catalog.setCurrentDatabase(previous)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the stored national table."""
    return national(spark, data_dir)


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the national extract, then append it by position to a second declared table."""
    with _own_namespace(spark) as (name, root):
        stored = _append(national(spark, data_dir), name, root, "national_raw", NATIONAL_SCHEMA)
        return _append(stored, name, root, "national_copy", NATIONAL_SCHEMA)


def create_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the national, regional and cleaned tables, fill them and list their columns.

    Output: ``table_name, ordinal, column_name, data_type, n_rows``.
    """
    tables = [("national_raw", national(spark, data_dir), NATIONAL_SCHEMA),
              ("regional_raw", regional(spark, data_dir), REGIONAL_SCHEMA),
              ("clean_births", clean_rows(spark, data_dir), CLEAN_SCHEMA)]
    out = None
    with _own_namespace(spark) as (name, root):
        for table, rows, schema in tables:
            stored = _append(rows, name, root, table, schema)
            # One row per declared column: the schema's size, not the data's.
            columns = spark.createDataFrame(
                [(table, i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(spark.table(f"{name}.{table}").schema.fields)],
                "table_name string, ordinal int, column_name string, data_type string")
            size = stored.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(table))
            described = columns.join(F.broadcast(size), "table_name")
            out = described if out is None else out.unionByName(described)
    return out
