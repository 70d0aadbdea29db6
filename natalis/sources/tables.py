"""Readers for the stored Parquet tables and their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Readers return the plain scan; callers select and filter, and Catalyst pushes
both into the Parquet reader (``ReadSchema`` and ``PushedFilters`` in a plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# National extract: one row per sex, name and year (already aggregated).
NATIONAL_SCHEMA = T.StructType([
    T.StructField("sexe", T.StringType()),
    T.StructField("preusuel", T.StringType()),
    T.StructField("annais", T.StringType()),
    T.StructField("nombre", T.IntegerType()),
])

# Regional extract: one row per sex, name, year and department.
REGIONAL_SCHEMA = T.StructType([
    T.StructField("sexe", T.StringType()),
    T.StructField("preusuel", T.StringType()),
    T.StructField("annais", T.StringType()),
    T.StructField("dpt", T.StringType()),
    T.StructField("nombre", T.IntegerType()),
])

# Cleaned national table.
CLEAN_SCHEMA = T.StructType([
    T.StructField("sexe", T.StringType()),
    T.StructField("prenom", T.StringType()),
    T.StructField("annee", T.IntegerType()),
    T.StructField("nombre", T.IntegerType()),
    T.StructField("decade", T.StringType()),
])

# Published yearly births, used as an outside control.
CONTROL_SCHEMA = T.StructType([
    T.StructField("annais", T.StringType()),
    T.StructField("nb_annuel_off", T.IntegerType()),
])


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_location(data_dir, name))


def national(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nat_births").select(*NATIONAL_SCHEMA.names)


def regional(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dpt_births").select(*REGIONAL_SCHEMA.names)


def official_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "official_totals").select(*CONTROL_SCHEMA.names)


def list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_pages")


def name_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_sheet")
