"""Cleaning of the national extract into the table all exploration reads.

Cleaning is a single projection over a filter: the suppressed year is dropped
(NULL years stay), columns are renamed, the sex codes and the rare-names bucket
are recoded as substrings, the year becomes an integer (a non-integer year
fails the job) and a decade label is added.  From scan to write it is one
stage with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import (
    RARE_BUCKET, UNKNOWN_YEAR, decade_label, not_unknown_year, recode_rare_bucket, recode_sex, year_as_int,
)
from natalis.session import run_path
from natalis.sources.tables import CLEAN_SCHEMA, national

log = logging.getLogger(__name__)


def raw_year() -> Column:
    """The year as extracted: the cleaned one is an integer and cannot show 'XXXX'."""
    return F.col("annais").alias("raw_year")


def year_check() -> tuple[Column, Column]:
    """``n_rows`` and ``n_violations``, the rows whose year still reads 'XXXX'."""
    return F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("raw_year") == UNKNOWN_YEAR).alias("n_violations")


def clean_births(nat: DataFrame, *more: Column) -> DataFrame:
    """National extract rows → ``sexe, prenom, annee, nombre, decade``, and ``more`` columns of the extract."""
    year = year_as_int("annais")
    return nat.where(not_unknown_year("annais")).select(
        recode_sex("sexe").alias("sexe"),
        recode_rare_bucket("preusuel").alias("prenom"),
        year.alias("annee"),
        F.col("nombre"),
        decade_label(year).alias("decade"),
        *more,
    )


# --- the cleaning steps one by one ------------------------------------------------
#
# Each step is the previous one followed by one more transform, in the order of
# the cleaning procedure; clean_births is their composition.

def delete_unknown_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National rows without the suppressed year (NULL years kept)."""
    return national(spark, data_dir).where(not_unknown_year("annais"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then ``annais`` becomes ``annee`` and ``preusuel`` becomes ``prenom``."""
    return delete_unknown_year(spark, data_dir).withColumnsRenamed({"annais": "annee", "preusuel": "prenom"})


def recode_sex_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then the sex codes become labels, as substrings."""
    return rename_columns(spark, data_dir).withColumn("sexe", recode_sex("sexe"))


def recode_rare_bucket_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then the rare-names bucket is renamed."""
    return recode_sex_step(spark, data_dir).withColumn("prenom", recode_rare_bucket("prenom"))


def retype_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then the year becomes an integer; a non-integer year fails the job."""
    return recode_rare_bucket_step(spark, data_dir).withColumn("annee", year_as_int("annee"))


def label_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Then the decade label is added: the cleaned table."""
    return retype_year(spark, data_dir).withColumn("decade", decade_label(F.col("annee")))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table as one lazy projection over a filter (no write)."""
    return clean_rows(spark, data_dir)


def check_no_unknown_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n_rows, n_violations`` of the cleaned rows: no row may keep the year 'XXXX'."""
    return clean_births(national(spark, data_dir), raw_year()).agg(*year_check())


def clean_rows(spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None,
               years: tuple[int, int] | None = None) -> DataFrame:
    """Cleaned national rows computed from the stored extract (lazy).

    ``names`` optionally restricts the rows to cleaned names among a few
    literals.  For a literal that does not contain the rare-bucket text, the
    cleaned name equals it exactly when the raw name does, so the restriction
    is applied to the raw column, where the Parquet reader can use it to skip
    row groups.  ``years`` restricts them to a first and a last year in the same
    way: years of four digits sort alike as text and as numbers.
    """
    nat = national(spark, data_dir)
    if years is not None:
        nat = nat.where(F.col("annais").between(*(f"{year:04d}" for year in years)))
    if names is not None:
        raw = [n for n in names if RARE_BUCKET not in n]
        if len(raw) == len(names):
            nat = nat.where(F.col("preusuel").isin(*raw))
        return clean_births(nat).where(F.col("prenom").isin(*names))
    return clean_births(nat)


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table partitioned by year, verify it and return it read back.

    Every run writes a table of its own, so a rerun holds each row once.
    Year partitions let later jobs that filter on years read only those
    directories; a rebalance before the write splits large years over several
    tasks, so no year is written by one task and no task writes a file per
    year.  The row count and the rows that still read 'XXXX' are observed
    while the rows are written, without a second pass; a violation fails the
    job.  A year that is not an integer fails the write itself.
    """
    path = run_path(spark, "clean_births")
    observed = Observation("clean_check")
    rows = clean_births(national(spark, data_dir), raw_year()).observe(observed, *year_check()).drop("raw_year")
    rows.hint("rebalance", "annee").write.partitionBy("annee").parquet(path)
    check = observed.get
    log.info("clean table: %s rows, %s with an unknown year", check["n_rows"], check["n_violations"])
    if check["n_violations"]:
        raise ValueError(f"{check['n_violations']} rows of the clean table keep the unknown year")
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.names)
