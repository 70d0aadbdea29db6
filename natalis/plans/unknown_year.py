"""Births of the suppressed year spread over the years in which their name was given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.recode import UNKNOWN_YEAR, known_year
from natalis.session import store
from natalis.sources.tables import national, official_totals


def year_gaps(spread: DataFrame, official: DataFrame) -> DataFrame:
    """``annais, total_births, official, gap``; the unknown year holds what could not be spread."""
    years = spread.groupBy("annais").agg(F.sum("total_births").alias("total_births"))
    return years.join(F.broadcast(official), "annais", "left").select(
        "annais", "total_births", F.col("nb_annuel_off").alias("official"),
        (F.col("total_births") - F.col("nb_annuel_off")).alias("gap"))


def spread_unknown_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births per sex, name and year with their part of the name's births of unknown year.

    Parts are in proportion to the known years' births and rounded to whole
    births by the largest remainders.  Writes the table and, beside it, the
    gap of each year to the official figure; returns the first.
    """
    cells = (national(spark, data_dir).groupBy("sexe", "preusuel", "annais")
             .agg(F.coalesce(F.sum("nombre"), F.lit(0)).cast("bigint").alias("births")))
    # A sex and name has one row per year, so these windows stay small.
    name = Window.partitionBy("sexe", "preusuel")
    known = F.coalesce(known_year("annais"), F.lit(False))
    total = lambda where: F.coalesce(F.sum(F.when(where, F.col("births"))).over(name), F.lit(0)).cast("decimal(19,0)")
    rows = cells.select("*", known.alias("_known"), total(F.col("annais") == UNKNOWN_YEAR).alias("_u"), total(known).alias("_k"))
    product = F.col("_u") * F.col("births").cast("decimal(19,0)")
    open_ = F.col("_known") & (F.col("_k") > 0)
    rows = (rows.withColumn("_part", F.when(open_, F.call_function("div", product, F.col("_k"))).otherwise(F.lit(0)).cast("bigint"))
            .withColumn("_rest", F.when(open_, product % F.col("_k"))))
    order = name.orderBy(F.col("_rest").desc_nulls_last(), "annais")
    more = open_ & (F.row_number().over(order) <= F.col("_u") - F.sum("_part").over(name))
    spread = (rows.withColumn("spread_births", F.col("_part") + more.cast("bigint"))
              .where(~F.col("annais").eqNullSafe(F.lit(UNKNOWN_YEAR)) | (F.col("_k") == 0))
              .select("sexe", "preusuel", "annais", "births", "spread_births",
                      (F.col("births") + F.col("spread_births")).alias("total_births")))
    stored = store(spread, "births_with_unknown_year_spread")
    store(year_gaps(stored, official_totals(spark, data_dir)), "year_gaps_after_spreading")
    return stored
