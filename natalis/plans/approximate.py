"""Approximate answers for dashboards over very large extracts.

Distinct names per year use HyperLogLog++ sketches and medians use
Greenwald-Khanna quantile summaries; both are partial aggregates of bounded
size, so a year or decade holding most rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.plans.clean import clean_rows
from natalis.operators.stats import share_of_total
from natalis.session import checkpoint_dir, run_path
from natalis.sources.parted import PartedTable

# Relative standard deviation of the distinct-count sketch (1%, so a 5%
# error is five deviations away) and the accuracy of the quantile summary
# (rank error of at most 1/10000 of the values).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
FREQUENT_SHARE = 0.01
SKETCH_BITS = 14  # a standard error of 0.8 %


def approx_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct names per year (NULL year its own row)."""
    return (clean_rows(spark, data_dir).groupBy("annee")
            .agg(F.approx_count_distinct("prenom", DISTINCT_RSD).cast("double").alias("n_names_approx")))


def approx_median_births_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, per decade, of births per name and year (sexes pooled)."""
    values = (clean_rows(spark, data_dir).groupBy("decade", "annee", "prenom")
              .agg(F.sum("nombre").alias("v")))
    return values.groupBy("decade").agg(
        F.percentile_approx("v", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_approx"),
        F.count("v").cast("bigint").alias("n_values"),
    )


def approx_frequent_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names holding at least 1% of a year's births.

    Counts per year and name are exact partial aggregates (map-side combined,
    so a popular name is one row per task before the shuffle), which meets
    any tolerance on the counts; the year totals come from a broadcast table
    of at most a few hundred years.
    """
    per = (clean_rows(spark, data_dir).where(F.col("annee").isNotNull())
           .groupBy("annee", "prenom").agg(F.sum("nombre").cast("bigint").alias("births")))
    shared = share_of_total(per, ["annee"], "births", total="_year", digits=12)
    return (shared.where(F.col("prenom").isNotNull() & (F.col("births") >= F.lit(FREQUENT_SHARE) * F.col("_year")))
            .select("annee", "prenom", F.col("births").cast("double").alias("births_approx")))


def year_summaries(spark: SparkSession, table_dir: str) -> PartedTable:
    """The table that keeps one small sketch of the distinct names of each year."""
    return PartedTable(spark, table_dir, "annee int, names binary", F.col("annee"))


def summarise_years(clean: DataFrame, summaries: PartedTable) -> None:
    """Replace the summaries of the years in ``clean``, which holds all rows of these years."""
    years = clean.where("annee IS NOT NULL").groupBy("annee").agg(F.hll_sketch_agg("prenom", SKETCH_BITS).alias("names"))
    years = years.checkpoint()
    summaries.replace(summaries.parts_of(years), years)


def names_in_periods(summaries: PartedTable) -> DataFrame:
    """``first_year, last_year, n_names_approx`` for every span of years, from the summaries alone.

    Each period adds one year's sketch to the period that ends a year earlier.
    """
    rows = summaries.rows()
    years = sorted(r["annee"] for r in rows.select("annee").collect())
    first = F.filter(F.lit(years).cast("array<int>"), lambda y: y <= F.col("annee"))
    spans = rows.select(F.explode(first).alias("first_year"), F.col("annee").alias("last_year"), "names")
    so_far = F.hll_union_agg("names").over(Window.partitionBy("first_year").orderBy("last_year"))
    return spans.select("first_year", "last_year", F.hll_sketch_estimate(so_far).cast("double").alias("n_names_approx"))


def approx_names_in_any_period(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Approximate number of distinct names given in every span of years; ``table_dir`` keeps the summaries."""
    checkpoint_dir(spark)
    summaries = year_summaries(spark, table_dir or run_path(spark, "year_summaries"))
    summarise_years(clean_rows(spark, data_dir), summaries)
    return names_in_periods(summaries)
