"""Exploration of the cleaned national table: decade statistics, cohorts,
shares, lifespans and top names.

All jobs read the national extract, clean it lazily (see
:mod:`natalis.plans.clean`) and aggregate.  Births are always sums of
``nombre`` (rows are already counts), never row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import BOY, GIRL, RARE_BUCKET, UNKNOWN_YEAR
from natalis.operators import cohorts
from natalis.operators.ranking import desc, top_k_per_group
from natalis.operators.stats import bucket_stats, ratio, share_of_total
from natalis.plans.clean import clean_rows
from natalis.sources.tables import national

# Parameters of the cohort questions.
PERSISTENT_YEARS = [2018, 2019, 2020]
PERSISTENT_TOP_K = 10
FIRST_SEEN_YEAR = 2020
FIRST_SEEN_LENGTH = 3
RAREST_YEAR = 1950
RAREST_K = 200
EXTINCT_SINCE = 1990
NAME_A, NAME_B = "ZYGMUND", "HECTOR"
TOP_K_PER_DECADE = 10


# --- statistics per decade ---------------------------------------------------

def decade_stats_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: statistics of the yearly total births."""
    per_year = clean_rows(spark, data_dir).groupBy("decade", "annee").agg(F.sum("nombre").alias("v"))
    return bucket_stats(per_year, "decade", "v")


def decade_stats_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: statistics of the number of distinct names given per year."""
    pairs = clean_rows(spark, data_dir).select("decade", "annee", "prenom").distinct()
    per_year = pairs.groupBy("decade", "annee").agg(F.count("prenom").alias("v"))
    return bucket_stats(per_year, "decade", "v")


def decade_stats_births_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade: statistics of births per name and year, sexes pooled."""
    per_name = clean_rows(spark, data_dir).groupBy("decade", "annee", "prenom").agg(F.sum("nombre").alias("v"))
    return bucket_stats(per_name, "decade", "v")


# --- cohorts -------------------------------------------------------------------

def persistent_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in the yearly top 10 by births in each of the last three years.

    The rare bucket is ranked like a name and removed only afterwards, so it
    can take one of the ten ranks.
    """
    return cohorts.persistent_top_k(
        clean_rows(spark, data_dir, years=(min(PERSISTENT_YEARS), max(PERSISTENT_YEARS))),
        "prenom", "annee", "nombre", PERSISTENT_YEARS, PERSISTENT_TOP_K,
        drop_after_rank=F.col("prenom") != F.lit(RARE_BUCKET))


def first_seen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-character names given in 2020 and never before, sorted."""
    found = cohorts.first_seen(clean_rows(spark, data_dir), "prenom", "annee", FIRST_SEEN_YEAR,
                               where=F.length("prenom") == FIRST_SEEN_LENGTH)
    return found.orderBy(F.col("prenom").asc_nulls_last())


def first_seen_among_rarest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among the 200 least-given names of 1950, those never given before 1950."""
    return cohorts.first_seen_in_bottom_k(clean_rows(spark, data_dir, years=(0, RAREST_YEAR)), "prenom", "annee", "nombre",
                                          RAREST_YEAR, RAREST_K)


def extinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given before 1990 and never since, sorted (NULL last)."""
    return (cohorts.not_seen_since(clean_rows(spark, data_dir), "prenom", "annee", EXTINCT_SINCE)
            .orderBy(F.col("prenom").asc_nulls_last()))


def years_with_both_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which both names were given."""
    rows = clean_rows(spark, data_dir, names=(NAME_A, NAME_B))
    return cohorts.shared_periods(rows, "prenom", "annee", NAME_A, NAME_B)


def years_with_one_name_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which the second name was given but not the first."""
    rows = clean_rows(spark, data_dir, names=(NAME_A, NAME_B))
    return cohorts.exclusive_periods(rows, "prenom", "annee", NAME_B, NAME_A)


# --- per name and per year -------------------------------------------------------

def _name_year_births(clean: DataFrame) -> DataFrame:
    return clean.groupBy("prenom", "annee").agg(F.sum("nombre").alias("b"))


def name_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each year's births taken by each name (sexes pooled)."""
    per_name = _name_year_births(clean_rows(spark, data_dir)).select(
        "annee", "prenom", F.col("b").cast("bigint").alias("births"))
    shared = share_of_total(per_name, ["annee"], "births", total="year_births")
    return shared.select("annee", "prenom", "births", "year_births", "share")


def name_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name, its year of most births (earliest on ties), peak and total."""
    per_year = _name_year_births(clean_rows(spark, data_dir).where(F.col("prenom").isNotNull()))
    peak = F.max(F.when(F.col("annee").isNotNull() & F.col("b").isNotNull(),
                        F.struct(F.col("b").alias("b"), (-F.col("annee")).alias("neg_year"))))
    agg = per_year.groupBy("prenom").agg(peak.alias("p"), F.sum("b").cast("bigint").alias("total_births"))
    return agg.select(
        "prenom",
        (-F.col("p.neg_year")).cast("int").alias("peak_year"),
        F.col("p.b").cast("bigint").alias("peak_births"),
        "total_births",
    )


def name_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year each name was given, years given and births."""
    per_year = _name_year_births(clean_rows(spark, data_dir).where(F.col("prenom").isNotNull()))
    return per_year.groupBy("prenom").agg(
        F.min("annee").cast("int").alias("first_year"),
        F.max("annee").cast("int").alias("last_year"),
        F.count("annee").cast("bigint").alias("n_years"),
        F.sum("b").cast("bigint").alias("births"),
    )


def new_names_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given for the first time in each year and their births that year."""
    per_year = _name_year_births(
        clean_rows(spark, data_dir).where(F.col("prenom").isNotNull() & F.col("annee").isNotNull()))
    first = per_year.groupBy("prenom").agg(F.min(F.struct("annee", "b")).alias("f"))
    return (first.groupBy(F.col("f.annee").alias("annee"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_new"),
                 F.sum("f.b").cast("bigint").alias("births"))
            .select(F.col("annee").cast("int").alias("annee"), "n_new", "births"))


def births_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly births with the change from the previous calendar year."""
    yearly = (clean_rows(spark, data_dir).where(F.col("annee").isNotNull())
              .groupBy("annee").agg(F.sum("nombre").cast("bigint").alias("births")))
    prev = yearly.select((F.col("annee") + 1).alias("annee"), F.col("births").alias("prev_births"))
    joined = yearly.join(F.broadcast(prev), "annee", "left")
    change = F.col("births") - F.col("prev_births")
    return joined.select(
        F.col("annee").cast("int").alias("annee"), "births", "prev_births",
        change.alias("change"),
        F.when(F.col("prev_births") != 0,
               F.round(change.cast("double") * 100.0 / F.col("prev_births").cast("double"), 2)).alias("change_pct"),
    )


def top_names_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most given names of each decade, ties kept (rare bucket excluded)."""
    rows = clean_rows(spark, data_dir).where(
        F.col("prenom").isNotNull() & (F.col("prenom") != F.lit(RARE_BUCKET)))
    per_decade = rows.groupBy("decade", "prenom").agg(F.sum("nombre").cast("bigint").alias("births"))
    top = top_k_per_group(per_decade, ["decade"], [desc("births")], TOP_K_PER_DECADE)
    return top.select("decade", "prenom", "births", "rnk")


def sex_mix_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names given to both sexes, with the births of each and the girls' share."""
    rows = clean_rows(spark, data_dir).where(F.col("prenom").isNotNull())
    is_boy, is_girl = F.col("sexe") == F.lit(BOY), F.col("sexe") == F.lit(GIRL)
    agg = rows.groupBy("prenom").agg(
        F.count_if(is_boy).alias("n_boy_rows"),
        F.count_if(is_girl).alias("n_girl_rows"),
        F.sum(F.when(is_boy, F.col("nombre"))).cast("bigint").alias("boys"),
        F.sum(F.when(is_girl, F.col("nombre"))).cast("bigint").alias("girls"),
    )
    both = agg.where((F.col("n_boy_rows") > 0) & (F.col("n_girl_rows") > 0))
    return both.select("prenom", "boys", "girls",
                       ratio(F.col("girls"), F.col("boys") + F.col("girls"), 4).alias("girls_share"))


def unknown_year_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births each name has in the suppressed year and their share of its total."""
    nat = national(spark, data_dir).where(F.col("preusuel").isNotNull())
    unknown = F.col("annais") == F.lit(UNKNOWN_YEAR)
    agg = nat.groupBy("preusuel").agg(
        F.count_if(unknown).alias("n_unknown"),
        F.sum(F.when(unknown, F.col("nombre"))).cast("bigint").alias("unknown_births"),
        F.sum("nombre").cast("bigint").alias("total_births"),
    )
    return (agg.where(F.col("n_unknown") > 0)
            .select("preusuel", "unknown_births", "total_births",
                    ratio(F.col("unknown_births"), F.col("total_births"), 4).alias("unknown_share")))
