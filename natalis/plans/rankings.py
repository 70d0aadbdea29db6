"""Rankings of years, decades and names over the cleaned national table.

Every ranking filters the clean rows, groups them, aggregates births
(``sum(nombre)``), distinct names or distinct years, and dense-ranks *all*
groups with no tie-breaker beyond the stated order.  Year and decade keys have
a small fixed domain and are ranked in one window; name keys are open-ended and
use the distributed rank of :mod:`natalis.operators.ranking`.

Distinct counts are computed in two aggregation steps (by group and the counted
column, then by group) rather than with ``countDistinct`` beside a sum, which
keeps both steps partial-aggregated before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import BOY, GIRL, RARE_BUCKET
from natalis.operators.ranking import Order, asc, dense_rank_all, dense_rank_small, desc
from natalis.plans.clean import clean_rows

# The name whose decades are ranked, and the pooled set of four names.
DECADE_NAME = "MARIE"
DECADE_NAME_SET = ("DJAMEL", "MERIEM", "RACHID", "NAÏM")


def _births_and_years(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: births and number of distinct non-null years."""
    per_year = rows.groupBy(*keys, "annee").agg(F.sum("nombre").alias("_b"))
    return per_year.groupBy(*keys).agg(
        F.sum("_b").cast("bigint").alias("births"),
        F.count("annee").cast("bigint").alias("n_years"),
    )


def _distinct_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: number of distinct non-null names."""
    pairs = rows.select(*keys, "prenom").distinct()
    return pairs.groupBy(*keys).agg(F.count("prenom").cast("bigint").alias("n_names"))


def _births(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("nombre").cast("bigint").alias("births"))


def _ranked(groups: DataFrame, order: list[Order], columns: list[str], bounded: bool) -> DataFrame:
    ranker = dense_rank_small if bounded else dense_rank_all
    return ranker(groups, order, "rnk").select("rnk", *columns)


def _sex_filter(sex: str | None) -> Column:
    return F.lit(True) if sex is None else (F.col("sexe") == F.lit(sex))


def _not_rare() -> Column:
    return F.col("prenom") != F.lit(RARE_BUCKET)


# --- years -----------------------------------------------------------------

def rank_years_births(clean: DataFrame, by_sex: bool = False, sex: str | None = None) -> DataFrame:
    keys = ["annee", "sexe"] if (by_sex or sex) else ["annee"]
    groups = _births(clean.where(_sex_filter(sex)), keys)
    # Groups of year and sex break ties on births by the earlier year.
    order = [desc("births"), asc("annee")] if by_sex else [desc("births")]
    return _ranked(groups, order, [*keys, "births"], bounded=True)


def rank_years_diversity(clean: DataFrame, by_sex: bool = False, sex: str | None = None) -> DataFrame:
    keys = ["annee", "sexe"] if (by_sex or sex) else ["annee"]
    groups = _distinct_names(clean.where(_sex_filter(sex)), keys)
    return _ranked(groups, [desc("n_names")], [*keys, "n_names"], bounded=True)


def rank_decades(clean: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Decades ranked by the pooled births of ``names`` (clean rows of those names)."""
    groups = _births(clean.where(F.col("prenom").isin(*names)), ["decade"])
    return _ranked(groups, [desc("births")], ["decade", "births"], bounded=True)


# --- names -----------------------------------------------------------------

def rank_names(clean: DataFrame, where: Column, by_sex: bool, longevity: bool) -> DataFrame:
    keys = ["prenom", "sexe"] if by_sex else ["prenom"]
    groups = _births_and_years(clean.where(where), keys)
    if longevity:
        order, measures = [desc("n_years", few_values=True), desc("births")], ["n_years", "births"]
    else:
        order, measures = [desc("births"), desc("n_years")], ["births", "n_years"]
    return _ranked(groups, order, [*keys, *measures], bounded=False)


# --- jobs ------------------------------------------------------------------

def rank_years_by_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years ranked by total births, both sexes."""
    return rank_years_births(clean_rows(spark, data_dir))


def rank_years_by_births_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and sex groups ranked by births, ties broken by the earlier year."""
    return rank_years_births(clean_rows(spark, data_dir), by_sex=True)


def rank_years_by_births_boys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_years_births(clean_rows(spark, data_dir), sex=BOY)


def rank_years_by_births_girls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_years_births(clean_rows(spark, data_dir), sex=GIRL)


def rank_decades_for_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decades ranked by births of one name."""
    return rank_decades(clean_rows(spark, data_dir, names=(DECADE_NAME,)), (DECADE_NAME,))


def rank_decades_for_name_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decades ranked by the pooled births of a fixed set of names."""
    return rank_decades(clean_rows(spark, data_dir, names=DECADE_NAME_SET), DECADE_NAME_SET)


def rank_years_by_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years ranked by distinct names given, the rare bucket counting as one."""
    return rank_years_diversity(clean_rows(spark, data_dir))


def rank_years_by_diversity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_years_diversity(clean_rows(spark, data_dir), by_sex=True)


def rank_years_by_diversity_boys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_years_diversity(clean_rows(spark, data_dir), sex=BOY)


def rank_years_by_diversity_girls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_years_diversity(clean_rows(spark, data_dir), sex=GIRL)


def rank_names_by_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names (rare bucket excluded) ranked by births, then years given."""
    return rank_names(clean_rows(spark, data_dir), _not_rare(), by_sex=False, longevity=False)


def rank_names_by_births_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare(), by_sex=True, longevity=False)


def rank_names_by_births_boys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare() & _sex_filter(BOY), by_sex=True, longevity=False)


def rank_names_by_births_girls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare() & _sex_filter(GIRL), by_sex=True, longevity=False)


def rank_names_with_prefix(spark: SparkSession, data_dir: str, prefix: str = "CHA",
                           since: int = 2000) -> DataFrame:
    """Names starting with a prefix, ranked by births from a given year."""
    where = F.col("prenom").startswith(prefix) & (F.col("annee") >= since)
    return rank_names(clean_rows(spark, data_dir, years=(since, 9999)), where, by_sex=False, longevity=False)


def rank_names_with_pattern(spark: SparkSession, data_dir: str, pattern: str = "_VA",
                            first: int = 2005, last: int = 2015) -> DataFrame:
    """Names matching a LIKE pattern ('_' is one character), ranked by births in a year range."""
    where = F.col("prenom").like(pattern) & F.col("annee").between(first, last)
    return rank_names(clean_rows(spark, data_dir, years=(first, last)), where, by_sex=False, longevity=False)


def rank_names_by_longevity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names ranked by years given, then births."""
    return rank_names(clean_rows(spark, data_dir), _not_rare(), by_sex=False, longevity=True)


def rank_names_by_longevity_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare(), by_sex=True, longevity=True)


def rank_names_by_longevity_boys(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare() & _sex_filter(BOY), by_sex=True, longevity=True)


def rank_names_by_longevity_girls(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_names(clean_rows(spark, data_dir), _not_rare() & _sex_filter(GIRL), by_sex=True, longevity=True)


def rank_names_per_decade(clean: DataFrame, where: Column) -> DataFrame:
    """Names dense-ranked by births, then years given, within each decade."""
    groups = _births_and_years(clean.where(where), ["decade", "prenom"])
    ranked = dense_rank_all(groups, [desc("births"), desc("n_years")], "rnk", partition=["decade"])
    return ranked.select("decade", "rnk", "prenom", "births", "n_years")


def rank_names_by_births_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name (rare bucket excluded) ranked by births within its decade.

    The decade counterpart of the overall name ranking.  A decade holds a
    large share of all names, so the rank is distributed within each decade
    rather than computed in one window task per decade.
    """
    return rank_names_per_decade(clean_rows(spark, data_dir), _not_rare())
