"""Origins of names from the scraped lists and the hand-kept sheet together,
and what they show on regional counts that meet the national totals.

The sheet has the first word: the lists only decide where it has no single
category for a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.recode import RARE_BUCKET, RARE_BUCKET_RAW, decade_label
from natalis.functions.text import category_label, name_key
from natalis.operators import lookup
from natalis.operators.ranking import desc, top_k_per_group
from natalis.operators.stats import share_of_total
from natalis.plans.clean import clean_rows
from natalis.plans.classification import build_name_lookup
from natalis.plans.regional import rebalance_regional
from natalis.plans.scraping import name_lists
from natalis.session import checkpoint_dir, store
from natalis.sources.tables import list_pages

DISTINCTIVE_NAMES = 10


def combined_lookup(sheet: DataFrame, lists: DataFrame) -> DataFrame:
    """``name_key, category, source`` from two lookups with one row per key each.

    A single category of the sheet wins, then one of the lists; the source says
    whose it is.  Keys without either are 'multiple' and have no source.
    """
    both = sheet.select("name_key", F.col("category").alias("in_sheet")).join(
        lists.select("name_key", F.col("category").alias("in_lists")), "name_key", "full_outer")
    single = lambda c: F.nullif(F.col(c), F.lit(lookup.CONFLICT))
    source = F.when(single("in_sheet").isNotNull(), F.lit("sheet")).when(single("in_lists").isNotNull(), F.lit("lists"))
    return both.select("name_key", F.coalesce(single("in_sheet"), single("in_lists"), F.lit(lookup.CONFLICT)).alias("category"),
                       source.alias("source"))


def origin_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined lookup of the stored sheet and the current lists."""
    lists = lookup.reduce_lookup(name_lists(list_pages(spark, data_dir)), name_key("name"),
                                 F.nullif(category_label("category"), F.lit("")))
    return combined_lookup(build_name_lookup(spark, data_dir), lists)


def classify_names_from_lists_and_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every clean row with its ``category`` and ``source``, and return the table read back."""
    rows = lookup.attach(clean_rows(spark, data_dir), name_key("prenom"), origin_lookup(spark, data_dir), carry=["source"])
    return store(rows, "births_by_origin")


def department_origin_trend_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and share per department, year and category beside the country's share; written as the chart table.

    Births are summed per name first, so that no name brings more rows to the
    lookup than there are departments and years.  The births of each department,
    year and category are few, and all shares follow from them.
    """
    checkpoint_dir(spark)
    per_name = (rebalance_regional(spark, data_dir).groupBy("dpt", "annais", "preusuel")
                .agg(F.sum("nombre_adjusted").alias("b")))
    per = (lookup.attach(per_name, name_key("preusuel"), origin_lookup(spark, data_dir))
           .groupBy("dpt", "annais", "category").agg(F.sum("b").cast("bigint").alias("births"))).checkpoint()
    country = share_of_total(per.groupBy("annais", "category").agg(F.sum("births").alias("births")), ["annais"], "births",
                             out="country_share", digits=None).select("annais", "category", "country_share")
    trend = share_of_total(per, ["dpt", "annais"], "births", digits=None).join(F.broadcast(country), ["annais", "category"])
    return store(trend.select("dpt", "annais", "category", "births", "share", "country_share"), "department_origin_trend")


def distinctive_names_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names most in excess of what the country's taste predicts, per department and decade, ties kept.

    Ranks compare births times all births less the department's times the
    name's: whole numbers in the order of the excess, which is exact.
    """
    rows = rebalance_regional(spark, data_dir).where(~F.col("preusuel").eqNullSafe(F.lit(RARE_BUCKET_RAW)))
    per = (rows.groupBy("dpt", decade_label(F.col("annais").cast("int")).alias("decade"), "preusuel")
           .agg(F.sum("nombre_adjusted").cast("bigint").alias("births")))
    # One row per department and decade.
    totals = (per.groupBy(F.col("dpt").alias("_dpt"), F.col("decade").alias("_decade")).agg(F.sum("births").alias("_here"))
              .withColumn("_all", F.sum("_here").over(Window.partitionBy("_decade"))))
    # A name has at most one row per department in its window.
    named = per.withColumn("_name", F.sum("births").over(Window.partitionBy("decade", "preusuel")))
    joined = named.join(F.broadcast(totals), F.col("dpt").eqNullSafe(F.col("_dpt")) & F.col("decade").eqNullSafe(F.col("_decade")))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = joined.withColumn("_over", whole("births") * whole("_all") - whole("_here") * whole("_name")).where("_over > 0")
    top = top_k_per_group(scored, ["dpt", "decade"], [desc("_over")], DISTINCTIVE_NAMES)
    part = lambda c: c.cast("double") / F.col("_all").cast("double")
    return top.select("dpt", "decade", "preusuel", "births", part(whole("_here") * whole("_name")).alias("expected"),
                      part(F.col("_over")).alias("excess"), "rnk")


def _spellings(key: str, own: str, shorter: str) -> Column:
    """What a key shares with keys one character away: itself, or itself without one character.

    ``own`` and ``shorter`` mark the two, so that a whole key only meets a
    shortened one; shortened keys meet if they lack the same position.
    """
    c = F.col(key)
    without = lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))
    at = F.sequence(F.lit(1), F.length(c))
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit(own), c)), F.transform(at, lambda i: F.concat(F.lit(shorter), without(i))),
        F.transform(at, lambda i: F.concat(i.cast("string"), F.lit(":"), without(i)))))


def suggest_origin_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """For names the sheet lacks: the sheet's names one character away, their category and the births at stake."""
    sheet = build_name_lookup(spark, data_dir)
    births = (clean_rows(spark, data_dir).groupBy("prenom").agg(F.sum("nombre").alias("b"))
              .groupBy(name_key("prenom").alias("name_key")).agg(F.sum("b").cast("bigint").alias("births"))
              .where((F.col("name_key") != "") & (F.col("name_key") != RARE_BUCKET)))
    missing = births.join(sheet, "name_key", "left_anti").select(
        "name_key", "births", F.explode(_spellings("name_key", "=", "-")).alias("spelling"))
    known = sheet.where(F.col("category") != lookup.CONFLICT).select(
        F.col("name_key").alias("neighbour"), "category", F.explode(_spellings("name_key", "-", "=")).alias("spelling"))
    category = F.when(F.min("category") == F.max("category"), F.min("category")).otherwise(F.lit(lookup.CONFLICT))
    return (missing.join(known, "spelling").groupBy("name_key").agg(
        category.alias("category"), F.array_sort(F.collect_set("neighbour")).alias("neighbours"),
        F.first("births").alias("births")))
