"""Classification of first names by origin through the hand-kept sheet.

The sheet lists names as typed (any case, accents or padding) with an origin
category.  It is reduced to one category per normalised name key ('multiple'
when its rows disagree) and attached to every cleaned birth row; names it
lacks are 'unclassified', so no birth is lost or counted twice.  The trend
tables are what the evolution chart plots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import RARE_BUCKET, decade_label
from natalis.functions.text import category_label, name_key
from natalis.operators import lookup
from natalis.operators.ranking import desc, top_k_per_group
from natalis.operators.stats import ratio, share_of_total
from natalis.plans.clean import clean_rows
from natalis.plans.regional import known_regional
from natalis.session import store
from natalis.sources.tables import name_sheet

TOP_K_PER_CATEGORY = 10


def name_lookup(sheet: DataFrame) -> DataFrame:
    return lookup.reduce_lookup(sheet, name_key("name"), category_label("category"))


def build_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One category per normalised name key, 'multiple' where the sheet disagrees."""
    return name_lookup(name_sheet(spark, data_dir))


def sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name keys that the sheet puts in more than one category."""
    return lookup.conflicting_keys(name_sheet(spark, data_dir), name_key("name"), category_label("category"))


def classified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with ``category`` attached (lazy)."""
    return lookup.attach(clean_rows(spark, data_dir), name_key("prenom"), build_name_lookup(spark, data_dir))


def classified_sums(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """``nombre`` summed per name and ``by``, with ``category``: a popular name brings few rows to the lookup."""
    per_name = clean_rows(spark, data_dir).groupBy("prenom", *by).agg(F.sum("nombre").alias("nombre"))
    return lookup.attach(per_name, name_key("prenom"), build_name_lookup(spark, data_dir))


def classify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classified table (clean columns and category) and return it read back."""
    return store(classified_rows(spark, data_dir), "classified_births")


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and share of births per year and category; written as the chart table."""
    per = (classified_sums(spark, data_dir, "annee").groupBy("annee", "category")
           .agg(F.sum("nombre").cast("bigint").alias("births")))
    out = share_of_total(per, ["annee"], "births").select("annee", "category", "births", "share")
    return store(out, "category_trend")


def category_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of births per category within each decade."""
    per = (classified_sums(spark, data_dir, "decade").groupBy("decade", "category")
           .agg(F.sum("nombre").cast("bigint").alias("births")))
    return share_of_total(per, ["decade"], "births").select("decade", "category", "births", "share")


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the share of births whose name the sheet classifies."""
    per_name = classified_sums(spark, data_dir, "annee").withColumnRenamed("nombre", "b")
    classified = ~F.col("category").isin(lookup.MISSING, lookup.CONFLICT)
    unclassified_name = F.when((F.col("category") == lookup.MISSING), F.col("prenom"))
    agg = per_name.groupBy("annee").agg(
        F.sum("b").cast("bigint").alias("births"),
        F.sum(F.when(classified, F.col("b"))).cast("bigint").alias("classified_births"),
        # (year, name) pairs are unique here, so a count is a distinct count.
        F.count(unclassified_name).cast("bigint").alias("n_unclassified_names"),
    )
    return agg.select("annee", "births", "classified_births",
                      ratio(F.col("classified_births"), F.col("births"), 6).alias("coverage"),
                      "n_unclassified_names")


def top_names_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most given names of each category over all years, ties kept."""
    rows = classified_sums(spark, data_dir).where(
        F.col("prenom").isNotNull() & (F.col("prenom") != F.lit(RARE_BUCKET)))
    per = rows.groupBy("category", "prenom").agg(F.sum("nombre").cast("bigint").alias("births"))
    return top_k_per_group(per, ["category"], [desc("births")], TOP_K_PER_CATEGORY).select(
        "category", "prenom", "births", "rnk")


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of cleaned names that differ only in case, accents or surrounding spaces."""
    per_name = (clean_rows(spark, data_dir).where(F.col("prenom").isNotNull())
                .groupBy("prenom").agg(F.sum("nombre").alias("b")))
    agg = per_name.groupBy(name_key("prenom").alias("name_key")).agg(
        F.array_sort(F.collect_list("prenom")).alias("variants"),
        F.sum("b").cast("bigint").alias("births"))
    return agg.where(F.size("variants") >= 2)


def name_origin_trend_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births and share of births per department, decade and origin category.

    The regional form of the evolution chart.  Births are summed per name
    first, so a popular name or the rare bucket brings few rows to the lookup.
    Names the sheet lacks, the rare bucket among them, count as
    'unclassified', so the shares of a department and decade cover all its
    births.
    """
    per_name = (known_regional(spark, data_dir)
                .groupBy("dpt", decade_label(F.col("annais").cast("int")).alias("decade"), "preusuel")
                .agg(F.sum("nombre").alias("nombre")))
    classified = lookup.attach(per_name, name_key("preusuel"), build_name_lookup(spark, data_dir))
    per = (classified.groupBy("dpt", "decade", "category")
           .agg(F.sum("nombre").cast("bigint").alias("births")))
    return share_of_total(per, ["dpt", "decade"], "births").select("dpt", "decade", "category", "births", "share")
