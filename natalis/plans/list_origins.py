"""Origins carried from classified names to others through the lists they share.

Names on one scraped list tend to share an origin.  Each list is described by the
classified names on it, and a name by its lists.  Names that no classified name
shares a list with are reached in later rounds, through names found before.  The
headings of the lists are not used.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.text import name_key
from natalis.operators.lookup import CONFLICT
from natalis.plans.classification import build_name_lookup
from natalis.plans.scraping import name_lists
from natalis.session import checkpoint_dir, store
from natalis.sources.tables import list_pages

log = logging.getLogger(__name__)

PRIOR = 0.5  # names' worth of doubt about what a list is


def spread_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``name_key, category, score, distance`` of every member that labels reach.

    ``members`` has distinct ``url, name_key``; ``labels`` has one ``category``
    per ``name_key``.  A round reaches all names that share a list with a known
    one.  Labels themselves have distance 0.
    """
    # Categories are a handful of labels; their overall shares are what an unknown list is taken for.
    shares = {r["category"]: r["n"] for r in labels.groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy("category").collect()}
    total, names = sum(shares.values()), list(shares)
    known = labels.select("name_key", "category", F.lit(1.0).alias("score"), F.lit(0).alias("distance")).checkpoint()
    if not names:
        return known
    distance = 1
    unknown = members.join(known, "name_key", "left_anti").checkpoint()
    while True:
        # Only lists that hold a name still unknown have something to tell.
        asked = members.join(unknown.select("url").distinct(), "url", "left_semi") if distance > 1 else members
        votes = asked.join(known, "name_key").groupBy("url").agg(
            F.sum("score").alias("n"), *(F.sum(F.when(F.col("category") == c, F.col("score")).otherwise(0.0)).alias(f"c{i}")
                                         for i, c in enumerate(names)))
        lists = votes.select("url", *(F.log((F.col(f"c{i}") + PRIOR * shares[c] / total) / (F.col("n") + PRIOR)).alias(f"c{i}")
                                      for i, c in enumerate(names)))
        sums = (unknown.join(lists, "url").groupBy("name_key")
                .agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(len(names)))))
        best = F.greatest(*(F.struct(F.col(f"c{i}").alias("sum"), F.lit(c).alias("category")) for i, c in enumerate(names))
                          ) if len(names) > 1 else F.struct(F.col("c0").alias("sum"), F.lit(names[0]).alias("category"))
        rest = sum((F.exp(F.col(f"c{i}") - F.col("best.sum")) for i in range(len(names))), F.lit(0.0))
        reached = sums.withColumn("best", best).select(
            "name_key", "best.category", (1 / rest).alias("score"), F.lit(distance).alias("distance")).checkpoint()
        if not reached.head(1):
            return known
        known = known.unionByName(reached).checkpoint()
        unknown = unknown.join(reached, "name_key", "left_anti").checkpoint()
        if not unknown.head(1):
            return known
        distance += 1


def held_out_accuracy(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``n_hidden, n_reached, accuracy`` when the labels of a fifth of the listed names are hidden."""
    listed = labels.join(members.select("name_key").distinct(), "name_key", "left_semi")
    hidden = listed.where(F.pmod(F.xxhash64("name_key"), F.lit(5)) == 0).select("name_key", F.col("category").alias("true"))
    found = hidden.join(spread_labels(members, labels.join(hidden, "name_key", "left_anti")), "name_key", "left")
    return found.agg(F.count(F.lit(1)).alias("n_hidden"), F.count("category").alias("n_reached"),
                     F.avg((F.col("category") == F.col("true")).cast("double")).alias("accuracy"))


def spread_origin_through_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins of listed names that the sheet leaves open; the held-out accuracy is stored beside them."""
    checkpoint_dir(spark)
    members = (name_lists(list_pages(spark, data_dir)).select("url", name_key("name").alias("name_key"))
               .where("name_key <> ''").distinct().checkpoint())
    labels = build_name_lookup(spark, data_dir).where(F.col("category") != CONFLICT).select("name_key", "category").checkpoint()
    accuracy = store(held_out_accuracy(members, labels), "list_origin_accuracy").first()
    log.info("origins through lists: %s", accuracy)
    return spread_labels(members, labels).where("distance > 0").select("name_key", "category", "score", "distance")
