"""How the classification of births by origin changed while the sheet was filled in."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.text import category_label, name_key
from natalis.operators.lookup import CONFLICT, MISSING
from natalis.operators.piecewise import fit_line, straight_pieces
from natalis.operators.stats import share_of_total
from natalis.plans.classification import classified_sums
from natalis.plans.clean import clean_rows
from natalis.session import checkpoint_dir
from natalis.sources.tables import name_sheet


def utc_month(moment: str) -> Column:
    """First day of the month of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(moment)) / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def category_changes(sheet: DataFrame) -> DataFrame:
    """``name_key, month, old, new``: months at whose end a name's category differs from before.

    The category is the one that all rows edited so far agree on, else 'multiple';
    it is 'unclassified' before the first row.
    """
    rows = sheet.select(name_key("name").alias("name_key"), category_label("category").alias("c"),
                        utc_month("updated_at").alias("month"))
    edits = (rows.where("name_key <> '' AND c IS NOT NULL").groupBy("name_key", "month")
             .agg(F.min("c").alias("lo"), F.max("c").alias("hi")))
    # One row per month at most for each name.
    by_name = Window.partitionBy("name_key").orderBy("month")
    so_far = edits.select("name_key", "month", F.min("lo").over(by_name).alias("lo"), F.max("hi").over(by_name).alias("hi"))
    states = so_far.withColumn("new", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(CONFLICT))
    return (states.withColumn("old", F.coalesce(F.lag("new").over(by_name), F.lit(MISSING)))
            .where("old <> new").select("name_key", "month", "old", "new"))


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births, share and names per origin category as the sheet stood at the end of each month.

    Births are summed per name once; a month only moves the births of names
    whose category changed from the old category to the new one.
    """
    sheet = name_sheet(spark, data_dir)
    names = (clean_rows(spark, data_dir).groupBy("prenom").agg(F.sum("nombre").alias("births"))
             .groupBy(name_key("prenom").alias("name_key")).agg(F.coalesce(F.sum("births"), F.lit(0)).alias("births")))
    first, last = sheet.agg(F.min(utc_month("updated_at")), F.max(utc_month("updated_at"))).first()
    one = F.col("name_key").isNotNull().cast("int")
    start = names.select(F.lit(first).cast("date").alias("month"), F.lit(MISSING).alias("category"), "births",
                         one.alias("n_names"), F.lit(1).alias("n_keys"))
    moved = names.join(category_changes(sheet), "name_key").select("month", "births", F.explode(F.array(
        F.struct(F.col("old").alias("category"), F.lit(-1).alias("sign")),
        F.struct(F.col("new").alias("category"), F.lit(1).alias("sign")))).alias("m"))
    moves = moved.select("month", "m.category", (F.col("births") * F.col("m.sign")).alias("births"),
                         F.col("m.sign").alias("n_names"), F.col("m.sign").alias("n_keys"))
    sums = start.unionByName(moves).where("month IS NOT NULL").groupBy("month", "category").agg(
        *(F.sum(c).alias(c) for c in ("births", "n_names", "n_keys")))
    # From here on there is one row per month and category.
    in_time = Window.partitionBy("category").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.lit(last).cast("date"))
    months = (sums.select("month", "category", until.alias("until"),
                          *(F.sum(c).over(in_time).alias(c) for c in ("births", "n_names", "n_keys")))
              .withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))))
    out = share_of_total(months.where("n_keys > 0"), ["month"], "births", digits=None)
    return out.select("month", "category", F.col("births").cast("bigint"), "share", F.col("n_names").cast("bigint"))


def origin_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight pieces of each category's share of births over the years, with the line's ends.

    The evolution chart has one point per calendar year, so one small task per
    category finds the best cuts.
    """
    checkpoint_dir(spark)
    per = (classified_sums(spark, data_dir, "annee").where("annee IS NOT NULL").groupBy("annee", "category")
           .agg(F.sum(F.coalesce("nombre", F.lit(0))).cast("bigint").alias("births")).checkpoint())
    totals = {r["annee"]: r["births"] for r in per.groupBy("annee").agg(F.sum("births").alias("births")).collect()}
    years = np.array(sorted(year for year, births in totals.items() if births))
    year_births = np.array([totals[year] for year in years.tolist()], float)

    def cut(chart: pd.DataFrame) -> pd.DataFrame:
        share = chart.set_index("annee")["births"].reindex(years, fill_value=0).to_numpy() / year_births
        rows = []
        for number, (i, j) in enumerate(straight_pieces(years.astype(float), share), start=1):
            start, end, _ = fit_line(years[i:j + 1].astype(float), share[i:j + 1])
            rows.append((chart["category"].iloc[0], number, years[i], years[j], round(start, 6), round(end, 6)))
        return pd.DataFrame(rows, columns=["category", "piece_no", "first_year", "last_year", "start_share", "end_share"])

    return per.groupBy("category").applyInPandas(
        cut, "category string, piece_no int, first_year int, last_year int, start_share double, end_share double")
