"""Where the two extracts differ, traced from the grand total down to single names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import UNKNOWN_YEAR, decade_label, is_unknown_year, year_as_int
from natalis.operators.ranking import dense_rank_all, desc
from natalis.sources.tables import national, regional

LEVEL_KEYS = ["period", "sexe", "preusuel"]


def extract_gaps_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """National minus regional births in total, per decade, per sex within it and per name within that.

    One pass sums all levels, from rows that are already summed per name.
    """
    period = F.when(is_unknown_year("annais"), UNKNOWN_YEAR).otherwise(decade_label(year_as_int("annais")))
    zero = F.lit(0).cast("bigint")
    sides = []
    for extract, side in ((national, "births_nat"), (regional, "births_dpt")):
        sums = {c: zero for c in ("births_nat", "births_dpt")} | {side: F.coalesce(F.col("nombre"), F.lit(0)).cast("bigint")}
        sides.append(extract(spark, data_dir).select(period.alias("period"), "sexe", "preusuel",
                                                     *(c.alias(name) for name, c in sums.items())))
    totals = [F.sum(c).alias(c) for c in ("births_nat", "births_dpt")]
    names = sides[0].unionByName(sides[1]).groupBy(*LEVEL_KEYS).agg(*totals)
    levels = names.rollup(*LEVEL_KEYS).agg(F.grouping_id().alias("left_out"), *totals)
    gap = F.col("births_nat") - F.col("births_dpt")
    named = F.create_map(*(F.lit(x) for pair in ((7, "total"), (3, "period"), (1, "sex"), (0, "name")) for x in pair))
    rows = levels.select(named[F.col("left_out").cast("int")].alias("level"), *LEVEL_KEYS, "births_nat", "births_dpt",
                         gap.alias("gap"), F.abs(gap).alias("size"))
    return dense_rank_all(rows, [desc("size")], "gap_rank", ["level"]).drop("size")
