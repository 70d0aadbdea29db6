"""The regional extract completed with the births it hides.

From 1969 the regional extract moves small counts to the unknown year, so names
and departments fall short of the national counts.  The missing births of every
name are given back to departments as whole numbers, in proportion to what each
department lacks, until names and departments all meet their totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.recode import known_year
from natalis.functions.text import composed_name
from natalis.operators.controlled_rounding import share_margins
from natalis.plans.regional import REBALANCE_FROM_YEAR
from natalis.session import checkpoint_dir, store
from natalis.sources.tables import national, regional

NAME = ["annais", "sexe", "preusuel"]


def cells(extract: DataFrame, *more: str) -> DataFrame:
    """``births`` per year, sex, name and ``more`` columns; spellings that only look alike count as one."""
    births = F.sum(F.coalesce("nombre", F.lit(0))).cast("bigint").alias("births")
    keys = [*NAME, *more]
    return (extract.where(known_year("annais")).groupBy(*keys).agg(births.alias("nombre"))
            .withColumn("preusuel", composed_name("preusuel")).groupBy(*keys).agg(births))


def scale_to(value: str, total: Column, group: list[str], tie: str) -> Column:
    """``value`` scaled so that a group adds up to ``total``: rounded down, the rest to the largest remainders.

    A group here is one name's departments or one year's departments, about a
    hundred rows.
    """
    whole = Window.partitionBy(*group)
    wide = F.col(value).cast("decimal(38,0)") * total.cast("decimal(19,0)")
    now = F.sum(value).over(whole)
    floor = F.call_function("div", wide, F.nullif(now, F.lit(0)).cast("decimal(38,0)")).cast("bigint")
    rest = wide % F.nullif(now, F.lit(0)).cast("decimal(38,0)")
    short = total - F.sum(floor).over(whole)
    place = F.row_number().over(whole.orderBy(rest.desc(), F.col(tie)))
    return floor + (place <= short).cast("bigint")


def completed_regional(reg: DataFrame, nat: DataFrame) -> DataFrame:
    """``annais, dpt, sexe, preusuel, regional_births, births`` from both extracts.

    Years before 1969, or without national births, keep their regional births.
    """
    checkpoint_dir(reg.sparkSession)
    names = cells(nat).withColumnRenamed("births", "national")
    years = names.groupBy("annais").agg(F.sum("national").alias("year_births")).where(
        (F.col("year_births") > 0) & (F.col("annais").cast("int") >= REBALANCE_FROM_YEAR))
    known = cells(reg, "dpt")
    kept = known.join(F.broadcast(years), "annais", "left_anti").select(
        "annais", "dpt", "sexe", "preusuel", F.col("births").alias("regional_births"), "births")

    # Names with more regional than national births come down to the latter.
    # National cells join by a union, since sex and name may be missing.
    zero = F.lit(0).cast("bigint")
    both = (known.withColumns({"national": zero, "is_cell": F.lit(True)})
            .unionByName(names.select(*NAME, F.lit(None).cast("string").alias("dpt"), zero.alias("births"), "national",
                                      F.lit(False).alias("is_cell")))
            .join(F.broadcast(years.select("annais")), "annais"))
    name = Window.partitionBy(*NAME)
    sums = both.withColumns({"national": F.sum("national").over(name), "regional": F.sum("births").over(name)})
    scaled = F.when(F.col("regional") <= F.col("national"), F.col("births")).otherwise(
        scale_to("births", F.col("national"), NAME, "dpt"))
    start = sums.withColumn("start", scaled).checkpoint()

    # The row that is no regional cell stands for the name in the whole country.
    missing = start.where("NOT is_cell AND national > regional").select(
        *NAME, (F.col("national") - F.col("regional")).alias("total"))
    departments = start.where("is_cell").groupBy("annais", "dpt").agg(F.sum("start").alias("now"))
    targets = departments.join(F.broadcast(years), "annais").withColumn(
        "target", scale_to("now", F.col("year_births"), ["annais"], "dpt"))
    lacking = targets.where("target IS NOT NULL").select("annais", "dpt", (F.col("target") - F.col("now")).alias("total"))
    # Years without any regional births have no departments to give to.
    missing = missing.join(F.broadcast(lacking.select("annais").distinct()), "annais")
    gains = share_margins(missing, ["sexe", "preusuel"], lacking, "dpt", "annais")

    births = start.where("is_cell").select(
        *NAME, "dpt", F.col("births").alias("regional_births"), F.col("start").alias("births"))
    filled = births.unionByName(gains.select(*NAME, "dpt", zero.alias("regional_births"), F.col("share").alias("births")))
    completed = filled.groupBy("annais", "dpt", "sexe", "preusuel").agg(
        F.sum("regional_births").alias("regional_births"), F.sum("births").alias("births"))
    return completed.unionByName(kept).where("births > 0")


def missed_totals(completed: DataFrame, nat: DataFrame) -> DataFrame:
    """Names whose completed births differ from the national ones, in the years that were completed."""
    names = cells(nat).where(F.col("annais").cast("int") >= REBALANCE_FROM_YEAR)
    done = completed.groupBy(*NAME).agg(F.sum("births").alias("done"))
    both = (names.select(*NAME, F.col("births").alias("due"), F.lit(0).cast("bigint").alias("done"))
            .unionByName(done.select(*NAME, F.lit(0).cast("bigint").alias("due"), "done"))
            .groupBy(*NAME).agg(F.sum("due").alias("due"), F.sum("done").alias("done")))
    years = both.groupBy("annais").agg(F.sum("due").alias("y_due"), F.sum("done").alias("y_done")).where("y_due > 0 AND y_done > 0")
    return both.join(F.broadcast(years.select("annais")), "annais").where("due <> done")


def complete_regional_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed regional table, check that it meets its totals and return it read back."""
    nat = national(spark, data_dir)
    stored = store(completed_regional(regional(spark, data_dir), nat), "regional_completed")
    missed = missed_totals(stored, nat).count()
    if missed:
        raise ValueError(f"{missed} names miss their national births")
    return stored
