"""Jobs over the regional extract: department shares, top names, diversity,
and the two ways of reconciling departments with the national figures.

Known regional rows are those whose year is neither NULL nor 'XXXX' and whose
department is neither NULL nor 'XX'.  Department and year keys have small
fixed domains (100 codes, 121 years), so per-department or per-year tables are
broadcast; name keys are not, and are always shuffled or partial-aggregated.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions.recode import RARE_BUCKET_RAW, decade_label, known_department, known_year
from natalis.operators.allocate import allocate_to_totals
from natalis.operators.rake import apply_factors, column_factors
from natalis.operators.ranking import desc, top_k_per_group
from natalis.operators.stats import share_of_total
from natalis.session import checkpoint_dir, store
from natalis.sources.tables import national, regional

# First year from which the regional extract moves many small cells to the
# unknown year, and so the first year that is rebalanced.
REBALANCE_FROM_YEAR = 1969
TOP_K_PER_DEPARTMENT_DECADE = 10


def known_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = regional(spark, data_dir)
    return reg.where(known_year("annais") & known_department("dpt"))


def births_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional births per department and year with the department's share of the year."""
    per = (known_regional(spark, data_dir).groupBy("dpt", "annais")
           .agg(F.sum("nombre").cast("bigint").alias("births")))
    out = share_of_total(per, ["annais"], "births", total="year_births")
    return out.select("dpt", "annais", "births", "year_births", "share")


def top_name_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most given name of each department over all known years, ties kept."""
    rows = known_regional(spark, data_dir).where(
        F.col("preusuel").isNotNull() & (F.col("preusuel") != F.lit(RARE_BUCKET_RAW)))
    per = (rows.groupBy("dpt", "preusuel").agg(F.sum("nombre").cast("bigint").alias("births"))
           .where(F.col("births").isNotNull()))
    return top_k_per_group(per, ["dpt"], [desc("births")], 1).select("dpt", "preusuel", "births")


def top_names_per_department_decade(spark: SparkSession, data_dir: str,
                                    k: int = TOP_K_PER_DEPARTMENT_DECADE) -> DataFrame:
    """The ``k`` most given names of each department and decade, ties kept.

    The regional counterpart of the national top names per decade, over known
    regional rows with the rare bucket left out.  The rank filter runs as a
    group limit before the shuffle, so each task forwards at most the top
    ``k`` births of each department and decade it holds.
    """
    rows = (known_regional(spark, data_dir)
            .where(F.col("preusuel").isNotNull() & (F.col("preusuel") != F.lit(RARE_BUCKET_RAW)))
            .withColumn("decade", decade_label(F.col("annais").cast("int"))))
    per = (rows.groupBy("dpt", "decade", "preusuel").agg(F.sum("nombre").cast("bigint").alias("births"))
           .where(F.col("births").isNotNull()))
    top = top_k_per_group(per, ["dpt", "decade"], [desc("births")], k)
    return top.select("dpt", "decade", "preusuel", "births", "rnk")


def department_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names and births per department and decade."""
    rows = known_regional(spark, data_dir).withColumn("decade", decade_label(F.col("annais").cast("int")))
    per_name = rows.groupBy("dpt", "decade", "preusuel").agg(F.sum("nombre").alias("b"))
    return per_name.groupBy("dpt", "decade").agg(
        F.count("preusuel").cast("bigint").alias("n_names"),
        F.sum("b").cast("bigint").alias("births"),
    )


def rebalanced_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional rows of known years with ``nombre_adjusted`` (lazy)."""
    nat = national(spark, data_dir)
    targets = (nat.where(known_year("annais")).groupBy("annais")
               .agg(F.sum("nombre").cast("bigint").alias("_target")))
    reg = regional(spark, data_dir).where(known_year("annais"))
    rows = reg.join(F.broadcast(targets), "annais", "left")
    eligible = F.col("annais").cast("int") >= REBALANCE_FROM_YEAR
    out = allocate_to_totals(rows, "annais", "nombre", F.col("_target"), eligible,
                             ["dpt", "preusuel", "sexe"], "nombre_adjusted")
    return out.select("sexe", "preusuel", "annais", "dpt", "nombre", "nombre_adjusted")


def rebalance_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """From 1969, rescale known-year regional rows so each year meets its national total.

    Writes the adjusted table, checks that every year from 1969 with a target
    sums exactly to it (failing the job otherwise) and returns the stored rows.
    """
    stored = store(rebalanced_regional(spark, data_dir), "regional_rebalanced")
    nat = national(spark, data_dir)
    targets = nat.where(known_year("annais")).groupBy("annais").agg(F.sum("nombre").cast("bigint").alias("t"))
    check = (stored.where(F.col("annais").cast("int") >= REBALANCE_FROM_YEAR)
             .groupBy("annais").agg(F.sum("nombre_adjusted").alias("s"), F.sum("nombre").alias("raw"))
             .join(targets, "annais", "inner")
             .where((F.col("raw") > 0) & (F.col("s") != F.col("t"))))
    missed = check.count()
    if missed:
        raise ValueError(f"{missed} years from {REBALANCE_FROM_YEAR} miss their national total")
    return stored


def rake_regional_to_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake regional cells to national totals per name, sex and year.

    Seed cells are the known regional rows summed per sex, name, year and
    department.  Row targets are the national totals of the same sex, name
    and year (which include the births the regional extract moved to the
    unknown year, so raking spreads those back).  A national group without any
    known regional cell starts from each department's share of the year.
    Column targets are those shares of the year's national births.  Cells
    without a national total keep their births.  Output: the known births
    ``nombre`` (NULL where none are) and ``nombre_raked``.
    """
    checkpoint_dir(spark)
    keys, column = ["sexe", "preusuel", "annais"], ["dpt", "annais"]
    cells = (known_regional(spark, data_dir).groupBy(*keys, "dpt")
             .agg(F.sum("nombre").cast("bigint").alias("nombre")))
    row_targets = (national(spark, data_dir).where(known_year("annais"))
                   .groupBy(*keys).agg(F.sum("nombre").cast("bigint").alias("row_target"))).checkpoint()
    same = lambda a, b: reduce(and_, (a[k].eqNullSafe(b[k]) for k in keys))
    matched = cells.join(row_targets, same(cells, row_targets), "left").select(
        *(cells[k] for k in keys), "dpt", "nombre", "row_target").checkpoint()
    shares = (matched.groupBy("annais", "dpt").agg(F.sum("nombre").alias("_d"))
              .withColumn("_share", F.col("_d") / F.sum("_d").over(Window.partitionBy("annais"))).drop("_d")).checkpoint()
    year_target = row_targets.groupBy("annais").agg(F.sum("row_target").alias("_yt"))
    col_targets = shares.join(year_target, "annais").select(
        "annais", "dpt", (F.col("_share") * F.col("_yt")).alias("col_target"))
    # Cells that hold no births have nothing to scale and are left out.
    seeded = matched.where("nombre > 0").select(*keys).distinct()
    missing = row_targets.join(seeded, same(row_targets, seeded), "left_anti").checkpoint()
    # All groups that start from the shares of one year are proportional, so they are fitted as one.
    together = (missing.where("row_target IS NOT NULL").groupBy("annais").agg(F.sum("row_target").alias("row_target"))
                .join(shares, "annais").select(
                    F.lit(None).cast("string").alias("sexe"), F.lit(None).cast("string").alias("preusuel"), "annais", "dpt",
                    "row_target", (F.col("_share") * F.col("row_target")).alias("_seed"), F.lit(True).alias("_together")))
    known = matched.where("row_target IS NOT NULL AND nombre > 0")
    fitted = known.select(*keys, "dpt", "row_target", F.col("nombre").cast("double").alias("_seed"), F.lit(False).alias("_together"))
    factors = column_factors(fitted.unionByName(together.where("_seed IS NOT NULL")), [*keys, "_together"], column, "_seed",
                             "row_target", col_targets, "col_target").checkpoint()
    raked = apply_factors(known, factors, keys, column, "nombre", "row_target", "nombre_raked")
    parts = apply_factors(shares.withColumn("_whole", F.lit(1.0)), factors, ["annais"], column, "_share", "_whole", "_part")
    spread = missing.join(F.broadcast(parts), "annais").select(
        *keys, "dpt", F.lit(None).cast("bigint").alias("nombre"), (F.col("_part") * F.col("row_target")).alias("nombre_raked"))
    unmatched = matched.where("row_target IS NULL").withColumn("nombre_raked", F.col("nombre").cast("double"))
    columns = [*keys, "dpt", "nombre", "nombre_raked"]
    return raked.select(*columns).unionByName(spread).unionByName(unmatched.select(*columns))
