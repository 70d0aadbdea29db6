"""Checks of the two extracts before cleaning: domains, sentinels and totals.

The national extract (one row per sex, name and year) and the regional one
(the same per department) should describe the same births.  These jobs list
their domains, verify that the unknown department and the unknown year occur
together, and reconcile their totals with each other and with published
yearly figures.  Gaps are always national minus the other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import UNKNOWN_DEPARTMENT, UNKNOWN_YEAR, is_unknown_year, known_year
from natalis.functions.text import truncated_percent
from natalis.operators import audit
from natalis.sources.tables import national, official_totals, regional

# Years compared with the published figures, and the materiality threshold.
CONTROL_YEARS = ("1985", "1995", "2005", "2015")
MATERIAL_GAP_PCT = 5


def national_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct year values of the national extract, sentinel and NULL included."""
    return audit.domain(national(spark, data_dir), "annais")


def regional_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct year values of the regional extract, sorted as text."""
    return audit.domain(regional(spark, data_dir), "annais", ordered=True)


def department_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct department codes, unknown code included, sorted as text ('971' < '98')."""
    return audit.domain(regional(spark, data_dir), "dpt", ordered=True)


def known_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known departments as integers in numeric order; a non-integer code fails."""
    reg = regional(spark, data_dir)
    codes = reg.where(F.col("dpt") != F.lit(UNKNOWN_DEPARTMENT)).select(F.col("dpt").cast("int").alias("dpt"))
    return codes.distinct().orderBy("dpt")


def sentinel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department and year pairs where either is unknown; only ('XX', 'XXXX') is expected."""
    return audit.sentinel_pairs(regional(spark, data_dir), {"dpt": UNKNOWN_DEPARTMENT, "annais": UNKNOWN_YEAR})


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean, maximum and minimum of the national yearly totals (known years)."""
    yearly = (national(spark, data_dir).where(known_year("annais"))
              .groupBy("annais").agg(F.sum("nombre").alias("v")))
    return yearly.agg(
        F.round(F.avg("v")).cast("bigint").alias("avg_value"),
        F.max("v").cast("bigint").alias("max_value"),
        F.min("v").cast("bigint").alias("min_value"),
    )


def reconcile_to_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap of the national yearly totals to the published figure for four years.

    The percentage is of the published figure, truncated toward zero.
    """
    nat = audit.totals_by_key(national(spark, data_dir).where(F.col("annais").isin(*CONTROL_YEARS)),
                              "annais", "nombre", "total_nat")
    control = official_totals(spark, data_dir).where(F.col("annais").isin(*CONTROL_YEARS))
    out = audit.reconcile_by_key(nat, F.broadcast(control), "annais", "total_nat", "nb_annuel_off",
                                 base="nb_annuel_off")
    return out.select("annais", F.col("gap").cast("bigint").alias("gap"), "gap_pct_text")


def _yearly_both(spark: SparkSession, data_dir: str) -> DataFrame:
    nat = audit.totals_by_key(national(spark, data_dir), "annais", "nombre", "total_nat")
    reg = audit.totals_by_key(regional(spark, data_dir), "annais", "nombre", "total_dpt")
    return nat, reg


def reconcile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National and regional totals per year (unknown year included) and their gap.

    The percentage is of the national figure.  Both sides are aggregates of at
    most a few hundred years, so the join is broadcast.
    """
    nat, reg = _yearly_both(spark, data_dir)
    out = audit.reconcile_by_key(nat, F.broadcast(reg), "annais", "total_nat", "total_dpt", base="total_nat")
    return out.select("annais", "total_nat", "total_dpt", "gap", "gap_pct_text")


def flag_material_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known years whose regional shortfall is at least 5% of the national total."""
    nat, reg = _yearly_both(spark, data_dir)
    joined = nat.join(F.broadcast(reg), "annais", "inner").where(F.col("annais") != F.lit(UNKNOWN_YEAR))
    pct = truncated_percent(F.col("total_nat") - F.col("total_dpt"), F.col("total_nat"))
    return joined.select(
        "annais",
        pct.alias("gap_pct"),
        (F.abs(pct) >= MATERIAL_GAP_PCT).alias("is_material"),
    )


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extract checks in one job, one row per figure.

    Both extracts are scanned once and combined with a union; every figure is
    a conditional aggregate of that union, so there is no join at all.
    """
    nat = national(spark, data_dir).select(F.lit("nat").alias("src"), "annais", F.lit(None).cast("string").alias("dpt"), "nombre")
    reg = regional(spark, data_dir).select(F.lit("dpt").alias("src"), "annais", "dpt", "nombre")
    rows = nat.unionByName(reg)
    is_nat, is_dpt = F.col("src") == "nat", F.col("src") == "dpt"
    known, unknown = known_year("annais"), is_unknown_year("annais")

    def total(where):
        return F.sum(F.when(where, F.col("nombre"))).cast("bigint")

    figures = rows.agg(
        F.count_if(is_nat).cast("bigint").alias("nat_rows"),
        F.count_if(is_dpt).cast("bigint").alias("dpt_rows"),
        total(is_nat).alias("nat_total"),
        total(is_dpt).alias("dpt_total"),
        total(is_nat & known).alias("nat_known"),
        total(is_dpt & known).alias("dpt_known"),
        total(is_nat & unknown).alias("nat_unknown"),
        total(is_dpt & unknown).alias("dpt_unknown"),
        F.count_distinct(F.when(is_nat, F.col("annais"))).cast("bigint").alias("nat_years"),
        F.count_distinct(F.when(is_dpt, F.col("annais"))).cast("bigint").alias("dpt_years"),
        F.count_distinct(F.when(is_dpt, F.col("dpt"))).cast("bigint").alias("dpt_codes"),
    )
    metrics = [
        ("nat_rows", F.col("nat_rows")),
        ("dpt_rows", F.col("dpt_rows")),
        ("nat_total", F.col("nat_total")),
        ("dpt_total", F.col("dpt_total")),
        ("total_gap", F.col("nat_total") - F.col("dpt_total")),
        ("known_gap", F.col("nat_known") - F.col("dpt_known")),
        ("unknown_gap", F.col("nat_unknown") - F.col("dpt_unknown")),
        ("nat_unknown_births", F.col("nat_unknown")),
        ("nat_years", F.col("nat_years")),
        ("dpt_years", F.col("dpt_years")),
        ("dpt_codes", F.col("dpt_codes")),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("bigint").alias("value"))
                        for name, value in metrics])
    return figures.select(F.inline(entries))


def duplicate_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grains (sex, name, year and for the regional extract department) on several rows."""
    nat = audit.grain_duplicates(national(spark, data_dir), ["sexe", "preusuel", "annais"], "nombre")
    reg = audit.grain_duplicates(regional(spark, data_dir), ["sexe", "preusuel", "annais", "dpt"], "nombre")
    cols = ["sexe", "preusuel", "annais", "dpt", "n_rows", "n_exact", "births"]
    return (nat.select(F.lit("national").alias("source"), "sexe", "preusuel", "annais",
                       F.lit(None).cast("string").alias("dpt"), "n_rows", "n_exact", "births")
            .unionByName(reg.select(F.lit("regional").alias("source"), *cols)))


# --- figures of the reference checks, each on its own ----------------------------

def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of both extracts."""
    nat, reg = national(spark, data_dir), regional(spark, data_dir)
    return (nat.agg(F.lit("nat_births").alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                    F.lit(len(nat.columns)).cast("bigint").alias("n_columns"))
            .unionByName(reg.agg(F.lit("dpt_births").alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                                 F.lit(len(reg.columns)).cast("bigint").alias("n_columns"))))


def reconcile_known_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of both extracts and their gap for known years and for the unknown year."""
    nat = national(spark, data_dir).select(F.lit("nat").alias("src"), "annais", "nombre")
    reg = regional(spark, data_dir).select(F.lit("dpt").alias("src"), "annais", "nombre")
    seg = F.when(known_year("annais"), F.lit("known")).when(is_unknown_year("annais"), F.lit("unknown"))
    rows = nat.unionByName(reg).withColumn("segment", seg).where(F.col("segment").isNotNull())
    segments = F.broadcast(rows.sparkSession.createDataFrame([("known",), ("unknown",)], "segment string"))
    agg = rows.groupBy("segment").agg(
        F.sum(F.when(F.col("src") == "nat", F.col("nombre"))).cast("bigint").alias("total_nat"),
        F.sum(F.when(F.col("src") == "dpt", F.col("nombre"))).cast("bigint").alias("total_dpt"),
    )
    out = segments.join(agg, "segment", "left")
    return out.select("segment", "total_nat", "total_dpt", (F.col("total_nat") - F.col("total_dpt")).alias("gap"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand totals of both extracts and their gap, one row."""
    rows = (national(spark, data_dir).select(F.lit("nat").alias("src"), "nombre")
            .unionByName(regional(spark, data_dir).select(F.lit("dpt").alias("src"), "nombre")))
    agg = rows.agg(F.sum(F.when(F.col("src") == "nat", F.col("nombre"))).cast("bigint").alias("total_nat"),
                   F.sum(F.when(F.col("src") == "dpt", F.col("nombre"))).cast("bigint").alias("total_dpt"))
    return agg.withColumn("gap", F.col("total_nat") - F.col("total_dpt"))


def unknown_year_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """National births of the suppressed year, one row."""
    return (national(spark, data_dir).where(is_unknown_year("annais"))
            .agg(F.sum("nombre").cast("bigint").alias("births")))
