"""Profiling and reconciliation of extracts: domains, sentinels, totals, gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions.text import percent_text, truncated_percent


def domain(df: DataFrame, column: str, ordered: bool = False) -> DataFrame:
    """Distinct values of one column (NULL included), optionally sorted as text."""
    out = df.select(column).distinct()
    return out.orderBy(F.col(column).asc_nulls_last()) if ordered else out


def sentinel_pairs(df: DataFrame, sentinels: dict[str, str]) -> DataFrame:
    """Distinct combinations of the columns among rows where any holds its sentinel."""
    cond = None
    for c, s in sentinels.items():
        term = F.col(c) == F.lit(s)
        cond = term if cond is None else (cond | term)
    return df.where(cond).select(*sentinels.keys()).distinct()


def totals_by_key(df: DataFrame, key: str, measure: str, out: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(measure).cast("bigint").alias(out)))


def reconcile_by_key(left: DataFrame, right: DataFrame, key: str, left_total: str, right_total: str,
                     base: str) -> DataFrame:
    """Join two per-key totals and add ``gap`` (left minus right) and its percentage text.

    ``base`` names the total the percentage is taken of.  The percentage is
    truncated toward zero and written as four right-aligned characters and
    '%'.  Keys missing on either side are dropped (inner join).
    """
    joined = left.join(right, key, "inner")
    gap = F.col(left_total) - F.col(right_total)
    return (joined.withColumn("gap", gap)
            .withColumn("gap_pct_text", percent_text(truncated_percent(F.col("gap"), F.col(base)))))


def grain_duplicates(df: DataFrame, grain: list[str], measure: str) -> DataFrame:
    """Grains (NULLs matching each other) that occur on two or more rows.

    ``n_rows`` counts the grain's rows, ``n_exact`` the rows that are exact
    copies of another row of the grain and ``births`` sums the measure.  Rows
    are first counted per whole row, which collapses repeated rows before the
    shuffle by grain.
    """
    full = df.groupBy(*grain, measure).agg(F.count(F.lit(1)).alias("_c"))
    per_grain = full.groupBy(*grain).agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("_c") >= 2, F.col("_c")).otherwise(F.lit(0))).cast("bigint").alias("n_exact"),
        F.sum(F.col(measure).cast("bigint") * F.col("_c")).cast("bigint").alias("births"),
    )
    return per_grain.where(F.col("n_rows") >= 2)


def count_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: ``n_rows`` and the number of rows where ``predicate`` holds."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(predicate).alias("n_violations"))
