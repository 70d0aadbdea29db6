"""Exact integer allocation of targets over detail rows (largest remainder).

Each row with value ``n`` in a group whose detail sums to ``S`` and whose
target is ``T`` gets ``(n*T) div S``; the group's shortfall is handed out one
unit at a time to the rows with the largest ``(n*T) mod S``, ties broken by
the given columns.  The adjusted values then sum to ``T`` exactly and each
is within 1 of ``n*T/S``.

Picking "the first m rows of a group in a given order" must not sort a whole
group in one task, since one group (a year) can hold a large share of the rows.
Rows with the same value have the same remainder, so a table of rows per group
and value gives every sum, the shortfall and the remainder at which it runs out.
Only rows at that remainder need the other columns: they are counted per value
of the first and then of the others together, which narrows them down to copies
of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.operators.ranking import Order

_WIDE = "decimal(38,0)"


def _before(o: Order, key: Column, threshold: Column) -> Column:
    """``key`` sorts strictly before ``threshold`` under order ``o``."""
    if o.descending:
        return (key.isNull() & threshold.isNotNull()) | (key > threshold)
    return (key.isNotNull() & threshold.isNull()) | (key < threshold)


def _running_out(counts: DataFrame, group: str, o: Order) -> DataFrame:
    """Per group, the value of ``o`` at which ``_need`` rows are reached, and how many of its rows count.

    ``counts`` has one row per group and value: ``_rows`` and the group's ``_need``.
    """
    in_order = Window.partitionBy(group).orderBy(o.sort_column())
    until = counts.withColumn("_until", F.sum("_rows").over(in_order))
    found = until.where((F.col("_until") >= F.col("_need")) & (F.col("_until") - F.col("_rows") < F.col("_need")))
    return found.withColumn("_need", F.col("_need") - F.col("_until") + F.col("_rows")).drop("_until", "_rows")


def _at_hand(table: DataFrame) -> DataFrame:
    """A table of one row per group, computed once."""
    return F.broadcast(table.sparkSession.createDataFrame(table.collect(), table.schema))


def allocate_to_totals(detail: DataFrame, group: str, value: str, target: Column, eligible: Column,
                       tie_break: list[str], out: str) -> DataFrame:
    """Add ``out``: ``value`` rescaled so eligible groups sum exactly to ``target``.

    ``target`` is a column of ``detail`` holding the group's target (joined
    beforehand), ``eligible`` marks groups to rescale; other rows, and groups
    without a target or whose detail sums to 0, keep ``value``.  NULL values
    stay NULL.  Groups are few, such as years.
    """
    n = F.col(value)
    active = F.coalesce(eligible & n.isNotNull() & target.isNotNull(), F.lit(False))
    # Missing values come last, also within the second key.
    later = F.struct(*(part for c in tie_break[1:] for part in (F.col(c).isNull(), F.col(c)))) if tie_break[1:] else F.lit(0)
    rows = detail.withColumns({"_t": target.cast("bigint"), "_active": active, "_key0": F.col(tie_break[0]), "_key1": later})
    tie_break = ["_key0", "_key1"][:len(tie_break)]
    scaled = n.cast(_WIDE) * F.col("_t").cast(_WIDE)
    base = F.call_function("div", scaled, F.col("_s").cast(_WIDE)).cast("bigint")
    rest = (scaled % F.col("_s").cast(_WIDE)).cast("bigint")

    whole = Window.partitionBy(group)
    values = (rows.where("_active").groupBy(group, value, "_t").agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_s", F.sum(n.cast("bigint") * F.col("_rows")).over(whole)).where("_s > 0")
              .withColumn("_need", F.col("_t") - F.sum(base * F.col("_rows")).over(whole)))
    per_rest = values.groupBy(group, "_s", "_need", rest.alias("_rest")).agg(F.sum("_rows").alias("_rows"))
    # A group without a shortfall has no threshold: none of its rows gets a unit.
    sums = values.select(group, "_s").distinct()
    found = _running_out(per_rest, group, Order("_rest", True)).select(group, F.col("_rest").alias("_at_rest"), "_need")
    plan = _at_hand(sums.join(found, group, "left"))

    for i, column in enumerate(tie_break):
        tied = rows.where("_active").join(plan, group).where(rest == F.col("_at_rest"))
        for j, earlier in enumerate(tie_break[:i]):
            tied = tied.where(F.col(earlier).eqNullSafe(F.col(f"_at{j}")))
        counts = tied.groupBy(group, column, "_need").agg(F.count(F.lit(1)).alias("_rows"))
        at = _running_out(counts, group, Order(column, False)).select(group, F.col(column).alias(f"_at{i}"), "_need")
        plan = _at_hand(plan.drop("_need").join(at, group, "left"))

    keyed = rows.join(plan, group, "left").withColumn("_active", F.col("_active") & F.col("_s").isNotNull())
    tied, ahead = F.lit(True), F.lit(False)
    for i, column in reversed(list(enumerate(tie_break))):
        key, at = F.col(column), F.col(f"_at{i}")
        ahead = _before(Order(column, False), key, at) | (key.eqNullSafe(at) & ahead)
        tied = tied & key.eqNullSafe(at)
    at_rest = rest == F.col("_at_rest")
    unit = F.coalesce((rest > F.col("_at_rest")) | (at_rest & ahead), F.lit(False))
    last = F.coalesce(F.col("_active") & at_rest & tied, F.lit(False))
    cols = [*detail.columns, out]
    plain = keyed.where(~last).withColumn(
        out, F.when(F.col("_active"), base + unit.cast("bigint")).otherwise(n.cast("bigint"))).select(*cols)
    # Copies of one row per group reach this window.
    copy = F.row_number().over(Window.partitionBy(group).orderBy(F.lit(1)))
    copies = keyed.where(last).withColumn(out, base + (copy <= F.col("_need")).cast("bigint")).select(*cols)
    return plain.unionByName(copies)
