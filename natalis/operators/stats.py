"""Summary statistics of per-period values and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_stats(values: DataFrame, bucket: str, value: str) -> DataFrame:
    """Per bucket: rounded mean, maximum, minimum and rounded sample deviation.

    Rounding is half away from zero; the deviation of a single value is NULL.
    Written as a second aggregation over the values, not as windows followed
    by DISTINCT, so it is one partial and one final aggregate.
    """
    v = F.col(value)
    return (values.groupBy(bucket).agg(
        F.round(F.avg(v)).cast("bigint").alias("avg_value"),
        F.max(v).cast("bigint").alias("max_value"),
        F.min(v).cast("bigint").alias("min_value"),
        F.round(F.stddev_samp(v)).cast("bigint").alias("stddev_value"),
    ).orderBy(F.col(bucket).asc_nulls_last()))


def ratio(num: Column, den: Column, digits: int | None) -> Column:
    """num / den, rounded to ``digits`` if given; NULL when den is 0 or NULL."""
    share = num.cast("double") / F.nullif(den, F.lit(0)).cast("double")
    return share if digits is None else F.round(share, digits)


def share_of_total(groups: DataFrame, by: list[str], value: str, out: str = "share",
                   total: str = "_total", digits: int | None = 6, small_by: bool = True) -> DataFrame:
    """Add ``total`` (sum of ``value`` over rows with the same ``by``) and ``out``.

    The totals come from their own aggregation and are joined back.  When
    ``by`` has a small fixed domain (years, decades) the totals are broadcast;
    no window gathers all rows of one key into one task.
    """
    renamed = [f"_by{i}" for i in range(len(by))]
    totals = groups.groupBy(*by).agg(F.sum(value).cast("bigint").alias(total))
    totals = totals.select(*[F.col(c).alias(r) for c, r in zip(by, renamed)], total)
    if small_by:
        totals = F.broadcast(totals)
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(by, renamed)]
    joined = groups.join(totals, cond, "inner").select(*groups.columns, total)
    return joined.withColumn(out, ratio(F.col(value), F.col(total), digits))
