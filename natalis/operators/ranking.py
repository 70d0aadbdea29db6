"""Dense ranking of aggregated groups, globally or within a partition key.

A dense rank over a whole table (``DENSE_RANK() OVER (ORDER BY ...)`` with no
partition) makes Spark move every row into one task.  That is harmless for a
few hundred groups (years, decades) but not for an open set such as names, so
:func:`dense_rank_all` ranks in a distributed way:

1. reduce the groups to their distinct order tuples (a partial aggregate, so a
   tuple shared by a third of the groups costs one row per task);
2. give each tuple a coarse *bucket*: a monotone, log-scale step of its first
   order value, or, where that takes few values, the value itself and a step of
   the next.  Equal tuples share a bucket and buckets sort like the tuples;
3. dense-rank tuples within their bucket (one task per bucket, in parallel);
4. add the number of distinct tuples in all earlier buckets, computed on the
   table of buckets, whose size is bounded by the bucket domain (a few
   thousand steps), not by the data;
5. join the ranks back to the groups on the tuple.  Adaptive execution
   broadcasts the ranked tuples when they prove small at run time and splits
   a tuple that many groups share.

The bucket function is a pure function of the values, so a recomputed task
after an executor loss gets the same rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One key of a sort order.

    ``descending`` orders put NULL first and ascending ones put it last, the
    way SQL engines that treat NULL as the largest value order them.
    ``few_values`` marks integers from a small fixed domain, such as a number of
    years: most rows may share one of them.
    """

    column: str
    descending: bool = True
    few_values: bool = False

    @property
    def nulls_first(self) -> bool:
        return self.descending

    def sort_column(self) -> Column:
        c = F.col(self.column)
        return c.desc_nulls_first() if self.descending else c.asc_nulls_last()


def desc(column: str, few_values: bool = False) -> Order:
    return Order(column, True, few_values)


def asc(column: str) -> Order:
    return Order(column, False)


# Steps per doubling of a value in the coarse bucket of an order key.
BUCKET_STEPS_PER_DOUBLING = 16


def _coarse_step(v: Column) -> Column:
    """Monotone non-decreasing integer step of a numeric value (log scale)."""
    magnitude = F.floor(F.log2(F.abs(v).cast("double") + F.lit(1.0)) * BUCKET_STEPS_PER_DOUBLING)
    return (F.signum(v.cast("double")) * magnitude).cast("int")


def _bucket_columns(order: list[Order]) -> list[Column]:
    """Bucket of a tuple: for each key, the position of NULL and a step of the value.

    Keys with few values are their own steps.  The first other key gets a coarse
    step and is the last one looked at, so buckets sort exactly like the tuples
    they hold, whatever the later keys are.
    """
    columns = []
    for number, key in enumerate(order):
        v = F.col(key.column)
        step = v.cast("int") if key.few_values else _coarse_step(v)
        columns += [F.when(v.isNull(), F.lit(0 if key.nulls_first else 2)).otherwise(F.lit(1)).alias(f"_b{number}n"),
                    F.coalesce(-step if key.descending else step, F.lit(0)).alias(f"_b{number}s")]
        if not key.few_values:
            break
    return columns


def dense_rank_all(df: DataFrame, order: list[Order], out: str = "rnk",
                   partition: list[str] | None = None) -> DataFrame:
    """Add a dense rank of the rows of ``df`` by ``order`` (numeric keys).

    Equal order tuples share a rank and ranks have no gaps.  With
    ``partition`` the rank restarts for each value of those keys (NULL is a
    value of its own), like ``DENSE_RANK() OVER (PARTITION BY ...)``, yet a
    partition value holding most rows is still spread over its buckets.
    Distributed as described in the module docstring.
    """
    part = list(partition or [])
    keys = [o.column for o in order]
    tuples = df.select(*part, *keys).distinct()
    bucketed = tuples.select(*part, *keys, *_bucket_columns(order))
    bucket_keys = [*part, *[c for c in bucketed.columns if c.startswith("_b")]]

    local = bucketed.withColumn(
        "_local",
        F.dense_rank().over(Window.partitionBy(*bucket_keys).orderBy(*[o.sort_column() for o in order])),
    )
    sizes = bucketed.groupBy(*bucket_keys).agg(F.count(F.lit(1)).alias("_n"))
    steps = [c for c in bucket_keys if c not in part]
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*part).orderBy(*steps)
                             .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    # Without a partition the offsets hold one row per bucket, a domain of a
    # few thousand steps (for each value of a key that has few) whatever the
    # data, so they are broadcast.  With one they grow with the partition domain
    # and adaptive execution decides.
    if not part:
        offsets = F.broadcast(offsets)
    off_cols = {c: f"_o{i}" for i, c in enumerate(bucket_keys)}
    offsets = offsets.select(*[F.col(c).alias(a) for c, a in off_cols.items()], "_offset")
    on_bucket = [F.col(c).eqNullSafe(F.col(a)) for c, a in off_cols.items()]
    renamed = [f"_k{i}" for i in range(len(part) + len(keys))]
    ranked = (
        local.join(offsets, on_bucket, "inner")
        .select(*[F.col(k).alias(r) for k, r in zip([*part, *keys], renamed)],
                (F.col("_local") + F.col("_offset")).cast("bigint").alias(out))
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip([*part, *keys], renamed)]
    joined = df.join(ranked, cond, "inner")
    return joined.select(*df.columns, out)


def dense_rank_small(df: DataFrame, order: list[Order], out: str = "rnk") -> DataFrame:
    """Dense rank in a single window: only for inputs of bounded size."""
    return df.withColumn(out, F.dense_rank().over(Window.orderBy(*[o.sort_column() for o in order])).cast("bigint"))


def rank_groups(df: DataFrame, keys: list[str], measures: dict[str, Column], order: list[Order],
                where: Column | None = None, bounded_keys: bool = False, out: str = "rnk") -> DataFrame:
    """Filter, group, aggregate and dense-rank all groups.

    Output columns: ``out``, the keys, then the measures in the given order.
    ``bounded_keys`` marks keys with a small fixed domain (years, decades),
    which are ranked in one window; open key sets use :func:`dense_rank_all`.
    """
    src = df if where is None else df.where(where)
    groups = src.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])
    ranker = dense_rank_small if bounded_keys else dense_rank_all
    ranked = ranker(groups, order, out)
    return ranked.select(out, *keys, *measures.keys())


def top_k_per_group(df: DataFrame, partition: list[str], order: list[Order], k: int,
                    out: str = "rnk") -> DataFrame:
    """Keep rows whose dense rank within ``partition`` is at most ``k`` (ties kept).

    Spark plans a filter on a rank as a group limit that also runs before the
    shuffle, so each task forwards at most the top ``k`` tuples of each
    partition key and a key that holds most rows does not flood one task.
    """
    w = Window.partitionBy(*partition).orderBy(*[o.sort_column() for o in order])
    ranked = df.withColumn(out, F.dense_rank().over(w)).where(F.col(out) <= k)
    return ranked.withColumn(out, F.col(out).cast("bigint"))
