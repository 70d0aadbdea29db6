"""Latest version per key, chosen by an order that does not depend on arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], carry: list[str],
                   where: Column | None = None) -> DataFrame:
    """One row per ``key``: the ``carry`` columns of its row with the largest ``order`` tuple.

    ``max_by`` on a struct is a partial aggregate: each task forwards one
    candidate per key, so a key with many versions does not gather them in
    one place.  Ties on ``order`` must be broken by including a unique column.
    """
    src = df if where is None else df.where(where)
    best = F.max_by(F.struct(*carry), F.struct(*order))
    return src.groupBy(key).agg(best.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in carry])
