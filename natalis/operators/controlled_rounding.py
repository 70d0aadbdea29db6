"""Whole numbers for a two-way table whose rows and columns have given sums.

A row with sum ``m`` and a column with sum ``g`` share ``m * g / total``.  Every
cell first gets the whole part of that.  What is left of a row is less than one
for each column, and it goes, one by one, to the columns that lack most, which
always works out.  Cells then differ from their share by at most one.

A large table is divided twice: groups of rows first share the columns' sums, and
then the rows of each group share what their group got.  No task sees more than
the groups, or the rows of one group, and cells stay within two of their share.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_GROUP = 2000


def round_table(rows: np.ndarray, columns: np.ndarray) -> Iterable[np.ndarray]:
    """The whole numbers of each row; both margins are whole and have the same total."""
    total = int(columns.sum())
    left = columns.copy()
    shares = []
    for row in rows.tolist():
        # Products are taken in Python's integers where 64 bits might not hold them.
        wide = columns if row * total < 2 ** 62 else columns.astype(object)
        share = (wide * row // max(total, 1)).astype(np.int64)
        shares.append(share)
        left -= share
    for row, share in zip(rows.tolist(), shares):
        missing = row - int(share.sum())
        if missing:
            most = np.argsort(-left, kind="stable")[:missing]
            share[most] += 1
            left[most] -= 1
        yield share


def _divide(rows: DataFrame, row_keys: list[str], columns: DataFrame, column_key: str, groups: list[str]) -> DataFrame:
    """``groups, row_keys, column_key, share``: each group of rows divided among its own columns' sums."""
    # Both sides often come from one table; new names keep their columns apart.
    rows, columns = rows.toDF(*rows.columns), columns.toDF(*columns.columns)
    given = {f.name: f.dataType.simpleString() for f in [*rows.schema, *columns.schema]}
    names = [*groups, *row_keys, column_key]

    def divide(row: pd.DataFrame, column: pd.DataFrame) -> pd.DataFrame:
        row = row.sort_values(row_keys, ignore_index=True)
        column = column.sort_values(column_key, ignore_index=True)
        cells = []
        for i, share in enumerate(round_table(row["total"].to_numpy(), column["total"].to_numpy())):
            at = np.flatnonzero(share)
            cells.append((np.full(len(at), i), at, share[at]))
        i, j, share = (np.concatenate(x) for x in zip(*cells)) if cells else np.zeros((3, 0), int)
        out = row.loc[i, [*groups, *row_keys]].reset_index(drop=True)
        return out.assign(**{column_key: column[column_key].to_numpy()[j], "share": share})

    return rows.groupBy(*groups).cogroup(columns.groupBy(*groups)).applyInPandas(
        divide, ", ".join(f"`{n}` {given[n]}" for n in names) + ", share long")


def share_margins(rows: DataFrame, row_keys: list[str], columns: DataFrame, column_key: str, table: str,
                  rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """``table, row_keys, column_key, share`` for the cells with a share, in each of many tables.

    ``rows`` and ``columns`` have the key ``table``, their own keys and ``total``,
    a whole number from 0 on; both totals of a table are the same.  Cells that get
    nothing are left out.
    """
    # The number of groups follows the largest table.
    most = rows.groupBy(table).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    grouped = rows.withColumn("row_group", F.pmod(F.xxhash64(*row_keys), F.lit(most // rows_per_group + 1)))
    groups = grouped.groupBy(table, "row_group").agg(F.sum("total").alias("total"))
    parts = _divide(groups, ["row_group"], columns, column_key, [table])
    return _divide(grouped, row_keys, parts.withColumnRenamed("share", "total"), column_key, [table, "row_group"]).drop("row_group")
