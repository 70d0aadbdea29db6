"""Iterative proportional fitting (raking) of a two-way table of cells.

Cells are adjusted in turn so that their sums over *column* keys match column
targets and their sums over *row* keys match row targets.  A raked cell is its
seed times one factor of its column and one of its row, and the row's factor
follows from those of the columns.  So only the column factors are iterated on.
A row is a small group (a name, sex and year spread over departments) and is
gathered once; a step then reads the rows where they lie and returns one sum per
column.  Column groups are few (departments by year).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 3  # between two looks at how near the columns are


def column_factors(cells: DataFrame, row_keys: list[str], col_keys: list[str], value: str, row_target: str,
                   col_targets: DataFrame, col_target: str, tolerance: float = 1e-3) -> DataFrame:
    """``col_keys, factor``: what the seeds of each column are multiplied by to meet both margins.

    ``cells`` holds the seed ``value`` and, per row, its ``row_target``.
    ``col_targets`` has ``col_keys`` and ``col_target``.  Rows or columns
    without a target, or whose current sum is zero, are left as they are.  Rows
    with proportional seeds can be given as one row with the sum of their seeds
    and targets.  Iteration ends when every column is within ``tolerance`` of
    its target, relatively, or when three more steps hardly bring the columns
    nearer, as with margins that exclude each other.
    """
    seeds = cells.groupBy(*col_keys).agg(F.sum(value).cast("double").alias("_sum"))
    columns = (seeds.join(col_targets.select(*col_keys, F.col(col_target).cast("double").alias("_target")), col_keys, "left")
               .withColumn("_column", F.row_number().over(Window.orderBy(*col_keys)) - 1).checkpoint())
    numbered = columns.select("_column", *(F.col(k).alias(f"_{k}") for k in col_keys))
    # Rows meet by a hash of their keys, which is cheaper to sort; the rows' own factors are taken from the keys themselves.
    rows = (cells.join(F.broadcast(numbered), reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in col_keys)))
            .select(F.xxhash64(*row_keys).alias("row"), "_column", F.col(value).cast("double"), F.col(row_target).cast("double"))
            .repartition("row").sortWithinPartitions("row")
            .mapInArrow(_pack_rows, "begins binary, columns binary, seeds binary, targets binary").checkpoint())

    margins = columns.select("_column", "_sum", "_target").toArrow().sort_by("_column")
    sums, targets = (margins.column(c).to_pandas().to_numpy(float) for c in ("_sum", "_target"))
    factors, before = np.ones(len(sums)), float("inf")
    while len(sums):
        for _ in range(STEPS):
            open_ = (sums > 0) & ~np.isnan(targets)
            factors[open_] *= targets[open_] / sums[open_]
            sums = _column_sums(rows, factors)
        wanted = targets > 0
        error = np.abs(sums[wanted] / targets[wanted] - 1).max(initial=0)
        if error <= tolerance or error > 0.9 * before:
            break
        before = error
    found = cells.sparkSession.createDataFrame(list(enumerate(factors.tolist())), "_column int, factor double")
    return columns.join(F.broadcast(found), "_column").select(*col_keys, "factor")


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole rows from cells that are sorted by row: where each row begins, its target, and its cells."""

    def block(row: np.ndarray, column: np.ndarray, seed: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
        begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (begins, column, seed, target[begins])],
                                          names=["begins", "columns", "seeds", "targets"])

    rest = [np.zeros(0, kind) for kind in (np.int64, np.int32, float, float)]
    for batch in batches:
        if batch.num_rows:
            cells = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns)]
            last = np.searchsorted(cells[0], cells[0][-1])  # this row may go on in the next batch
            if last:
                yield block(*(c[:last] for c in cells))
            rest = [c[last:] for c in cells]
    if len(rest[0]):
        yield block(*rest)


def _column_sums(rows: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Each column's sum after its seeds are multiplied by its factor and every row then meets its target."""
    shared = rows.sparkSession.sparkContext.broadcast(factors)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = shared.value
        sums = np.zeros(len(factors))
        for batch in batches:
            for packed in zip(*(c.to_pylist() for c in batch.columns)):
                begins, columns, seeds, targets = map(np.frombuffer, packed, (np.int64, np.int32, float, float))
                values = seeds * factors[columns]
                now = np.add.reduceat(values, begins)
                scale = np.divide(targets, now, out=np.ones(len(now)), where=(now > 0) & ~np.isnan(targets))
                np.add.at(sums, columns, values * np.repeat(scale, np.diff(begins, append=len(columns))))
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(sums[found])], names=["column", "sum"])

    found = rows.mapInArrow(add, "column int, sum double").groupBy("column").agg(F.sum("sum").alias("sum")).toArrow()
    shared.destroy()
    sums = np.zeros(len(factors))
    sums[found.column("column").to_numpy()] = found.column("sum").to_numpy()
    return sums


def apply_factors(cells: DataFrame, factors: DataFrame, row_keys: list[str], col_keys: list[str], value: str,
                  row_target: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` times the column's factor, scaled so that every row meets its target exactly.

    Cells with a zero seed stay zero.
    """
    other = factors.select("factor", *(F.col(k).alias(f"_{k}") for k in col_keys))
    scaled = (cells.join(F.broadcast(other), reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in col_keys)), "left")
              .withColumn(out, F.col(value).cast("double") * F.coalesce("factor", F.lit(1.0))))
    row_sum = F.sum(out).over(Window.partitionBy(*row_keys))
    return scaled.withColumn(out, F.when((row_sum > 0) & F.col(row_target).isNotNull(), F.col(out) * F.col(row_target) / row_sum)
                             .otherwise(F.col(out))).select(*cells.columns, out)
