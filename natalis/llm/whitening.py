"""Whitening of embeddings by the covariance of their distinct vectors.

Vectors are placed on an integer grid.  Identical ones are grouped first, so the
covariance is one matrix product over distinct vectors, weighed by their copies
or equally, and each distinct vector is whitened once.  Sums are exact integers
and every vector is centred before it is multiplied, so a mean far from zero
costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.session import checkpoint_dir

GRID = 64  # steps per unit
ORIGIN = 1_000_000
LARGEST = float(2 ** 46)  # of an entry, so that its place on the grid is exact
HOT_SHARE = 1000  # a vector with more than one in so many rows is joined by broadcast: fewer than so many exist


def on_grid(vector: str):
    """A vector's place on the integer grid; null where an entry is missing, not finite or too large."""
    entries = F.col(vector).cast("array<double>")
    places = F.transform(entries, lambda c: F.floor(c * GRID) + F.lit(ORIGIN).cast("long"))
    return F.when(F.forall(entries, lambda c: F.abs(c) < LARGEST), places)


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy().reshape(len(column), -1)


def _deviations(places: np.ndarray, count: int, totals: np.ndarray) -> np.ndarray:
    """``count * places - totals`` exactly, in Python's integers where 64 bits might not do."""
    bound = count * int(np.abs(places).max(initial=0)) + max(map(abs, totals), default=0)
    kind = np.int64 if bound < 2 ** 62 else object
    return places.astype(kind) * count - totals.astype(kind)


def _squared_length(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares per row; null where a long cannot hold one."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest ** 2 * deviations.shape[1] >= 2 ** 63:
        deviations = deviations.astype(object)
    return [s if s < 2 ** 63 else None for s in map(int, (deviations * deviations).sum(axis=1))]


def _summed(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all batches, place by place; its size depends on the dimension alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            values = [Decimal(int(v)) for v in total] if kind.startswith("decimal") else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total)), pa.int64()),
                 pa.array(values, pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())],
                names=["place", "value"])

    sums = table.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sorted(sums.collect())
    return np.array([int(v) if kind.startswith("decimal") else v for _, v in found],
                    object if kind.startswith("decimal") else float)


def whiten(vectors: DataFrame, weigh_copies: bool = False, components: int = 16,
           vector: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` with ``whitened``, its coordinates along the strongest components.

    More columns are added: ``deviation``, the exact squared distance from the
    mean times the squared weight of all vectors; ``fit_weight``, that weight;
    ``explained``, each component's part of the variance; and
    ``identity_error``, how far the covariance of the whitened vectors is from
    the identity.  Given columns of these names are replaced.

    Rows are left out if their vector is null, has missing, non-finite or huge
    entries, or another length than most have.  Repeated rows are returned each.
    Directions without variance are no components, so equal vectors get an empty
    ``whitened``.  An empty table gives no rows.
    """
    checkpoint_dir(vectors.sparkSession)
    added = ["whitened", "deviation", "fit_weight", "explained", "identity_error"]
    rows = vectors.drop(*added, "grid_places").withColumn("grid_places", on_grid(vector)).where("size(grid_places) > 0")
    distinct = rows.groupBy("grid_places").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    lengths = distinct.groupBy(F.size("grid_places").alias("length")).agg(F.sum("copies").alias("n"), F.sum(F.lit(1)).alias("d"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    length, n_rows, n_distinct = most or (1, 0, 0)
    distinct = distinct.where(F.size("grid_places") == length)

    def weights(batch: pa.RecordBatch) -> np.ndarray:
        copies = batch.column("copies").to_numpy()
        return copies if weigh_copies else np.ones_like(copies)

    def weighed(batch: pa.RecordBatch) -> np.ndarray:
        places, weight = _matrix(batch, "grid_places"), weights(batch)
        exact = int(np.abs(places).max()) * int(weight.sum()) >= 2 ** 62
        return weight.astype(object if exact else np.int64) @ places.astype(object if exact else np.int64)

    count = n_rows if weigh_copies else n_distinct
    totals = _summed(distinct, lambda batch: weighed(batch).astype(object), "decimal(38,0)")

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _deviations(_matrix(batch, "grid_places"), count, totals).astype(float) / count
        return ((centred.T * weights(batch)) @ centred).ravel()

    side = len(totals)
    values, axes = np.linalg.eigh(_summed(distinct, scatter, "double").reshape(side, side) / max(count, 1))
    values, axes = values[::-1], axes[:, ::-1]
    variance = float(values.sum())
    kept = np.flatnonzero(values > variance * 1e-13)[:components]
    explained = values[kept] / variance if len(kept) else np.zeros(0)
    turn = axes[:, kept] / np.sqrt(values[kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                exact = _deviations(_matrix(batch, "grid_places"), count, totals)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list((exact.astype(float) / count) @ turn), pa.list_(pa.float64())),
                     pa.array(_squared_length(exact), pa.int64())],
                    names=[*batch.schema.names, "whitened", "deviation"])

    whitened = distinct.mapInArrow(
        project, "grid_places array<bigint>, copies long, whitened array<double>, deviation long").checkpoint()

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        found = _matrix(batch, "whitened")
        return np.concatenate([weights(batch) @ found, ((found.T * weights(batch)) @ found).ravel()])

    error = 0.0
    if len(kept):
        sums = _summed(whitened, spread, "double") / count
        mean, products = sums[:len(kept)], sums[len(kept):].reshape(len(kept), -1)
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(len(kept))).max())

    found = whitened.drop("copies")
    is_hot = F.col("copies") * HOT_SHARE > n_rows
    hot = F.broadcast(whitened.where(is_hot).drop("copies"))
    joined = rows.join(hot, "grid_places").unionByName(
        rows.join(hot.select("grid_places"), "grid_places", "left_anti").join(found, "grid_places"))
    return joined.drop("grid_places").withColumns({
        "fit_weight": F.lit(count).cast("long"),
        "explained": F.lit(explained.tolist()).cast("array<double>") if len(kept) else F.array().cast("array<double>"),
        "identity_error": F.lit(error)})
