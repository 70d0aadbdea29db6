"""Raking against a plain fit of the whole table."""

import numpy as np
import pytest

from natalis.operators import rake


def test_raking_equals_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 9, (40, 6)).astype(float)
    seeds[30:] = np.outer(np.arange(1, 11), seeds[0] + 1)  # proportional rows
    targets = rng.integers(1, 50, 40).astype(float)
    wanted = rng.random(6) + 0.5
    wanted *= targets.sum() / wanted.sum()
    plain = seeds.copy()
    for _ in range(300):
        plain *= wanted / plain.sum(axis=0)
        plain *= (targets / plain.sum(axis=1))[:, None]

    cells = lambda rows: spark.createDataFrame(
        [(i, j, float(s[j]), float(t)) for i, s, t in rows for j in range(6)], "row int, col int, seed double, target double")
    columns = spark.createDataFrame([(j, float(w)) for j, w in enumerate(wanted)], "col int, wanted double")
    every = cells((i, seeds[i], targets[i]) for i in range(40))
    together = cells([*((i, seeds[i], targets[i]) for i in range(30)), (99, seeds[30:].sum(axis=0), targets[30:].sum())])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # rows go on from one batch to the next
    try:
        for fitted in (every, together):
            factors = rake.column_factors(fitted, ["row"], ["col"], "seed", "target", columns, "wanted", tolerance=1e-9)
            for r in rake.apply_factors(every, factors, ["row"], ["col"], "seed", "target", "raked").collect():
                assert r.raked == pytest.approx(plain[r.row, r.col], rel=1e-5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_rows_and_columns_without_a_target_keep_their_sums(spark):
    cells = spark.createDataFrame([(1, None, 2.0, None), (1, 1, 3.0, None), (None, 1, 0.0, 5.0)],
                                  "row int, col int, seed double, target double")
    columns = spark.createDataFrame([(2, 9.0)], "col int, wanted double")
    factors = rake.column_factors(cells, ["row"], ["col"], "seed", "target", columns, "wanted")
    raked = rake.apply_factors(cells, factors, ["row"], ["col"], "seed", "target", "raked")
    assert sorted(r.raked for r in raked.collect()) == [0.0, 2.0, 3.0]
