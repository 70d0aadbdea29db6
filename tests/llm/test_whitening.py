import numpy as np
import pytest
from pyspark.sql import functions as F

from natalis.llm.whitening import whiten

SCHEMA = "vec_id int, embedding array<double>, whitened string"


def plain_whitening(vectors: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Covariance of the grid places and each row's squared distance, straight from their definition."""
    places = np.floor(64 * vectors) + 1_000_000
    weights = copies / copies.sum()
    centred = places - weights @ places
    return (centred.T * weights) @ centred, centred


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_match_the_definition(spark, weigh_copies):
    rng = np.random.default_rng(5)
    distinct = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 40
    copies = rng.integers(1, 4, 60)
    copies[0] = 70  # more than half of all rows
    rows = [(i, v.tolist(), "given") for i, v in enumerate(np.repeat(distinct, copies, axis=0))]
    broken = [(-1, None, "x"), (-2, [1.0, None, 1.0, 1.0, 1.0], "x"), (-3, [float("nan")] * 5, "x"),
              (-4, [float("inf")] * 5, "x"), (-5, [1.0, 2.0], "x"), (-6, [], "x"), (-7, [1e300] * 5, "x")]
    found = whiten(spark.createDataFrame(rows + broken, SCHEMA), weigh_copies, components=3).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [r[0] for r in rows]

    weights = copies if weigh_copies else np.ones_like(copies)
    covariance, centred = plain_whitening(distinct, weights)
    values, axes = np.linalg.eigh(covariance)
    expected = np.repeat((centred @ axes / np.sqrt(values))[:, :-4:-1], copies, axis=0)
    got = np.array([r.whitened for r in found])
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-9)
    assert np.allclose(found[0].explained, values[:-4:-1] / values.sum())
    assert found[0].identity_error < 1e-10
    n = int(weights.sum())
    places = (np.floor(64 * distinct) + 1_000_000).astype(int)
    exact = ((n * places - weights @ places) ** 2).sum(axis=1)
    assert [r.deviation for r in found] == np.repeat(exact, copies).tolist()
    assert {r.fit_weight for r in found} == {n}


def test_tables_without_variance(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whiten(none).collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, [1.0, 2.0], None)], SCHEMA)
    assert [(r.whitened, r.deviation) for r in whiten(same).collect()] == [([], 0)] * 3


def test_huge_entries_keep_exact_sums(spark):
    rows = spark.createDataFrame([(1, [2.0 ** 45, 0.0]), (2, [-2.0 ** 45, 1.0]), (3, [0.5, 0.0])], "vec_id int, embedding array<double>")
    found = whiten(rows).select("vec_id", "deviation", F.size("whitened").alias("size")).collect()
    assert all(r.deviation is None for r in found if r.vec_id < 3)
    assert found[0].size >= 1
