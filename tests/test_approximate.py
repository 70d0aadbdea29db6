"""Approximate answers stay within their stated tolerances of the exact ones."""

import pytest
from pyspark.sql import functions as F

from natalis.plans import approximate
from natalis.plans.clean import clean_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_names_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    approx = {r.annee: r.n_names_approx for r in approximate.approx_names_per_year(spark, folder).collect()}
    exact = {r.annee: r.n for r in clean_rows(spark, folder).groupBy("annee")
             .agg(F.countDistinct("prenom").alias("n")).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_median_rank_within_bounds(spark, dataset):
    folder = data_dir(dataset)
    values = (clean_rows(spark, folder).groupBy("decade", "annee", "prenom")
              .agg(F.sum("nombre").alias("v")).where(F.col("v").isNotNull()).collect())
    per = {}
    for r in values:
        per.setdefault(r.decade, []).append(r.v)
    for r in approximate.approx_median_births_per_name(spark, folder).collect():
        vs = sorted(per.get(r.decade, []))
        assert r.n_values == len(vs)
        below = sum(1 for v in vs if v < r.median_approx)
        upto = sum(1 for v in vs if v <= r.median_approx)
        n = len(vs)
        # Some rank of the value (ties span a range) lies within 49%..51% of n.
        assert below <= 0.51 * n + 1 and upto >= 0.49 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_frequent_names(spark, dataset):
    folder = data_dir(dataset)
    got = {(r.annee, r.prenom): r.births_approx
           for r in approximate.approx_frequent_names_per_year(spark, folder).collect()}
    per = (clean_rows(spark, folder).where(F.col("annee").isNotNull())
           .groupBy("annee", "prenom").agg(F.sum("nombre").alias("b")).collect())
    totals = {}
    for r in per:
        totals[r.annee] = totals.get(r.annee, 0) + (r.b or 0)
    for r in per:
        if r.prenom is None or r.b is None:
            continue
        share = r.b / totals[r.annee] if totals[r.annee] else 0
        if share >= 0.01:
            assert abs(got[(r.annee, r.prenom)] - r.b) <= 0.001 * totals[r.annee]
        elif share < 0.009:
            assert (r.annee, r.prenom) not in got
