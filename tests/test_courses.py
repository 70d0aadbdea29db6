"""Jobs and operators without reference SQL, against plain versions on small made-up rows."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from natalis.operators.controlled_rounding import round_table, share_margins
from natalis.operators.piecewise import fit_line, straight_pieces
from natalis.plans import approximate, completion, history, list_origins
from natalis.sources.tables import NATIONAL_SCHEMA, REGIONAL_SCHEMA, national, regional
from tests.conftest import data_dir


def margins(rng, n_rows, n_columns):
    cells = rng.integers(0, 4, (n_rows, n_columns)) * rng.integers(0, 2, (n_rows, 1))
    return cells.sum(axis=1), cells.sum(axis=0)


def test_rounded_tables_meet_both_margins():
    rng = np.random.default_rng(1)
    for _ in range(200):
        rows, columns = margins(rng, int(rng.integers(1, 40)), int(rng.integers(1, 12)))
        cells = np.array(list(round_table(rows, columns)))
        assert (cells >= 0).all() and (cells.sum(axis=1) == rows).all() and (cells.sum(axis=0) == columns).all()
        assert (np.abs(cells - np.outer(rows, columns) / max(1, rows.sum())) <= 1).all()


def test_divided_tables_meet_both_margins(spark):
    rng = np.random.default_rng(2)
    tables = {t: margins(rng, 90, 7) for t in ("a", "b")}
    rows = spark.createDataFrame([(t, i, int(n)) for t, (r, _) in tables.items() for i, n in enumerate(r)], "t string, i int, total long")
    columns = spark.createDataFrame([(t, j, int(n)) for t, (_, c) in tables.items() for j, n in enumerate(c)], "t string, j int, total long")
    found = share_margins(rows, ["i"], columns, "j", "t", rows_per_group=10).collect()
    for t, (row_sums, column_sums) in tables.items():
        cells = np.zeros((90, 7), int)
        for r in found:
            if r.t == t:
                cells[r.i, r.j] += r.share
        assert (cells.sum(axis=1) == row_sums).all() and (cells.sum(axis=0) == column_sums).all() and (cells >= 0).all()
        assert (np.abs(cells - np.outer(row_sums, column_sums) / row_sums.sum()) < 2).all()


def test_completed_table_meets_names_and_departments(spark):
    nat = spark.createDataFrame([("1", "A", "1970", 10), ("1", " A ", "1970", 1), ("2", None, "1970", 5), ("1", "B", "1970", 3),
                                 ("1", "A", "1950", 9), ("1", "A", "XXXX", 7), ("1", "C", "1980", 4)], NATIONAL_SCHEMA)
    reg = spark.createDataFrame([("1", "A", "1970", "01", 4), ("1", "A", "1970", "02", 2), ("1", "B", "1970", "02", 5),
                                 ("1", "B", "1970", "03", 5), ("1", "A", "1950", "01", 2), ("1", "A", "1990", "01", 2),
                                 ("1", "A", "XXXX", "XX", 7)], REGIONAL_SCHEMA)
    rows = completion.completed_regional(reg, nat).collect()
    names, departments = defaultdict(int), defaultdict(int)
    for r in rows:
        names[r.annais, r.sexe, r.preusuel] += r.births
        departments[r.annais, r.dpt] += r.births
    assert names == {("1970", "1", "A"): 11, ("1970", "2", None): 5, ("1970", "1", "B"): 3,
                     ("1950", "1", "A"): 2, ("1990", "1", "A"): 2}
    # B comes down from 5 and 5 to 2 and 1, so departments start at 4, 4 and 1 of 19.
    assert [departments["1970", d] for d in ("01", "02", "03")] == [9, 8, 2]
    assert {(r.dpt, r.preusuel): r.regional_births for r in rows if r.annais == "1970" and r.regional_births} == {
        ("01", "A"): 4, ("02", "A"): 2, ("02", "B"): 5, ("03", "B"): 5}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_completed_extract_meets_every_name(spark, dataset):
    nat = national(spark, data_dir(dataset))
    completed = completion.completed_regional(regional(spark, data_dir(dataset)), nat)
    assert completion.missed_totals(completed, nat).count() == 0


def test_pieces_equal_the_best_of_all_cuts():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 13):
        x, y = np.arange(1900.0, 1900 + n), rng.normal(size=n)
        y[n // 2:] += 9 * x[n // 2:] - 9 * 1900
        costs = []
        for m in range(1, max(2, n // 3 + 1)):
            for cuts in combinations(range(1, n), m - 1):
                ends = [0, *cuts, n]
                if n and (m == 1 or min(np.diff(ends)) >= 3):
                    error = sum(fit_line(x[a:b], y[a:b])[2] for a, b in zip(ends, ends[1:]))
                    pieces = [(a, b - 1) for a, b in zip(ends, ends[1:])]
                    costs.append((n * np.log(error / n + 1e-12) + 3 * m * np.log(n), pieces))
        assert straight_pieces(x, y, shortest=3) == (min(costs)[1] if costs else [])


def test_turning_points_cover_each_year_once(spark):
    pieces = history.origin_turning_points(spark, data_dir("sf0.01")).orderBy("category", "piece_no").collect()
    for before, after in zip(pieces, pieces[1:]):
        if before.category == after.category:
            assert after.first_year == before.last_year + 1
    assert {p.first_year for p in pieces if p.piece_no == 1} == {1900}


def test_labels_spread_through_shared_lists(spark):
    lists = {"l1": "ABx", "l2": "Axy", "l3": "yz", "l4": "CDw", "l5": "uv"}
    members = spark.createDataFrame([(url, name) for url, names in lists.items() for name in names], "url string, name_key string")
    labels = spark.createDataFrame([("A", "greek"), ("B", "greek"), ("C", "latin"), ("D", "latin"), ("E", "latin")],
                                   "name_key string, category string")
    found = {r.name_key: (r.category, r.distance) for r in list_origins.spread_labels(members, labels).collect()}
    assert {k: v for k, v in found.items() if v[1]} == {
        "x": ("greek", 1), "y": ("greek", 1), "z": ("greek", 2), "w": ("latin", 1)}
    assert list_origins.spread_labels(members, labels.limit(0)).collect() == []


def test_periods_follow_a_changed_year(spark, scratch_dir):
    summaries = approximate.year_summaries(spark, scratch_dir)
    clean = lambda *rows: spark.createDataFrame(rows, "prenom string, annee int")
    approximate.summarise_years(clean(("A", 1900), ("B", 1900), ("B", 1901), (None, 1903), ("C", None)), summaries)
    read = lambda: {(r[0], r[1]): round(r[2]) for r in approximate.names_in_periods(summaries).collect()}
    assert read() == {(1900, 1900): 2, (1900, 1901): 2, (1900, 1903): 2, (1901, 1901): 1, (1901, 1903): 1, (1903, 1903): 0}
    approximate.summarise_years(clean(("C", 1901), ("D", 1901)), summaries)
    assert read()[1900, 1903] == 4 and summaries.log().count() == 4
