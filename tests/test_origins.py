"""Origins from lists and sheet together, on small made-up lookups and against plain Python readings."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from natalis.plans import clean, origins, regional, unknown_year
from natalis.sources.tables import official_totals
from tests.conftest import data_dir

DATASETS = ("sf0.001", "odd")


def decade_of(year: str) -> str | None:
    return "year 2020" if year == "2020" else f"années {year[:3]}0" if "1900" <= year < "2020" else None


def test_the_sheet_goes_before_the_lists(spark):
    sheet = spark.createDataFrame([("A", "latin"), ("B", "multiple"), ("C", "multiple"), ("D", "latin")], "name_key string, category string")
    lists = spark.createDataFrame([("A", "greek"), ("B", "greek"), ("C", "multiple"), ("E", "greek"), ("F", "multiple")],
                                  sheet.schema)
    assert {tuple(r) for r in origins.combined_lookup(sheet, lists).collect()} == {
        ("A", "latin", "sheet"), ("B", "greek", "lists"), ("C", "multiple", None), ("D", "latin", "sheet"),
        ("E", "greek", "lists"), ("F", "multiple", None)}


@pytest.mark.parametrize("dataset", DATASETS)
def test_classification_keeps_every_row(spark, dataset):
    folder = data_dir(dataset)
    found = origins.classify_names_from_lists_and_sheet(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(tuple(r) for r in clean.clean_rows(spark, folder).collect())
    assert all((r.source is None) == (r.category in ("multiple", "unclassified")) for r in found)
    assert {r.source for r in found} == {"sheet", "lists", None}


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinctive_names(spark, dataset):
    folder = data_dir(dataset)
    births, here, named, everyone = Counter(), Counter(), Counter(), Counter()
    for r in regional.rebalance_regional(spark, folder).collect():
        if r.preusuel != "_PRENOMS_RARES":
            decade, n = decade_of(r.annais), r.nombre_adjusted or 0
            births[r.dpt, decade, r.preusuel] += n
            here[r.dpt, decade] += n
            named[decade, r.preusuel] += n
            everyone[decade] += n
    excess = defaultdict(dict)
    for (dpt, decade, name), n in births.items():
        over = n - Fraction(here[dpt, decade] * named[decade, name], everyone[decade] or 1)
        if over > 0:
            excess[dpt, decade][name] = over
    expected = set()
    for (dpt, decade), names in excess.items():
        ranks = {over: k + 1 for k, over in enumerate(sorted(set(names.values()), reverse=True)[:10])}
        expected |= {(dpt, decade, name, births[dpt, decade, name], ranks[over], round(float(over), 6))
                     for name, over in names.items() if over in ranks}
    found = origins.distinctive_names_by_department(spark, folder).collect()
    assert {(r.dpt, r.decade, r.preusuel, r.births, r.rnk, round(r.excess, 6)) for r in found} == expected
    assert all(abs(r.births - r.expected - r.excess) < 1e-6 for r in found)


@pytest.mark.parametrize("dataset", DATASETS)
def test_trend_on_corrected_counts(spark, dataset):
    folder = data_dir(dataset)
    births, shares, country = Counter(), Counter(), defaultdict(dict)
    for r in origins.department_origin_trend_corrected(spark, folder).collect():
        births[r.annais] += r.births or 0
        shares[r.dpt, r.annais] += r.share or 0
        country[r.annais][r.category] = r.country_share or 0
    given = Counter()
    for r in regional.rebalance_regional(spark, folder).collect():
        given[r.annais] += r.nombre_adjusted or 0
    assert births == given
    assert all(s == 0 or abs(s - 1) < 1e-9 for s in (*shares.values(), *(sum(c.values()) for c in country.values())))


def test_results_of_two_folders_stay_readable(spark):
    first, second = (clean.build_clean_table(spark, data_dir(d)) for d in DATASETS)
    assert [t.count() for t in (first, second)] == [clean.clean_rows(spark, data_dir(d)).count() for d in DATASETS]


def test_gaps_after_spreading_hold_all_births(spark):
    folder = data_dir("odd")
    spread = unknown_year.spread_unknown_year(spark, folder)
    gaps = unknown_year.year_gaps(spread, official_totals(spark, folder)).collect()
    total = spark.read.parquet(f"{folder}/nat_births.parquet").selectExpr("sum(nombre)").first()[0]
    assert sum(r.total_births for r in gaps) == total
    assert all(r.gap is None or r.gap == r.total_births - r.official for r in gaps)


def test_shares_follow_from_births_that_are_summed_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(origins, "store", lambda rows, name: stored.append(rows) or rows)
    origins.department_origin_trend_corrected(spark, data_dir("sf0.001"))
    assert stored[0].inputFiles() == []  # nothing is read from the tables again
