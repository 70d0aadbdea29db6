"""Small hand-built tables for the semantic corner cases of the jobs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from natalis.functions.recode import decade_label, recode_sex
from natalis.functions.text import name_key, percent_text, truncated_percent
from natalis.operators.allocate import allocate_to_totals
from natalis.operators.ranking import asc, dense_rank_all, dense_rank_small, desc
from natalis.operators.stats import bucket_stats
from natalis.plans.clean import clean_births

NAT = "sexe string, preusuel string, annais string, nombre int"


def test_known_departments_cast_to_int_and_dedupe(spark):
    df = spark.createDataFrame([("2",), ("02",), ("10",), ("XX",)], "dpt string")
    out = df.where(F.col("dpt") != "XX").select(F.col("dpt").cast("int").alias("dpt")).distinct().orderBy("dpt")
    assert [r.dpt for r in out.collect()] == [2, 10]


@pytest.mark.parametrize("value,expected", [
    (0, "   0%"), (24, "  24%"), (-925, "-925%"), (1000, " ###%"), (-1000, "-###%"), (None, None), (-1, "  -1%"),
])
def test_percent_text(spark, value, expected):
    df = spark.createDataFrame([(value,)], "p bigint")
    assert df.select(percent_text(F.col("p")).alias("t")).first().t == expected


def test_truncated_percent_truncates_toward_zero(spark):
    # Gaps of the published control years: rounding or flooring would give other values.
    rows = [(-10118, 796138), (-12120, 759058), (-12469, 806822), (-22894, 798948), (5, 0)]
    df = spark.createDataFrame(rows, "gap bigint, base bigint")
    got = [r.p for r in df.select(truncated_percent(F.col("gap"), F.col("base")).alias("p")).collect()]
    assert got == [-1, -1, -1, -2, None]


def test_clean_keeps_null_year_and_drops_unknown(spark):
    df = spark.createDataFrame([("1", "A", "1900", 1), ("2", "B", "XXXX", 2), ("1", "C", None, 3)], NAT)
    out = {r.prenom: r for r in clean_births(df).collect()}
    assert set(out) == {"A", "C"}
    assert out["C"].annee is None and out["C"].decade is None


def test_clean_fails_on_non_integer_year(spark):
    df = spark.createDataFrame([("1", "A", "19x0", 1)], NAT)
    with pytest.raises(Exception):
        clean_births(df).collect()


def test_recode_sex_is_substring_replacement(spark):
    df = spark.createDataFrame([("1",), ("2",), ("12",)], "s string")
    assert [r.x for r in df.select(recode_sex("s").alias("x")).collect()] == ["garçon", "fille", "garçonfille"]


def test_rare_bucket_is_recoded_as_substring(spark):
    df = spark.createDataFrame([("1", "_PRENOMS_RARES", "2000", 5), ("1", "X_PRENOMS_RARES", "2000", 1)], NAT)
    assert sorted(r.prenom for r in clean_births(df).collect()) == ["PRENOMS_RARES", "XPRENOMS_RARES"]


def test_decade_labels(spark):
    df = spark.createDataFrame([(1899,), (1909,), (1910,), (2019,), (2020,), (2021,), (None,)], "y int")
    got = [r.d for r in df.select(decade_label(F.col("y")).alias("d")).collect()]
    assert got == [None, "années 1900", "années 1910", "années 2010", "year 2020", None, None]


def test_rank_ties_by_year_only_when_asked(spark):
    df = spark.createDataFrame([(2000, "g", 10), (2000, "f", 10), (2001, "g", 10), (2001, "f", 5)],
                               "annee int, sexe string, births bigint")
    ranked = dense_rank_small(df, [desc("births"), asc("annee")])
    assert sorted(r.rnk for r in ranked.collect()) == [1, 1, 2, 3]


def test_distributed_rank_equals_single_window(spark):
    rows = [(f"n{i}", (i * 7919) % 97 if i % 11 else None, (i * 31) % 5) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, a bigint, b bigint")
    order = [desc("a"), desc("b")]
    direct = {r.k: r.rnk for r in dense_rank_small(df, order).collect()}
    spread = {r.k: r.rnk for r in dense_rank_all(df, order).collect()}
    assert direct == spread


def test_distributed_rank_with_ascending_and_negative_keys(spark):
    rows = [(f"n{i}", float((i * 37) % 201 - 100) if i % 13 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v double")
    direct = {r.k: r.rnk for r in dense_rank_small(df, [asc("v")]).collect()}
    spread = {r.k: r.rnk for r in dense_rank_all(df, [asc("v")]).collect()}
    assert direct == spread


def test_distributed_rank_within_partitions_equals_partitioned_window(spark):
    # One partition value holds most rows and one partition value is NULL.
    def part(i):
        return None if i % 17 == 0 else ("big" if i % 3 else f"p{i % 4}")
    rows = [(f"n{i}", part(i), (i * 7919) % 301 if i % 11 else None, (i * 31) % 5) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, g string, a bigint, b bigint")
    order = [desc("a"), asc("b")]
    w = Window.partitionBy("g").orderBy(*[o.sort_column() for o in order])
    direct = {r.k: r.rnk for r in df.withColumn("rnk", F.dense_rank().over(w)).collect()}
    spread = {r.k: r.rnk for r in dense_rank_all(df, order, partition=["g"]).collect()}
    assert direct == spread


def test_decade_stats_single_value_has_null_deviation(spark):
    df = spark.createDataFrame([("d1", 1), ("d1", 8), ("d2", 7)], "decade string, v bigint")
    got = {r.decade: tuple(r)[1:] for r in bucket_stats(df, "decade", "v").collect()}
    assert got == {"d1": (5, 8, 1, 5), "d2": (7, 7, 7, None)}


def test_like_pattern_counts_characters(spark):
    import unicodedata
    names = ["EVA", "ÉVA", unicodedata.normalize("NFD", "ÉVA"), "MAEVA", "eva"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    assert sorted(r.p for r in df.where(F.col("p").like("_VA")).collect()) == sorted(["EVA", "ÉVA"])


def test_name_key_folds_case_accents_and_spaces(spark):
    import unicodedata
    names = ["Éva", " eva ", "EVA", unicodedata.normalize("NFD", "Éva"), "Naïm", " Lies\t"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(name_key("n").alias("k")).collect()]
    assert got == ["EVA", "EVA", "EVA", "EVA", "NAIM", "LIES"]


def test_largest_remainder_allocation(spark):
    rows = [("a", 1, 10), ("b", 1, 10), ("c", 1, 10)]
    df = spark.createDataFrame(rows, "k string, n int, t bigint").withColumn("g", F.lit(1))
    out = allocate_to_totals(df, "g", "n", F.col("t"), F.lit(True), ["k"], "adj")
    assert {r.k: r.adj for r in out.collect()} == {"a": 4, "b": 3, "c": 3}


def test_allocation_meets_targets_and_stays_close(spark):
    rows = [(g, f"k{i}", (i * 13) % 17 + (0 if i % 9 else 0), 1000 + g) for g in range(3) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, k string, n int, t bigint")
    out = allocate_to_totals(df, "g", "n", F.col("t"), F.lit(True), ["k"], "adj").collect()
    for g in range(3):
        part = [r for r in out if r.g == g]
        s = sum(r.n for r in part)
        assert sum(r.adj for r in part) == 1000 + g
        assert all(abs(r.adj - r.n * (1000 + g) / s) < 1 for r in part)


def test_allocation_with_ties_equals_numbering_each_group(spark):
    # Many rows share a value, so the threshold remainder is tied across departments and names.
    rows = [(g, f"d{i % 7}", f"n{i % 5}", "1" if i % 2 else "2", 1 + (i % 3), 500 + 17 * g)
            for g in range(4) for i in range(120)]
    df = spark.createDataFrame(rows, "g int, dpt string, name string, sexe string, n int, t bigint")
    found = allocate_to_totals(df, "g", "n", F.col("t"), F.lit(True), ["dpt", "name", "sexe"], "adj")
    expected = []
    for g in range(4):
        group, target = [r for r in rows if r[0] == g], 500 + 17 * g
        total = sum(r[4] for r in group)
        group.sort(key=lambda r: (-(r[4] * target % total), *r[1:4]))
        short = target - sum(r[4] * target // total for r in group)
        expected += [(*r[:5], r[4] * target // total + (i < short)) for i, r in enumerate(group)]
    assert sorted(tuple(r) for r in found.select("g", "dpt", "name", "sexe", "n", "adj").collect()) == sorted(expected)


def test_a_smaller_extract_replaces_the_clean_table(spark, scratch_dir):
    from natalis.plans.clean import build_clean_table
    for name, years in (("large", ["1950", "1960"]), ("small", ["1960"])):
        spark.createDataFrame([("1", "A", y, 3) for y in years], "sexe string, preusuel string, annais string, nombre int") \
            .write.parquet(f"{scratch_dir}/{name}/nat_births.parquet")
        stored = build_clean_table(spark, f"{scratch_dir}/{name}")
        assert sorted(r.annee for r in stored.collect()) == [int(y) for y in years]


def test_a_surviving_unknown_year_is_counted(spark):
    from natalis.plans.clean import year_check
    rows = spark.createDataFrame([("XXXX",), ("1950",), (None,)], "raw_year string")
    assert tuple(rows.agg(*year_check()).first()) == (3, 1)


def test_year_filters_reach_the_parquet_reader(spark, capsys):
    from natalis.plans import exploration, rankings
    from tests.conftest import data_dir
    for job in (rankings.rank_names_with_prefix, rankings.rank_names_with_pattern, exploration.persistent_top_names,
                exploration.first_seen_among_rarest):
        job(spark, data_dir("sf0.001")).explain("formatted")
        assert "GreaterThanOrEqual(annais," in capsys.readouterr().out
