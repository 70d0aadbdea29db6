"""Loading CSV extracts, streaming jobs, and the written tables."""

import os

import pytest
from pyspark.sql import functions as F

from natalis.plans import classification, clean, regional
from natalis.plans.loading import load_national_extract, load_regional_extract
from natalis.sources.csv_extracts import read_csv
from natalis.sources.tables import NATIONAL_SCHEMA, REGIONAL_SCHEMA, national, regional as regional_table
from natalis.streaming.latest_pages import run_latest_pages
from natalis.streaming.regional_totals import run_regional_totals
from tests.conftest import data_dir


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_quoting_rules(spark, scratch_dir):
    path = os.path.join(scratch_dir, "q.csv")
    _write(path, 'sexe,preusuel,annais,nombre\n1,,1900,1\n1,"",1900,2\n1,"x""y",1900,3\n1, pad ,1900,4\n')
    rows = read_csv(spark, path, NATIONAL_SCHEMA, header=True).collect()
    assert [r.preusuel for r in rows] == [None, "", 'x"y', " pad "]


@pytest.mark.parametrize("bad", ["1,A,1900,zz\n", "1,A,1900\n"])
def test_malformed_line_fails_the_load(spark, scratch_dir, bad):
    path = os.path.join(scratch_dir, "bad.csv")
    _write(path, "sexe,preusuel,annais,nombre\n1,B,1901,2\n" + bad)
    with pytest.raises(Exception):
        load_national_extract(spark, path, namespace="t_bad", location=os.path.join(scratch_dir, "db", "nat"))


def test_national_load_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "nat.csv")
    _write(path, "sexe,preusuel,annais,nombre\n1,A,1900,1\n1,A,1900,1\n2,B,XXXX,3\n")
    loc = os.path.join(scratch_dir, "db", "national_raw")
    load_national_extract(spark, path, namespace="t_nat", location=loc)
    again = load_national_extract(spark, path, namespace="t_nat", location=loc)
    assert sorted(tuple(r) for r in again.collect()) == [("1", "A", "1900", 1), ("1", "A", "1900", 1),
                                                         ("2", "B", "XXXX", 3)]


def test_regional_parts_keep_first_lines_and_load_once(spark, scratch_dir):
    header = "sexe,preusuel,annais,dpt,nombre\n"
    p1 = os.path.join(scratch_dir, "p1.csv")
    p2 = os.path.join(scratch_dir, "p2.csv")
    _write(p1, header + "1,A,1900,01,1\n1,B,1900,01,2\n")
    _write(p2, "2,C,1901,75,3\n2,D,XXXX,XX,4\n")
    loc = os.path.join(scratch_dir, "db", "regional_raw")
    first = load_regional_extract(spark, [p1, p2], namespace="t_reg", location=loc)
    assert first.count() == 4
    # A restart with the same parts loads nothing twice.
    again = load_regional_extract(spark, [p1, p2], namespace="t_reg", location=loc)
    assert sorted(r.preusuel for r in again.collect()) == ["A", "B", "C", "D"]
    assert spark.table("t_reg.regional_raw").count() == 4
    # Other parts replace the table.
    assert load_regional_extract(spark, [p1], namespace="t_reg", location=loc).count() == 2
    assert spark.table("t_reg.regional_raw").count() == 2


def test_parts_delivered_again_replace_the_old_rows(spark, scratch_dir):
    header = "sexe,preusuel,annais,dpt,nombre\n"
    p1, p2 = os.path.join(scratch_dir, "p1.csv"), os.path.join(scratch_dir, "p2.csv")
    _write(p1, header + "1,A,1900,01,1\n")
    _write(p2, "2,B,1901,75,3\n")
    loc = os.path.join(scratch_dir, "db", "regional_raw")
    load_regional_extract(spark, [p1, p2], namespace="t_again", location=loc)
    _write(p2, "2,C,1901,75,3\n2,D,1901,75,3\n")
    again = load_regional_extract(spark, [p1, p2], namespace="t_again", location=loc)
    assert sorted(r.preusuel for r in again.collect()) == ["A", "C", "D"]
    # The part that stayed the same was not loaded again.
    assert spark.read.parquet(f"{loc}_manifest").count() == 3


def test_stream_totals_equal_batch_totals(spark, scratch_dir):
    reg = regional_table(spark, data_dir("odd"))
    landing = os.path.join(scratch_dir, "landing")
    for i, part in enumerate(reg.randomSplit([1.0] * 4, seed=3)):
        part.coalesce(1).write.mode("append").parquet(landing)
    got = run_regional_totals(spark, landing, os.path.join(scratch_dir, "totals"),
                              os.path.join(scratch_dir, "ckpt"), max_files_per_trigger=1)
    batch = reg.groupBy("annais", "dpt").agg(F.sum("nombre").cast("bigint").alias("births"),
                                            F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    # Files that arrive after a stop are added once; earlier files are not re-read.
    reg.limit(10).coalesce(1).write.mode("append").parquet(landing)
    after = run_regional_totals(spark, landing, os.path.join(scratch_dir, "totals"),
                                os.path.join(scratch_dir, "ckpt"))
    assert after.agg(F.sum("n_rows")).first()[0] == reg.count() + 10


def test_stream_latest_pages_handles_late_fetches(spark, scratch_dir):
    import datetime as dt
    t0 = dt.datetime(2022, 1, 1)
    schema = ("page_id bigint, site string, url string, fetched_at timestamp, stored_at timestamp, "
              "http_status int, html string")
    batches = [
        [(1, "s", "u", t0, t0, 200, "<html>a</html>"), (2, "s", "v", t0, t0, 404, None)],
        [(3, "s", "u", t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=3), 200, "<html>b</html>")],
        # Stored late but fetched before the version already kept: must not replace it.
        [(4, "s", "u", t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=9), 200, "<html>c</html>")],
    ]
    landing = os.path.join(scratch_dir, "pages")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    got = run_latest_pages(spark, landing, os.path.join(scratch_dir, "cur"), os.path.join(scratch_dir, "q"),
                           os.path.join(scratch_dir, "ck")).collect()
    assert [(r.url, r.page_id, r.n_fetches) for r in got] == [("u", 3, 3)]
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "q")).collect()
    assert [(r.page_id, r.http_status) for r in quarantined] == [(2, 404)]


def test_clean_table_keeps_known_births(spark):
    folder = data_dir("odd")
    stored = clean.build_clean_table(spark, folder)
    nat = national(spark, folder)
    known = nat.where(~F.coalesce(F.col("annais") == "XXXX", F.lit(False)))
    assert stored.count() == known.count()
    assert stored.agg(F.sum("nombre")).first()[0] == known.agg(F.sum("nombre")).first()[0]


def test_classify_keeps_rows_and_births(spark):
    folder = data_dir("odd")
    rows = classification.classify_names(spark, folder)
    base = clean.clean_rows(spark, folder)
    assert rows.count() == base.count()
    assert rows.agg(F.sum("nombre")).first()[0] == base.agg(F.sum("nombre")).first()[0]
    shares = classification.category_trend(spark, folder).groupBy("annee").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1) < 1e-4 for r in shares.collect() if r.s is not None)


def test_rake_meets_national_totals_per_name(spark):
    folder = data_dir("sf0.01")
    raked = regional.rake_regional_to_national(spark, folder).checkpoint()
    keys = ["sexe", "preusuel", "annais"]
    nat = (national(spark, folder).where("annais <> 'XXXX'").groupBy(*keys)
           .agg(F.sum("nombre").alias("t")).where("t IS NOT NULL"))
    sums = raked.groupBy(*keys).agg(F.sum("nombre_raked").alias("r"))
    same = [sums[k].eqNullSafe(nat[k]) for k in keys]
    both = nat.join(sums, same, "left")
    assert both.where("r IS NULL").count() == 0
    assert both.agg(F.max(F.abs(F.col("r") - F.col("t")) / F.col("t"))).first()[0] < 1e-9
    # Departments keep their share of the year.
    known = regional_table(spark, folder).where("annais <> 'XXXX'").groupBy("annais", "dpt").agg(F.sum("nombre").alias("k"))
    shares = (raked.groupBy("annais", "dpt").agg(F.sum("nombre_raked").alias("r")).join(known, ["annais", "dpt"])
              .selectExpr("r / sum(r) OVER (PARTITION BY annais) - k / sum(k) OVER (PARTITION BY annais) AS d"))
    assert shares.agg(F.max(F.abs("d"))).first()[0] < 0.02
