"""Keys that hold most rows are spread over several tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from natalis.operators import lookup
from natalis.operators.ranking import _bucket_columns, dense_rank_all, desc
from natalis.plans import loading
from tests.conftest import data_dir


def test_lookup_splits_a_hot_name(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    births = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, "RARE").otherwise(F.concat(F.lit("N"), F.col("id") % 5000)).alias("name"),
        F.xxhash64("id").alias("n"))
    sheet = spark.range(4000).select(F.concat(F.lit("N"), F.col("id")).alias("name"), F.lit("latin").alias("category"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup.attach(births, F.col("name"), lookup.reduce_lookup(sheet, F.col("name"), F.col("category")))
        known = {r["category"]: r["count"] for r in found.groupBy("category").count().collect()}
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
    assert len(rows) == 200_000
    latin = sum(1 for i in range(200_000) if i % 3 == 0 and i % 5000 < 4000)
    assert known == {"latin": latin, "unclassified": 200_000 - latin}


def test_rank_by_years_given_spreads_names_given_in_every_year(spark):
    names = spark.range(3000).select(
        "id", F.when(F.col("id") % 4 > 0, 121).when(F.col("id") % 8 > 0, F.col("id") % 121).cast("long").alias("n_years"),
        (F.col("id") * F.col("id") % 7919).alias("births"))
    order = [desc("n_years", few_values=True), desc("births")]
    window = Window.orderBy(*[o.sort_column() for o in order])
    expected = {(r["id"], r["rnk"]) for r in names.withColumn("rnk", F.dense_rank().over(window)).collect()}
    assert {(r["id"], r["rnk"]) for r in dense_rank_all(names, order).collect()} == expected
    buckets = names.where("n_years = 121").select(*_bucket_columns(order)).groupBy("_b0s", "_b1s").count()
    assert buckets.agg(F.max("count")).first()[0] < 3000 / 10


def test_catalog_jobs_leave_no_database(spark):
    folder = data_dir("sf0.001")
    before = {d.name for d in spark.catalog.listDatabases()}
    n = loading.scan_table(spark, folder).count()
    stored, copied = loading.create_namespace(spark, folder), loading.copy_table(spark, folder)
    described = loading.create_typed_tables(spark, folder)
    assert {d.name for d in spark.catalog.listDatabases()} == before
    assert stored.count() == copied.count() == n
    assert described.where("table_name = 'national_raw'").first()["n_rows"] == n
