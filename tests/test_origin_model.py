"""The origin classifier learns from spelling well enough on held-out names."""

from pyspark.sql import functions as F

from natalis.plans import origin_model
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    labels = origin_model.labelled_keys(spark, data_dir("sf0.01"))
    accuracy, _ = origin_model.holdout_accuracy(labels)
    assert accuracy >= 0.7


def test_predictions_cover_unlabelled_keys(spark):
    folder = data_dir("odd")
    out = origin_model.predict_name_origin(spark, folder)
    labels = {r.category for r in origin_model.labelled_keys(spark, folder).select("category").distinct().collect()}
    rows = out.collect()
    assert rows and all(r.category in labels and 0.0 <= r.score <= 1.0 for r in rows)
    assert out.select("name_key").distinct().count() == len(rows)
    assert out.where(F.col("name_key") == "PRENOMS_RARES").count() == 0
