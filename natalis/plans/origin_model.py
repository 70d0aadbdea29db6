"""Learning a name's origin category from its spelling.

Labels are the sheet's categories per normalised name key (conflicting keys
are left out).  A key is described by its character n-grams (one to three
characters, with start and end marks), hashed into a sparse vector, and a
multinomial naive Bayes model learns the categories.  Training and scoring
are Spark ML stages, distributed like any other job; the fitted pipeline,
including its label set, is saved so that the same model can score new
names later.  Accuracy is measured on a random fifth of the labelled keys
held out from training.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions.recode import RARE_BUCKET
from natalis.functions.text import name_key
from natalis.operators.lookup import CONFLICT
from natalis.plans.classification import build_name_lookup
from natalis.plans.clean import clean_rows
from natalis.session import table_path

log = logging.getLogger(__name__)

HASH_FEATURES = 1 << 18
SMOOTHING = 0.5
HOLDOUT_FRACTION = 0.2
SEED = 7


def char_ngrams(key: Column, max_n: int = 3) -> Column:
    """Character n-grams of ``^key$`` for n = 1..max_n, as an array of strings."""
    marked = F.concat(F.lit("^"), key, F.lit("$"))

    def grams_of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{n}:"), F.substring(marked, i, F.lit(n))))

    return F.flatten(F.array(*[grams_of(n) for n in range(1, max_n + 1)]))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="error"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=SMOOTHING, modelType="multinomial"),
    ])


def labelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = build_name_lookup(spark, data_dir)
    return lookup.where(F.col("category") != F.lit(CONFLICT)).select("name_key", "category")


def train(labels: DataFrame) -> PipelineModel:
    return _pipeline().fit(labels.withColumn("grams", char_ngrams(F.col("name_key"))))


def holdout_accuracy(labels: DataFrame) -> tuple[float, PipelineModel]:
    """Accuracy on a held-out fifth of ``labels`` of a model trained on the rest."""
    train_part, test_part = labels.randomSplit([1 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=SEED)
    model = train(train_part)
    scored = model.transform(test_part.withColumn("grams", char_ngrams(F.col("name_key"))))
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return float(acc) if acc is not None else float("nan"), model


def predict(model: PipelineModel, keys: DataFrame) -> DataFrame:
    """``name_key, category, score`` for each key; score is the winning probability."""
    labels = model.stages[0].labels
    scored = model.transform(keys.withColumn("grams", char_ngrams(F.col("name_key"))))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    out = to_label.transform(scored)
    return out.select("name_key", F.col("predicted").alias("category"),
                      F.array_max(vector_to_array("probability")).alias("score"))


def predict_name_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an origin category for every cleaned name key the sheet does not label.

    Reports the held-out accuracy in the log, saves the model trained on all
    labels (with its label set) and returns the predictions.
    """
    labels = labelled_keys(spark, data_dir).cache()
    accuracy, _ = holdout_accuracy(labels)
    log.info("origin model: held-out accuracy %.4f", accuracy)
    model = train(labels)
    model.write().overwrite().save(table_path(spark, "origin_model"))
    labels.unpersist()
    keys = (clean_rows(spark, data_dir).where(F.col("prenom").isNotNull()
                                              & (F.col("prenom") != F.lit(RARE_BUCKET)))
            .select(name_key("prenom").alias("name_key")).distinct()
            .where(F.col("name_key") != ""))
    unlabelled = keys.join(labelled_keys(spark, data_dir).select("name_key"), "name_key", "left_anti")
    return predict(model, unlabelled)
