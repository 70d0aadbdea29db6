"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents again; the last returns the place of every piece in the sequences.
Toxic documents go first, so that they do not stand for a group of copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import mixing, packing, queries, repeats, simhash, toxicity
from natalis.session import checkpoint_dir
from natalis.sources.tables import table_location


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the tagger, learnt from the labels, does not call toxic."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_examples(spark, docs, data_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are told apart by id and text, since ids may be missing or repeated.
    """
    keyed = docs.withColumn("copy_key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = simhash.find_near_duplicates(keyed.select(F.col("copy_key").alias("doc_id"), "text"))
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("copy_key")).distinct()
    return keyed.join(first, "copy_key").dropDuplicates(["copy_key"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; texts that have none stay as they are."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.expr("array_repeat(0, int(mix_copies))"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    return packing.pack_documents(docs, queries.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is stored before the next stage reads it."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_location(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
