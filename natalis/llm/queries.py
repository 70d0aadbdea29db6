"""The operators applied to the stored tables, with production parameters.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document, conversation or vector: ids, figures and digests that stand
for the operator's full output.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import (
    chat_format, decontamination, host_rules, language_model, mixing, packing, repeats, simhash, token_counts, toxicity,
    vector_links, whitening,
)
from natalis.sources.tables import read_table


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base rules and the verdict that each document inherits from its source."""
    return host_rules.apply_host_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_kept")


def chat_digests(turns: DataFrame, template: chat_format.ChatTemplate = chat_format.ChatTemplate()) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text and the loss mask."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends, mask in zip(
                    batch.column("formatted").to_pylist(), *(batch.column(c) for c in (
                        "token_starts", "token_ends", "loss_mask"))):
                turns = template.parse(text)
                offsets = np.stack([starts.values.to_numpy(), ends.values.to_numpy()], axis=1)
                learnt = "".join(chat_format.masked_texts(
                    text, offsets, mask.values.to_numpy(zero_copy_only=False), template))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = chat_format.format_chats(turns, vocabulary_path(), template)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of each document, with sources weighed 5, 2, 1."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.selectExpr("doc_id", "mix_size AS size", "mix_source_size AS source_size", "mix_target AS target",
                            "mix_copies * mix_size AS taken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps when sequences of 13 words stay only where they came first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _toxicity_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_examples(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``text, label`` of the labelled documents to learn from; a third of the ids is held out."""
    labels = read_table(spark, data_dir, "labels").where(~_toxicity_held_out())
    return toxicity.choose_examples(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_examples(spark, docs, data_dir)).select(
        "doc_id", _toxicity_held_out().alias("held_out"), "score", "predicted", F.size("spans").alias("n_spans"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    return vector_links.link_vectors(read_table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_texts(docs, F.crc32(docs.doc_id.cast("string")) % 7 == 2, vocabulary_path())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector and component: the coordinates along the 16 strongest components, whitened."""
    white = whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return white.select(
        "vec_id", "fit_weight", "deviation", "explained", "identity_error",
        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.col("fit_weight").alias("n"), "deviation", "whitened",
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark text, and these texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("test_matches", lambda m: m.item_id.cast("string"))))
    n_hit = F.aggregate("test_spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
