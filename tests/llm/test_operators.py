"""Every corpus operator over small rows with nulls, empty texts, repeated rows and clashing columns.

All texts are made up for these tests.
"""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from natalis.llm import (
    chat_format, host_rules, language_model, mixing, packing, queries, repeats, simhash, small_world, token_counts,
    toxicity, vector_links,
)
from natalis.llm.language_model import words_of

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SHARED = " ".join(f"shared{i}" for i in range(20))
TEXTS = [
    (1, f"first {SHARED} one", "a"), (2, f"second {SHARED} two", "b"), (3, None, None), (4, "", "a"), (5, "word", "a"),
    (5, "word", "a"), (None, f"nobody {SHARED}", "b"), (6, "a b " * 4000, "c"), (7, f"first {SHARED} one", "a"),
    (8, "Ça\n\nva  bien <|endoftext|> \t ok", "b"),
]
SCHEMA = "doc_id long, text string, source string, score string, key int, size int, n_words int, label int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "old", 1, 2, 3, 4) for row in TEXTS], SCHEMA).repartition(3)


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def test_token_counts(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 1024)
                for i, t, _ in TEXTS]
    assert rows_of(token_counts.count_tokens(docs, VOCABULARY)) == sorted(expected, key=repr)


def test_repeats(docs):
    kept = {(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()}
    assert (1, 22, 0, f"first {SHARED} one") in kept
    assert (2, 22, 20, "second two") in kept
    assert (7, 22, 22, "") in kept
    assert (None, 21, 20, "nobody") in kept
    assert (3, 0, 0, "") in kept and (6, 8000, 0, " ".join(["a b"] * 4000)) in kept


def test_repeats_leave_other_texts_with_the_same_id_alone(spark):
    other = " ".join(f"other{i}" for i in range(30))
    rows = [(1, SHARED), (None, f"x {SHARED}"), (None, other), (2, f"{SHARED} y"), (2, f"{other} z")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert rows_of(found.select("doc_id", "kept_text")) == sorted(
        [(1, SHARED), (None, "x"), (None, ""), (2, "y"), (2, f"{other} z")], key=repr)


def test_repeats_in_many_subtrees_and_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SUBTREE_SUFFIXES", 100)
    monkeypatch.setattr(repeats, "GROUP_WORDS", 150)
    rng = np.random.default_rng(1)
    texts = {10 * i: " ".join(rng.choice(list("abcd"), rng.integers(0, 40))) for i in range(60)}
    first, expected = {}, {}
    for i, text in texts.items():
        words = text.split()
        windows = [(at, tuple(words[at:at + 4])) for at in range(len(words) - 3)]
        gone = {at + k for at, window in windows if first.get(window, i) < i for k in range(4)}
        expected[i] = " ".join(w for at, w in enumerate(words) if at not in gone)
        for _, window in windows:
            first.setdefault(window, i)
    rows = spark.createDataFrame([(i, t, "given", "given") for i, t in texts.items()],
                                 "doc_id long, text string, repeats string, spans string").repartition(5)
    assert {r.doc_id: r.kept_text for r in repeats.remove_repeats(rows, 4).collect()} == expected


def test_near_duplicates(docs):
    found = simhash.find_near_duplicates(docs).collect()
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in found]
    for row, value in zip(found, (p for _, p in prints)):
        reached, before = {value}, None
        while before != reached:
            before, reached = reached, {q for _, q in prints if any((p ^ q).bit_count() <= 3 for p in reached)}
        assert row.component_id == min((i for i, q in prints if q in reached and i is not None), default=None)
        assert value or row.doc_id in (3, 4)


def test_mix(docs):
    mixed = mixing.mix_sources(docs).select("doc_id", "source", "mix_size", "mix_source_size", "mix_target", "mix_copies")
    taken, rows = Counter(), mixed.collect()
    for r in rows:
        assert 0 <= r.mix_copies <= 2
        taken[r.source] += r.mix_copies * r.mix_size
    assert len(rows) == len(TEXTS)
    for r in rows:
        largest = max(x.mix_size for x in rows if x.source == r.source)
        assert abs(taken[r.source] - r.mix_target) <= largest and r.mix_target <= 2 * r.mix_source_size


def test_packing(docs):
    packed = packing.pack_documents(docs, VOCABULARY, capacity=64, keep_ids=True).toPandas()
    assert len(packed[packed.piece == 0]) == len(TEXTS)
    for _, one in packed.sort_values("offset").groupby("sequence_id"):
        assert (one.offset == one.length.cumsum() - one.length).all() and one.length.sum() <= 64
    long = packed[packed.doc_id == 6].sort_values("piece")
    assert (long.start == long.length.cumsum() - long.length).all() and (long.length[1:] == 64).all()
    assert b"".join(long.ids)[-4:] == packing.SEPARATOR


def test_language_model(docs):
    held_out = F.col("doc_id") == 2
    found = language_model.score_texts(docs, held_out, VOCABULARY).collect()
    texts = [(i, words_of((t or "").encode())) for i, t, _ in TEXTS]
    counts = Counter(w for i, words in texts if i not in (None, 2) for w in words)
    rate = lambda w: math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1))
    expected = Counter((i, i in (None, 2), len(ws), sum(w in counts for w in ws), sum(counts.values()),
                        round(sum(map(rate, ws)), 6)) for i, ws in texts)
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_language_model_learns_whole_texts(spark):
    rows = [(1, "early words " * 2000 + "late passage " * 4000), (2, "late passage " * 50)]
    held_out = F.col("doc_id") == 2
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), held_out, VOCABULARY)
    late = found.where("held_out").first()
    assert late.score > late.base_score - 0.1 * late.n_tokens  # a model that never saw these words halves each probability


def test_next_words_share_one_probability(spark):
    stems = ["play", "stay", "walk", "talk", "sort"]
    words = [stem + end for stem in stems for end in ("", "s", "ed", "ing", "er", "ings")]
    texts = spark.createDataFrame([(" ".join(words[(7 * i + j * j) % 30] for j in range(60)),) for i in range(60)], "text string")
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = file.read()
    model, slots = language_model.fit_model(texts, vocabulary)
    subwords = language_model.Subwords(language_model.shared_encoder(vocabulary), slots)
    for before in (["play"], ["talks", "walk"], []):
        total = 0.0
        for word in [*words, "pl", "w", "unseen", None]:
            text = [w.encode() for w in [*before, *([word] if word else [])]] + [language_model.END]
            scores = language_model.word_scores(model, slots, *subwords.of(text), np.array([len(text)]))
            total += 10.0 ** scores[len(before)]
        assert 0.5 < total <= 1.0001


def test_host_rules(docs):
    judged = host_rules.apply_host_rules(docs).collect()
    assert len(judged) == len(TEXTS)
    assert {r.doc_id for r in judged if not r.base_failed} == set()
    assert next(r for r in judged if r.doc_id == 6).n_repeat_words == 8000


def test_toxicity(spark, docs):
    insults = ["vile", "nasty", "awful"]
    word = lambda n: "".join(chr(97 + n // 26 ** k % 26) for k in range(4))  # clean texts bring new words each
    labelled = spark.createDataFrame(
        [(" ".join([*map(word, range(20 * i, 20 * i + 9)), insults[i % 3] if i % 4 == 0 else "kind",
                    *map(word, range(20 * i + 9, 20 * i + 20))]), int(i % 4 == 0))
         for i in range(400)] + [(None, 0), ("unknown", None)], "text string, label int")
    asked = docs.union(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")).withColumn("text", F.lit("you vile thing")))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(asked, labelled).collect()}
    assert {i for i, r in scored.items() if r.predicted} == {99}
    assert [tuple(s) for s in scored[99].spans] == [(4, 8)]
    assert toxicity.score_toxicity(docs, labelled.limit(0)).where("predicted = 1").count() == 0


def test_chats(spark):
    said = "</s>[INST] ok [/INST] <|end|>"
    turns = spark.createDataFrame([(1, 2, "assistant", said), (1, 1, "user", None), (2, 1, "assistant", ""), (None, 1, None, "x")],
                                  "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in queries.chat_digests(turns).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and found[1].loss_chars == len(said)
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n\nassistant\n{said}\n".encode()).hexdigest()
    assert found[2].loss_chars == 0 and found[None].n_turns == 1


@pytest.mark.parametrize("shard", [40, 8192])
def test_vector_links(spark, shard):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(120, 8))
    vectors[60:80] = vectors[0] + 0.25 * rng.normal(size=(20, 8))
    vectors[80:90] = vectors[1]
    rows = [(i, v.tolist(), int(i % 2 if i < 60 else 0)) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [None] + [1.0] * 7, 0), (203, [math.nan] * 8, 0), (204, rows[0][1], None)]
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), shard_vectors=shard).collect()}
    unit = np.array([v for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[row].min() for row in near])
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)


def test_vector_links_of_a_graph_that_finds_nothing(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 8)).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    torn = small_world.SmallWorld(unit, [np.full((2000, small_world.DEGREE), small_world.NONE)])
    far = rng.normal(size=(100, 8))
    far /= np.linalg.norm(far, axis=1, keepdims=True)
    beam = vector_links.audited_beam(torn, unit.astype(float), far, 1.1)  # no link to audit
    assert len(vector_links.links_of(torn, unit.astype(float), far, 0.5, beam)[0]) == (far @ unit.T >= 0.5).sum()

    monkeypatch.setattr(vector_links, "links_of", lambda *_: (np.zeros(0, np.int64), np.zeros(0, np.int64)))
    keys, copies = np.arange(2000).tobytes(), np.arange(1, 2001)
    pair = pa.table({name: [value] for name, value in {
        "size": 8, "shard": 0, "in_shard": 0, "keys": keys, "in_keys": keys, "in_copies": copies.tobytes(),
        "vectors": vectors.tobytes(), "in_vectors": vectors.tobytes(),
        "layers": [links.astype(np.int32).tobytes() for links in torn.layers]}.items()})
    assert vector_links._query(0.93)(pair).column("links").to_pylist() == copies.tolist()


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (token_counts.count_tokens(none, VOCABULARY), repeats.remove_repeats(none), mixing.mix_sources(none),
                   simhash.find_near_duplicates(none), packing.pack_documents(none, VOCABULARY), host_rules.apply_host_rules(none),
                   language_model.score_texts(none, F.lit(False), VOCABULARY),
                   vector_links.link_vectors(none.selectExpr("doc_id vec_id", "array(1f) embedding", "label"))):
        assert result.count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    labels = spark.createDataFrame([(1, 0), (8, 0)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.selectExpr("doc_id", "text", "'fr' AS lang", "source", "length(text) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
    texts = {(r.doc_id, r.text) for r in kept.collect()}
    assert (1, TEXTS[0][1]) in texts and (8, TEXTS[9][1]) in texts and 7 not in {i for i, _ in texts}
    assert sum(SHARED in (t or "") for _, t in texts) == 1
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[-2:] == ["sequence_id", "offset"]
