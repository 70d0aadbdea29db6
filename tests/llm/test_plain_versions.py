"""Token counts, fingerprints and source mixes against plain versions on made-up texts."""

import os
import random
import re
from collections import defaultdict

import xxhash
from tokenizers import Tokenizer

from natalis.llm import mixing, simhash, token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_of_texts_with_many_chunks(spark):
    rng = random.Random(2)
    piece = lambda: rng.choice(["word", " ", "  ", "\n", "é", "12", "'s", "...", " the", "Ça", "\t", "don't", "a" * 30])
    texts = ["".join(piece() for _ in range(90_000)), "ab " * 70_000, "x1" * 50_000, ("q" * 500 + " ") * 300]
    assert min(map(len, texts)) > token_counts.CHUNK_CHARS
    library = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, VOCABULARY).collect()}
    assert found == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_components(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "two Words", "É é É é"]
    for _ in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(200)]
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words, "end"]), " ".join(words[:-40])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.find_near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert found == {i: (p, component[i]) for i, p in enumerate(prints)}


def test_mixed_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    sources = ["a"] * 300 + ["b"] * 200 + ["c"] * 60 + [None] * 40
    docs = [(i, " ".join(["w"] * rng.randrange(40)), source) for i, source in enumerate(sources)]
    mixed = mixing.mix_sources(spark.createDataFrame(docs, "doc_id int, text string, source string")).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r.mix_size == len(r.text.split()) and 0 <= r.mix_copies <= 2
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_copies * r.mix_size
        targets[r.source] = r.mix_target
    # Weights 5, 2, 1, 5: full sources stop at twice their size, and the others share the rest by weight.
    budget, weights, expected = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while weights:
        share = budget / sum(weights.values())
        full = [s for s in weights if share * weights[s] > 2 * sizes[s]]
        for s in full or list(weights):
            expected[s] = 2 * sizes[s] if full else share * weights[s]
            budget -= expected[s] if full else 0
            del weights[s]
    assert all(abs(targets[s] - expected[s]) < 1e-6 for s in expected)
    assert all(abs(taken[s] - targets[s]) <= 40 for s in expected)
    assert {r.source: r.mix_source_size for r in mixed} == dict(sizes)
