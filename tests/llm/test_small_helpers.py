"""Parts of the corpus operators that need no Spark session, each against a plain version."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from natalis.llm import attention, packing, small_world, toxicity
from natalis.llm.encoding import TextEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders():
    with open(VOCABULARY, encoding="utf-8") as file:
        return TextEncoder(file.read()), Tokenizer.from_file(VOCABULARY)


def test_ids_equal_those_of_the_tokenizer_library(encoders):
    ours, library = encoders
    rng = random.Random(3)
    parts = ["a", "Le", " ", "  ", "\n", " \n", "\t", "é", "'s", "<|endoftext|>", "12", "!!", "\x1c", "\x85", "日本", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [" " * 200_000, "x" * 50_000]
    for text in texts:
        assert np.frombuffer(ours.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n, pieces", [
    (1, [(0, 1)]), (10, [(0, 10)]), (11, [(0, 1), (1, 10)]), (25, [(0, 5), (5, 10), (15, 10)])])
def test_only_long_documents_are_cut(n, pieces):
    assert packing.cut_document(n, 10) == pieces


def test_evolution_meets_the_bound_that_best_fit_misses():
    # Six bins of 4 + 3 + 3 fill up exactly, while the longest-first order pairs the fours.
    lengths = np.array([4] * 6 + [3] * 12)
    first = np.array(packing.best_fit(lengths.tolist(), [], 10))
    best = packing.evolve(lengths, [], 10, seed=1)
    assert packing.fewest_bins(lengths, 10) == 6 < first.max() + 1
    assert best.max() + 1 == 6
    assert np.bincount(best, lengths).max() <= 10


def test_child_holds_every_piece_once():
    rng = np.random.default_rng(5)
    lengths = np.sort(rng.integers(1, 100, 400))[::-1]
    a = np.array(packing.best_fit(lengths.tolist(), [], 100))
    b = np.arange(400)
    child = packing.cross(a, b, lengths, 100, rng)
    assert len(child) == 400 and np.bincount(child, lengths).max() <= 100
    assert set(child) == set(range(child.max() + 1))


def test_attention_gives_probabilities_and_true_slopes():
    rng = np.random.default_rng(0)
    slots, following = rng.integers(0, attention.SLOTS, (2, 4 * attention.STRIDE))
    depth = np.arange(len(slots)) % 20
    model = attention.Attention.fresh(np.ones(attention.SLOTS), 20)
    chances = [10.0 ** model.log10(slots, depth, np.full_like(following, s)) for s in range(attention.SLOTS)]
    every = sum(c[0] for c in chances)
    assert np.allclose(sum(c[0] for c in chances[:20 * attention.MEMBERS]), chances[0][1], atol=1e-4)
    assert np.allclose(every, 1, atol=1e-3)
    slopes = model.slopes(slots, depth, following)
    for name, at in (("query", (3, 4)), ("value", (1, 2)), ("mix", (40, 7)), ("class_bias", (5,))):
        weight, values = model.parameters[name], []
        before = weight[at]
        for step in (0.02, -0.02):
            weight[at] = before + step
            values.append(model.log10(slots, depth, following)[0].astype(float).mean() * np.log(10))
        weight[at] = before
        assert slopes[name][at] == pytest.approx((values[0] - values[1]) / 0.04, rel=0.1, abs=3e-4)


def test_attention_sees_neither_later_nor_other_texts():
    model = attention.Attention.fresh(np.ones(attention.SLOTS), 20)
    slots = np.arange(4 * attention.STRIDE)
    depth = np.where(slots < 20, slots, slots - 20)
    before = model.log10(slots, depth, slots)[0]
    changed = slots.copy()
    changed[:20] += 500
    changed[-1] += 500
    after = model.log10(changed, depth, slots)[0]
    assert np.allclose(before[20:-1], after[20:-1], atol=1e-5) and not np.allclose(before[:20], after[:20])


def test_graph_finds_what_brute_force_finds():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[1500:1600] = vectors[0] + 0.1 * rng.normal(size=(100, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = small_world.SmallWorld.build(vectors)
    found, _ = graph.search(vectors[:200], 64)
    nearest = np.argsort(-(vectors[:200] @ vectors.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(nearest, found)]) > 0.9


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(4)
    emissions, moves = rng.normal(size=(1, 5)), rng.normal(size=(2, 2))
    total, toxic = 0.0, np.zeros(5)
    for path in np.ndindex(*[2] * 5):
        weight = np.exp(emissions[0] @ path + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total, toxic = total + weight, toxic + weight * np.array(path)
    assert np.allclose(toxicity.marginals(emissions, np.array([5]), moves)[0][0], toxic / total)
