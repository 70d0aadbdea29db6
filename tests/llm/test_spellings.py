import random
import re
from collections import Counter

from natalis.llm.spellings import group_spellings

SCHEMA = "doc_id int, text string, word string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts, min_letters=7, min_count=2, dominance=10):
    """The same figures by comparing every word with every other."""
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run)
                     for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if words[v] >= dominance * words[w]}
    def root(w):
        return root(forms[w]) if w in forms else w
    return {(w, forms.get(w), root(w), n, len(near[w]), words.get(forms.get(w))) for w, n in words.items()}


def test_groups_equal_all_comparisons(spark):
    rng = random.Random(8)
    letters = "abÉéÿ"
    seeds = ["".join(rng.choice(letters) for _ in range(rng.randint(7, 10))) for _ in range(25)]
    texts = []
    for seed in seeds:
        for times in (300, 25, 2, 2, 2):
            texts += [f"{seed.upper() if seed.isascii() else seed} 1{seed}?"] * times
            at = rng.randrange(len(seed))
            seed = seed[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + seed[at]]) + seed[at + 1:]
    texts += [None, "", "short words only", "x" * 5000, "x" * 5000, "x" * 5001, "œuvresœuvres ŝipestro", "aaaaaaa aaaaaaaa " * 2]
    docs = spark.createDataFrame([(i, t, "given") for i, t in enumerate(texts)], SCHEMA)
    expected = plain_groups(texts)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert {tuple(r) for r in group_spellings(docs).collect()} == expected
    # A vocabulary searched in several parts gives the same.
    assert {tuple(r) for r in group_spellings(docs, filter_words=40).collect()} == expected


def test_no_texts_give_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert group_spellings(spark.createDataFrame([(1, None, None)], SCHEMA)).collect() == []
