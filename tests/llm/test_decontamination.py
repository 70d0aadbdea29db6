import random
import re

from natalis.llm import decontamination
from natalis.llm.decontamination import find_test_passages, remove_contaminated

DOCS = "doc_id int, text string, n_words string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, tests, window):
    """Covered words and longest match per test text, by trying every place."""
    found = []
    for text in docs:
        doc, covered, longest = words(text), set(), {}
        for item, other in tests:
            test = words(other)
            size = min(window, len(test))
            for i in range(len(doc)):
                for j in range(len(test) - size + 1 if test else 0):
                    if doc[i:i + size] == test[j:j + size]:
                        covered |= set(range(i, i + size))
                        n = size
                        while i + n < len(doc) and j + n < len(test) and doc[i + n] == test[j + n]:
                            n += 1
                        longest[item] = max(n, longest.get(item, 0))
        found.append((len(doc), covered, longest))
    return found


def read(row):
    covered = {i for span in row.test_spans for i in range(span.start, span.end)}
    return row.n_words, covered, {m.item_id: m.n_words for m in row.test_matches}


def test_passages_equal_a_search_of_every_place(spark, monkeypatch):
    rng = random.Random(3)
    letters = ["a", "B", "é", "7", "it", "İ"]
    text = lambda n: "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    tests = [(i, text(rng.randint(5, 30))) for i in range(12)] + [(90, "a B"), (91, "!?"), (92, None), (93, "")]
    docs = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "zz a zz", tests[0][1] * 3, tests[0][1] * 3]
    given = spark.createDataFrame([(i, d, "given") for i, d in enumerate(docs)], DOCS)
    items = spark.createDataFrame(tests + tests[:1], "item_id int, text string")
    expected = plain_search(docs, tests, 4)
    assert [read(r) for r in find_test_passages(given, items, 4).orderBy("doc_id").collect()] == expected
    # The same in small shards and with the tests in several blocks.
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 50)
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 200)
    assert [read(r) for r in find_test_passages(given, items, 4).orderBy("doc_id").collect()] == expected
    kept = remove_contaminated(given, items, 4)
    assert kept.columns == given.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, e in enumerate(expected) if not e[1]]


def test_matches_point_to_the_same_words(spark):
    passage = "one two three four five six"
    docs = spark.createDataFrame([(1, f"zero {passage} SEVEN eight", ""), (None, "nothing here", "")], DOCS)
    tests = spark.createDataFrame([(None, f"x y {passage} seven")], "item_id int, text string")
    hit, clean = find_test_passages(docs, tests, 5).orderBy("n_words", ascending=False).collect()
    assert [m.asDict() for m in hit.test_matches] == [{"item_id": None, "doc_start": 1, "item_start": 2, "n_words": 7}]
    assert clean.test_spans == [] and clean.doc_id is None


def test_empty_tables(spark):
    docs, tests = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id int, text string")
    assert find_test_passages(docs, tests).collect() == []
    one = spark.createDataFrame([(1, "a b", None)], DOCS)
    assert [r.test_spans for r in find_test_passages(one, tests).collect()] == [[]]
    assert find_test_passages(docs, one.selectExpr("doc_id AS item_id", "text")).collect() == []
