"""Documents that hold passages of benchmark texts.

Training documents are read in shards of bounded size.  Each shard gets a suffix
array: the places of its words, sorted by the words that follow.  Every
suffix of a test text is looked up in it by binary search, which gives all
places where its next words occur verbatim.  Neighbouring finds join into the
longest matches.  No document leaves its task.

Words that no test text has cannot be part of a match.  They end a suffix, and
suffixes too short for any test are not sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.llm.words import utf8
from natalis.session import checkpoint_dir

SHARD_WORDS = 1_000_000
BLOCK_CHARACTERS = 50_000_000  # of test texts that are searched, and broadcast, at once

# Words are runs of digits, letters a to z and anything beyond ASCII; A to Z count as a to z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WordRows:
    """Packs the words that follow each place of a sequence into few integers that sort like them."""

    def __init__(self, n_words: int, window: int):
        self.bits = max(1, n_words.bit_length())
        self.per_key = min(window, 62 // self.bits)
        self.n_keys = -(-window // self.per_key)

    def keys(self, ids: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        padded = np.pad(ids, (0, self.n_keys * self.per_key)).astype(np.int64)
        one = np.zeros(len(padded) - self.per_key + 1, np.int64)
        for i in range(self.per_key):
            one = (one << self.bits) | padded[i:i + len(one)]
        return [one[places + k * self.per_key] for k in range(self.n_keys)]


def _first_at_least(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search of many values, each between its own bounds."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        right = open_ & (column[np.minimum(middle, len(column) - 1)] < wanted)
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


class TestSuffixes:
    """Every place of some test texts where a window of words starts; a shorter text is one window."""

    def __init__(self, texts: list[bytes], window: int):
        self.numbers: dict[bytes, int] = {}
        sequence, text, start, length = [], [], [], []
        at = 0
        for i, words in enumerate(map(plain_words, texts)):
            if words:
                sequence += [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words] + [0]
                places = np.arange(max(1, len(words) - window + 1))
                text.append(np.full(len(places), i))
                start.append(places)
                length.append(np.full(len(places), min(window, len(words))))
                at += len(words) + 1
        self.window = window
        self.rows = WordRows(len(self.numbers), window)
        ids = np.array(sequence, np.int32)
        none = np.zeros(0, np.int64)
        text, start, length = (np.concatenate(x) if x else none for x in (text, start, length))
        first = np.flatnonzero(np.append(0, ids[:-1]) == 0) if len(ids) else none
        _, nth = np.unique(text, return_inverse=True)
        # Windows with the same words are searched once; `owners` lists the test places of each.
        keys = self.rows.keys(ids, first[nth] + start) if len(text) else [none] * self.rows.n_keys
        keys = [self.cut(key, k, length) for k, key in enumerate(keys)]
        order = np.lexsort((*keys[::-1], length))
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(x[order]) != 0 for x in (*keys, length)], axis=0)
        self.keys, self.length = [key[order][new] for key in keys], length[order][new]
        self.bounds = np.append(np.flatnonzero(new), len(order))
        self.text, self.start = text[order], start[order]

    def cut(self, key: np.ndarray, k: int, length: np.ndarray) -> np.ndarray:
        """The key without words beyond the window's length."""
        missing = np.clip((k + 1) * self.rows.per_key - length, 0, self.rows.per_key) * self.rows.bits
        return (key >> missing) << missing

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``ids`` where a window starts, and the number of that window."""
        if not len(self.length):
            return np.zeros((2, 0), np.int64)
        unknown = np.append(0, np.cumsum(np.pad(ids, (0, self.window)) == 0))
        shortest = int(self.length.min())
        places = np.flatnonzero(unknown[shortest:shortest + len(ids)] == unknown[:len(ids)])
        keys = self.rows.keys(ids, places)
        order = np.lexsort(keys[::-1])  # the suffix array
        wanted = np.arange(len(self.length))
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(places))
        for k, (column, query) in enumerate(zip(keys, self.keys)):
            column, query = column[order], query[wanted]
            missing = np.clip((k + 1) * self.rows.per_key - self.length[wanted], 0, self.rows.per_key)
            above = query + (np.int64(1) << (missing * self.rows.bits))
            if k:
                done = missing == self.rows.per_key
                low, high = (np.where(done, bound, _first_at_least(column, low, high, value))
                             for bound, value in ((low, query), (high, above)))
            else:
                low, high = np.searchsorted(column, query), np.searchsorted(column, above)
            found = low < high
            wanted, low, high = wanted[found], low[found], high[found]
        sizes = high - low
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return places[order[np.repeat(low, sizes) + within]], np.repeat(wanted, sizes)


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the runs that begin where ``breaks`` is true."""
    first = np.flatnonzero(breaks)
    return first, np.append(first[1:], len(breaks)) - 1


def longest_matches(tests: TestSuffixes, doc: np.ndarray, place: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Longest match of each document and test text: document, text, place in either, words."""
    sizes = tests.bounds[window + 1] - tests.bounds[window]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner = np.repeat(tests.bounds[window], sizes) + within
    doc, place, length = (np.repeat(x, sizes) for x in (doc, place, tests.length[window]))
    text, start = tests.text[owner], tests.start[owner]
    order = np.lexsort((place, place - start, text, doc))
    doc, place, length, text, start = (x[order] for x in (doc, place, length, text, start))
    same = (np.diff(doc) == 0) & (np.diff(text) == 0) & (np.diff(place) == 1) & (np.diff(start) == 1)
    first, last = _runs(np.append(True, ~same)[:len(doc)])
    words = last - first + length[first]
    doc, place, text, start = doc[first], place[first], text[first], start[first]
    order = np.lexsort((place, -words, text, doc))
    best = order[np.append(True, (np.diff(doc[order]) != 0) | (np.diff(text[order]) != 0))[:len(order)]]
    return np.stack([doc, text, place, start, words])[:, best]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _lists(doc: np.ndarray, n_docs: int, columns: dict[str, pa.Array]) -> pa.Array:
    """One list of structs per document; ``doc`` is sorted."""
    offsets = np.searchsorted(doc, np.arange(n_docs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def find_test_passages(docs: DataFrame, tests: DataFrame, window: int = 10) -> DataFrame:
    """Every document with ``n_words``, ``test_spans`` and ``test_matches`` beside its given columns.

    ``tests`` has ``item_id`` and ``text``.  ``test_spans`` holds the word
    ranges covered by ``window`` consecutive words of a test text, or by a whole
    shorter one.  ``test_matches`` holds, for each test text found, its longest
    verbatim match: ``item_id, doc_start, item_start, n_words``.

    Null and empty texts have no words and match nothing.  Repeated rows are
    searched each; a test text without an id is reported with a null one.  Given
    columns of the added names are replaced.  Without documents there are no
    rows, without tests no finds.  Test texts are searched in blocks, so the size
    of what is broadcast does not depend on how many there are.
    """
    spark = docs.sparkSession
    tests = tests.select("item_id", "text")
    docs = docs.drop("n_words", "test_spans", "test_matches")
    kind = tests.schema["item_id"].dataType
    match = T.StructType([T.StructField("item_id", kind), *(
        T.StructField(name, T.LongType()) for name in ("doc_start", "item_start", "n_words"))])
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("test_spans", SPANS), T.StructField("test_matches", T.ArrayType(match))])
    characters = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = characters // BLOCK_CHARACTERS + 1
    for block in range(n_blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast((part.column("item_id").combine_chunks(),
                                               TestSuffixes(utf8(part.column("text")), window)))
        docs = docs.mapInArrow(_searcher(shared), schema)
        if n_blocks > 1:
            checkpoint_dir(spark)
            docs = docs.checkpoint()
    return docs


def _searcher(shared):
    """A function that looks one block of tests up in all documents and adds to earlier finds."""

    def shard_of(batch: pa.RecordBatch, sequences: list[np.ndarray]) -> pa.RecordBatch:
        items, tests = shared.value
        sizes = np.array([len(s) for s in sequences])  # each ends with a 0
        starts = np.cumsum(sizes) - sizes
        place, window = tests.search(np.concatenate(sequences))
        doc = np.searchsorted(starts, place, "right") - 1
        covered = np.zeros(sizes.sum() + 1, np.int64)
        np.add.at(covered, place, 1)
        np.add.at(covered, place + tests.length[window], -1)
        found = longest_matches(tests, doc, place - starts[doc], window)
        matches = _lists(found[0], len(sizes), {
            "item_id": items.take(pa.array(found[1])),
            **{name: pa.array(column) for name, column in zip(("doc_start", "item_start", "n_words"), found[2:])}})
        if "test_spans" in batch.schema.names:
            before = batch.column("test_spans")
            doc = np.repeat(np.arange(len(before)), before.value_lengths().to_numpy())
            np.add.at(covered, starts[doc] + before.flatten().field("start").to_numpy(), 1)
            np.add.at(covered, starts[doc] + before.flatten().field("end").to_numpy(), -1)
            both = [a + b for a, b in zip(batch.column("test_matches").to_pylist(), matches.to_pylist())]
            matches = pa.array(both, matches.type)
            batch = batch.drop_columns(["n_words", "test_spans", "test_matches"])
        edges = np.diff(np.append(0, np.cumsum(covered) > 0).astype(np.int8))
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        doc = np.searchsorted(starts, start, "right") - 1
        spans = _lists(doc, len(sizes), {"start": pa.array(start - starts[doc]), "end": pa.array(end - starts[doc])})
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes - 1, pa.int64()), spans, matches],
                                          names=[*batch.schema.names, "n_words", "test_spans", "test_matches"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value[1].numbers.get
        for batch in batches:
            sequences, first, held = [], 0, 0
            for row, text in enumerate(batch.column("text")):
                words = plain_words((text.as_py() or "").encode())
                sequences.append(np.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)), np.int32(0)))
                held += len(words) + 1
                if held >= SHARD_WORDS or row + 1 == batch.num_rows:
                    yield shard_of(batch.slice(first, row + 1 - first), sequences)
                    sequences, first, held = [], row + 1, 0

    return search


def remove_contaminated(docs: DataFrame, tests: DataFrame, window: int = 10) -> DataFrame:
    """The documents without a passage of a test text, with their given columns."""
    return find_test_passages(docs, tests, window).where("size(test_spans) = 0").select(docs.columns)
