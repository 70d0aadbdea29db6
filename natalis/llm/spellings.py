"""Grouping of words that are spelled almost the same.

Rare words are often a frequent word with one letter too many, too few or wrong.
Every word generates the words that one such edit makes of it.  Blocked Bloom
filters of the vocabulary, one per word length, say which of them are surely no
words; the few others are joined to the vocabulary, which removes the filters'
false positives.  Filters have a bounded size: a vocabulary too large for it is
split by hash and searched part by part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.words import CACHE_ENTRIES
from natalis.session import checkpoint_dir

# Letters are A to Z, a to z and the characters U+00C0 to U+00FF; A to Z count as a to z.  A text in
# Latin-1 has one byte per character, and characters beyond it become question marks.
_LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

FILTER_WORDS = 10_000_000  # of the vocabulary that are broadcast at once, as filters of three bytes a word
BITS_PER_WORD = 24
CELLS = 500_000  # words times letters handled at once


def letter_runs(text: str) -> list[bytes]:
    return text.encode("latin-1", "replace").translate(_LETTER_BYTES).split()


def count_words(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """``word, n`` for every word of at least ``min_letters`` letters in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            kept = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > 4 * CACHE_ENTRIES:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_hash(place: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
    """Hash of a letter at a place; a word's hash is the exclusive or of its letters'."""
    h = (np.asarray(place, np.uint64) * np.uint64(256) + letter) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (words x places) of words of one length, in pieces of bounded size."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for piece in np.array_split(rows, -(-len(rows) * length // CELLS)):
            yield piece, np.frombuffer(b"".join(words[i] for i in piece), np.uint8).reshape(-1, length)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(letter_hash(np.arange(letters.shape[1]), letters), axis=1)


def one_letter_edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray]]:
    """For each place: rows, new letters (None: the letter is left out) and hashes of the edited words.

    Inserting a letter is leaving it out of the longer word, and replacing one by
    a smaller is replacing that by the larger, so each pair comes up once.
    """
    places = np.arange(letters.shape[1])
    here, before = letter_hash(places, letters), letter_hash(places - 1, letters)
    whole = np.bitwise_xor.reduce(here, axis=1)
    shorter = np.bitwise_xor.reduce(before, axis=1)
    for place in places.tolist():
        # Letters after the one left out move up by one place.
        shorter = shorter ^ before[:, place] ^ (here[:, place - 1] if place else np.uint64(0))
        # Of equal neighbours only the last one is left out.
        last = place == places[-1]
        rows = np.arange(len(letters)) if last else np.flatnonzero(letters[:, place] != letters[:, place + 1])
        yield place, rows, None, shorter[rows]
        rows, new = np.nonzero(letters[:, place, None] < alphabet)
        yield place, rows, alphabet[new], (whole ^ here[:, place])[rows] ^ letter_hash(place, alphabet)[new]


class LengthFilters:
    """One blocked Bloom filter per word length; a word sets up to four bits of one 64-bit block."""

    def __init__(self, sizes: dict[int, int]):
        self.blocks = {length: -(-n * BITS_PER_WORD // 64) for length, n in sizes.items()}
        ends = np.cumsum(list(self.blocks.values()), dtype=np.int64)
        self.first = dict(zip(self.blocks, np.append(0, ends[:-1]).tolist()))
        self.bits = np.zeros(ends[-1] if len(ends) else 0, np.uint64)

    def place(self, length: int, hashes: np.ndarray) -> np.ndarray:
        spread = (hashes >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32)
        return spread.astype(np.int64) + self.first[length]

    @staticmethod
    def mask(hashes: np.ndarray) -> np.ndarray:
        one, low = np.uint64(1), np.uint64(63)
        return (one << (hashes & low) | one << (hashes >> np.uint64(6) & low)
                | one << (hashes >> np.uint64(12) & low) | one << (hashes >> np.uint64(18) & low))

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length not in self.blocks:
            return np.zeros(len(hashes), bool)
        mask = self.mask(hashes)
        return self.bits[self.place(length, hashes)] & mask == mask


def build_filters(words: DataFrame, part: int, parts: int) -> LengthFilters:
    """Filters of the words whose hash falls into one of ``parts``."""
    sizes = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(
        F.count(F.lit(1)).alias("n")).orderBy("length").collect()}
    filters = LengthFilters({length: -(-n // parts) for length, n in sizes.items()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in words_by_length([w.encode("latin-1") for w in batch.column("word").to_pylist()]):
                hashes = word_hashes(letters)
                hashes = hashes[hashes % np.uint64(parts) == part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filters.place(letters.shape[1], hashes)), pa.array(filters.mask(hashes).view(np.int64))],
                    names=["block", "mask"])

    set_bits = words.select("word").mapInArrow(blocks, "block long, mask long").groupBy("block").agg(
        F.bit_or("mask").alias("mask")).toArrow()
    filters.bits[set_bits.column("block").to_numpy()] = set_bits.column("mask").to_numpy().view(np.uint64)
    return filters


def probable_neighbours(words: DataFrame, part: int, parts: int, alphabet: np.ndarray) -> DataFrame:
    """``word, other``: edits of a word that one part of the vocabulary may hold."""
    shared = words.sparkSession.sparkContext.broadcast(build_filters(words, part, parts))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        for batch in batches:
            words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
            found, others = [], []
            for piece, letters in words_by_length(words):
                length = letters.shape[1]
                for place, rows, new, hashes in one_letter_edits(letters, alphabet):
                    kept = filters.may_hold(length - (new is None), hashes)
                    if parts > 1:
                        kept &= hashes % np.uint64(parts) == part
                    letter = repeat(b"") if new is None else (bytes([b]) for b in new[kept].tolist())
                    for row, put in zip(piece[rows[kept]].tolist(), letter):
                        found.append(words[row].decode("latin-1"))
                        others.append((words[row][:place] + put + words[row][place + 1:]).decode("latin-1"))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(others, pa.string())],
                                             names=["word", "other"])

    return words.select("word").mapInArrow(probe, "word string, other string")


def near_words(vocabulary: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """``word, n, other, other_n``: all pairs one letter apart, each in both directions."""
    # At most as many letters as a byte has values.
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.frombuffer("".join(sorted(r["letter"] for r in letters)).encode("latin-1"), np.uint8)
    parts = vocabulary.count() // filter_words + 1
    likely = reduce(DataFrame.unionByName, [
        probable_neighbours(vocabulary, part, parts, alphabet) for part in range(parts)])
    others = vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = likely.join(others, "other").join(vocabulary, "word").select("word", "n", "other", "other_n").checkpoint()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``, where every chain of forms ends.

    Each round doubles the links a word has followed.
    """
    roots = forms.toDF("word", "root").checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").head(1):
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(docs: DataFrame, min_letters: int = 7, min_count: int = 2, dominance: int = 10,
                    filter_words: int = FILTER_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    A word counts from ``min_letters`` letters and ``min_count`` occurrences on.
    ``n_near`` words differ from it by one letter.  ``form`` is the most frequent
    of them, the first in the alphabet among equals, if it is ``dominance`` times
    as frequent; ``root`` is where forms lead in the end, or the word itself.

    Null and empty texts have no words; repeated rows count each.  Columns other
    than ``text`` are ignored.  An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, min_letters).where(F.col("n") >= min_count).checkpoint()
    best = near_words(vocabulary, filter_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    dominant = -F.col("best.col1") >= dominance * F.col("n")
    words = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.other")).alias("form"),
        F.when(dominant, -F.col("best.col1")).alias("form_n")).checkpoint()
    roots = follow_forms(words.where("form IS NOT NULL").select("word", "form"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
