"""Removal of passages that another document had first.

Every sequence of as many words as a repeat needs is reduced to one hash.  Equal
hashes are found by sorting, in partitions small enough for one task, and
neighbouring repeats merge into the longest ones.  Equal hashes are taken for
equal words.  Only hashes of one partition or block meet, a few million at a time,
so a false match of 64 bits is expected about once in a hundred terabytes.

A partition holds the sequences with one prefix: the words up to the first that is
not frequent.  A frequent word alone would gather too many, so its prefixes grow
until they split.

A sequence travels as its hash with its place, not as text: 13 words each would make the exchange 13 times the corpus.
The place names its text by a hash of id and text, since ids may be missing or
repeated; the id only tells which document came first.
A task sends a sequence of words only for the first document that has it among
those the task reads, so a passage on every page costs one entry a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.llm.words import WordHashes, mix, pack_numbers, release_memory, unpack_numbers, utf8
from natalis.session import checkpoint_dir

# Suffixes of a subtree, and words a task reads before it sends them on.
SUBTREE_SUFFIXES = 2_000_000
BLOCK_WORDS = 1_000_000
SENT_ROWS = 16  # subtrees of a block that are handed over together
# Words of the documents whose repeats are merged together.
GROUP_WORDS = 8_000_000
# A word with more than this share of all words does not end a prefix.
FREQUENT_SHARE = 1 / 2000
NO_ID = np.iinfo(np.int64).max  # documents without an id come last

_SUFFIXES = "subtree int, n long, labels binary, ids binary, keys binary, counts binary, starts binary"


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def sequence_labels(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, from hashes of doubling length."""
    label, done, doubled, width = None, 0, hashes, 1
    while done < length:
        if length & width:
            label = doubled[done:] if label is None else mix(label[:len(doubled) - done], doubled[done:])
            done += width
        doubled = mix(doubled[:max(0, len(doubled) - width)], doubled[width:])
        width *= 2
    return label[:max(0, len(hashes) - length + 1)]


def prefix_labels(hashes: np.ndarray, frequent: np.ndarray, length: int) -> np.ndarray:
    """Hash of the words from each place up to the first that is not frequent."""
    n = max(0, len(hashes) - length + 1)
    labels = hashes[:n].copy()
    rare = ~np.isin(hashes, frequent)
    open_ = np.flatnonzero(~rare[:n])
    for step in range(1, length):
        labels[open_] = mix(labels[open_], hashes[open_ + step])
        open_ = open_[~rare[open_ + step]]
    return labels


def _send(subtrees: np.ndarray, labels: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """One row per subtree with its suffixes in the order of their documents."""
    order = np.argsort(subtrees, kind="stable")
    subtrees, labels, ids, keys, starts = subtrees[order], labels[order], ids[order], keys[order], starts[order]
    bounds = [*_runs(subtrees), len(subtrees)]
    for a, b in zip(bounds, bounds[1:]):
        first = _runs(ids[a:b], keys[a:b])
        yield (int(subtrees[a]), b - a, labels[a:b].tobytes(), pack_numbers(ids[a:b][first]), pack_numbers(keys[a:b][first]),
               pack_numbers(np.diff([*first, b - a]).astype(np.uint32)), pack_numbers(starts[a:b].astype(np.uint32)))


def _first_places(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every suffix, the smallest document id among those with the same label."""
    order = np.argsort(labels, kind="stable")
    begins = _runs(labels[order])
    first = np.empty_like(ids)
    if len(order):
        first[order] = np.repeat(np.minimum.reduceat(ids[order], begins), np.diff([*begins, len(order)]))
    return first


def split_suffixes(docs: list[tuple[int, int, np.ndarray]], frequent: np.ndarray, length: int, subtrees: int) -> Iterator[tuple]:
    """Rows of :data:`_SUFFIXES` for a block of documents, given as ids, keys and word hashes.

    Subtree -1 - k holds places already known to repeat an earlier document of
    the block; they need no labels.
    """
    docs = sorted(docs, key=lambda doc: doc[:2])
    sizes = np.array([len(words) for *_, words in docs], np.int64)
    hashes = np.concatenate([np.zeros(0, np.uint64), *(words for *_, words in docs)])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
    at = np.arange(max(0, len(hashes) - length + 1), dtype=np.int32)
    at = at[owner[at] == owner[at + length - 1]] if len(at) else at
    labels = sequence_labels(hashes, length)[at]
    prefixes = prefix_labels(hashes, frequent, length)[at]
    ids, keys = (np.array([doc[k] for doc in docs], np.int64)[owner[at]] for k in (0, 1))
    starts = (at - (ends - sizes)[owner[at]]).astype(np.uint32)
    del hashes, owner, at  # a block is large, and its rows are made while it is held
    known = _first_places(labels, ids) < ids
    yield from _send((prefixes[~known] % np.uint64(subtrees)).astype(np.int64), labels[~known], ids[~known],
                     keys[~known], starts[~known])
    if known.any():
        unlabelled = np.zeros(known.sum(), np.uint8)
        for subtree, n, _, *places in _send(-1 - keys[known] % subtrees, unlabelled, ids[known], keys[known], starts[known]):
            yield subtree, n, b"", *places


def find_repeats(table: pa.Table, groups: int) -> pa.Table:
    """Places in one subtree that repeat a document with a smaller id.

    One row per group of documents: a row per document would make more of them
    with every subtree that a passage's suffixes are spread over.
    """
    columns = {name: table.column(name).to_pylist() for name in ("labels", "ids", "keys", "counts", "starts")}
    joined = lambda name, kind: np.concatenate([unpack_numbers(b, kind) for b in columns[name]])
    ids, keys = (np.repeat(joined(name, np.int64), joined("counts", np.uint32)) for name in ("ids", "keys"))
    starts = joined("starts", np.uint32)
    if table.column("subtree")[0].as_py() >= 0:
        labels = np.concatenate([np.frombuffer(b, np.uint64) for b in columns["labels"]])
        repeats = _first_places(labels, ids) < ids
        keys, starts = keys[repeats], starts[repeats]
    group = (mix(keys.view(np.uint64), np.uint64(0)) % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    group, keys, starts = group[order], keys[order], starts[order]
    bounds = [*_runs(group), len(group)]
    pack = lambda values: pa.array([pack_numbers(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
    return pa.table({"documents": group[bounds[:-1]], "keys": pack(keys), "starts": pack(starts)})


def merge_repeats(table: pa.Table, length: int) -> pa.Table:
    """The maximal repeats of each document of a group: its key and packed pairs of first word and end."""
    keys, starts = (np.concatenate([unpack_numbers(b, kind) for b in table.column(name).to_pylist()])
                    for name, kind in (("keys", np.int64), ("starts", np.uint32)))
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    apart = (keys[1:] != keys[:-1]) | (starts[1:] > starts[:-1] + np.uint32(length))
    begins = np.flatnonzero(np.concatenate([[True], apart]))
    ends = np.append(begins[1:], len(starts)) - 1
    spans = np.stack([starts[begins], starts[ends] + np.uint32(length)], axis=1)
    owners = keys[begins]
    bounds = [*_runs(owners), len(owners)]
    return pa.table({"_repeat_key": owners[bounds[:-1]], "_spans": pa.array(
        [pack_numbers(spans[a:b].ravel()) for a, b in zip(bounds, bounds[1:])], pa.binary())})


def drop_words(words: list[bytes], spans: bytes | None) -> list[bytes]:
    """The words outside the repeats, which follow each other without overlap."""
    if spans is None:
        return words
    kept, at = [], 0
    for start, end in unpack_numbers(spans, np.uint32).reshape(-1, 2).tolist():
        kept += words[at:start]
        at = end
    return kept + words[at:]


def _frequent_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the frequent words, at most ``1 / FREQUENT_SHARE`` of them, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHashes()
        for batch in batches:
            hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
                hasher.of(text.split()) for text in utf8(batch.column("text")))]), return_counts=True)
            often = n > FREQUENT_SHARE * n.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array([*hashes[often].view(np.int64), None], pa.int64()), pa.array([*n[often], n.sum()], pa.int64())],
                names=["word", "n"])

    counts = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = (counts.where("word IS NULL").first() or (None, 0))[1]
    often = counts.where("word IS NOT NULL").where(F.col("n") > FREQUENT_SHARE * total).select("word").collect()
    return np.array([r.word for r in often], np.int64).view(np.uint64), total


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Every document with the words left after removal, beside its given columns.

    Removes each word covered by ``length`` consecutive words that also occur in
    a document with a smaller ``doc_id``; all sequences are judged on the given
    texts.  Adds ``n_words``, ``n_removed`` and ``kept_text`` (the kept words
    joined by single spaces); given columns of these names are replaced.  A
    null text has no words.  Documents without an id count as the last ones and
    keep what only they share; so do different texts with the same id.  Repeated
    rows of a document are treated alike.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).cast("long").alias("doc_id"),
                        F.xxhash64("doc_id", "text").alias("key"), "text")
    frequent, total = _frequent_words(texts)
    subtrees, groups = total // SUBTREE_SUFFIXES + 1, total // GROUP_WORDS + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hasher, schema = WordHashes(), ["subtree", "n", "labels", "ids", "keys", "counts", "starts"]
        kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 5)

        def sent(block: list) -> Iterator[pa.RecordBatch]:
            rows = split_suffixes(block, frequent, length, subtrees)
            while some := list(islice(rows, SENT_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=schema)

        block, size = [], 0
        for batch in batches:
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "key")), utf8(batch.column("text"))):
                block.append((doc_id, key, hasher.of(text.split())))
                size += len(block[-1][2])
                if size > BLOCK_WORDS:
                    yield from sent(block)
                    block, size = [], 0
        yield from sent(block)

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(utf8(batch.column("text")), batch.column("_spans").to_pylist()):
                words = text.split()
                left = drop_words(words, spans)
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            given = [c for c in batch.schema.names if c not in ("_spans", "_repeat_key")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in given), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=[*given, "n_words", "n_removed", "kept_text"])
        release_memory()

    repeats = (texts.mapInArrow(split, _SUFFIXES).groupBy("subtree")
               .applyInArrow(lambda table: find_repeats(table, groups), "documents int, keys binary, starts binary")
               .groupBy("documents").applyInArrow(lambda table: merge_repeats(table, length), "_repeat_key long, _spans binary"))
    joined = docs.join(repeats, F.xxhash64(docs.doc_id, docs.text) == repeats._repeat_key, "left")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(*f) for f in (
        ("n_words", T.LongType()), ("n_removed", T.LongType()), ("kept_text", T.StringType())))])
    return joined.mapInArrow(drop, schema)
