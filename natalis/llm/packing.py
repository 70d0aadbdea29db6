"""Packing of tokenised documents into sequences of a fixed length.

Every document is one piece; only longer ones are cut, into whole sequences and
one shorter first piece.  Pieces are dealt into shards of bounded size, and each
shard is packed by a grouping genetic algorithm.  A solution is a set of filled
bins.  Crossover puts some of the other parent's well-filled bins in whole,
dissolves the bins that held the same pieces, and best-fits what that displaced.
Several islands evolve every shard apart and then pass their best solutions on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.llm.encoding import shared_encoder
from natalis.llm.words import release_memory
from natalis.session import checkpoint_dir

SHARD_PIECES = 8192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 60
POPULATION = 6
SEPARATOR = b"\0\0\0\0"  # token id 0 ends every document


def cut_document(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n_tokens, capacity))]


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    For each limit, pieces above half a bin need bins of their own; what is at
    least as long as the limit has to fit into those that stay open, or needs more.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    above = lambda values: np.concatenate([np.cumsum(values[::-1])[::-1], [0]])  # at n: sum from n on
    pieces, tokens = above(count), above(count * np.arange(capacity + 1))
    half = capacity // 2 + 1
    limits = np.arange(1, half)
    alone = pieces[capacity - limits + 1]
    open_ = pieces[half] - alone
    room = open_ * capacity - (tokens[half] - tokens[capacity - limits + 1])
    more = np.maximum(0, -(-(tokens[limits] - tokens[half] - room) // capacity))
    return int(max((alone + open_ + more).max(initial=0), -(-lengths.sum() // capacity)))


def best_fit(lengths: list[int], rooms: list[int], capacity: int) -> list[int]:
    """A bin for each piece: the fullest that has room, or else a new one.

    ``rooms`` holds the free tokens of the open bins.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    found = 0  # one bit for each amount of room that some bin has
    for at, room in enumerate(rooms):
        by_room[room].append(at)
        found |= 1 << room
    bins, placed = len(rooms), []
    for length in lengths:
        fitting = found >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                found ^= 1 << room
        else:
            at, room, bins = bins, capacity, bins + 1
        by_room[room - length].append(at)
        found |= 1 << (room - length)
        placed.append(at)
    return placed


def fitness(bins: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Smaller is better: fewer bins, then fuller ones beside emptier ones."""
    fill = np.bincount(bins, lengths) / capacity
    return len(fill), -float((fill ** 2).sum())


def cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child that has some of ``b``'s fullest bins and what fits of ``a``'s."""
    fill = np.bincount(b, lengths)
    fullest = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)]
    chosen = np.zeros(len(fill), bool)
    chosen[rng.choice(fullest, max(1, len(fullest) // 10), replace=False)] = True
    injected = chosen[b]
    fill_a = np.bincount(a, lengths)
    dissolved = np.zeros(len(fill_a), bool)
    dissolved[a[injected]] = True
    dissolved[np.argsort(fill_a, kind="stable")[:2]] = True  # the emptiest bins get another chance as well
    displaced = dissolved[a] & ~injected
    number = np.cumsum(~dissolved) - 1
    kept = int(number[-1]) + 1
    child = np.where(injected, kept + np.cumsum(chosen)[b] - 1, number[a])
    settled = ~displaced
    rooms = capacity - np.bincount(child[settled], lengths[settled], kept + int(chosen.sum())).astype(int)
    child[displaced] = best_fit(lengths[displaced].tolist(), rooms.tolist(), capacity)
    return np.unique(child, return_inverse=True)[1]


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best solution after some generations; ``lengths`` come longest first."""
    rng, least = np.random.default_rng(seed), fewest_bins(lengths, capacity)
    rate = lambda bins: fitness(bins, lengths, capacity)
    found = [(rate(bins), bins) for bins in elites or [np.array(best_fit(lengths.tolist(), [], capacity), np.int64)]]
    if min(f[0] for f, _ in found) > least:
        while len(found) < POPULATION:
            order = np.argsort(-lengths * rng.uniform(0.5, 1, len(lengths)), kind="stable")
            bins = np.empty(len(lengths), np.int64)
            bins[order] = best_fit(lengths[order].tolist(), [], capacity)
            found.append((rate(bins), bins))
    for _ in range(GENERATIONS):
        found.sort(key=lambda one: one[0])
        if found[0][0][0] <= least:
            break
        a, b = rng.choice(len(found), 2, replace=False)
        child = cross(found[a][1], found[b][1], lengths, capacity, rng)
        if (rated := rate(child)) < found[-1][0] and all(rated != f for f, _ in found):
            found[-1] = rated, child
    return min(found, key=lambda one: one[0])[1]


def _evolve_islands(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for shard, island, lengths, elites in zip(*(batch.column(c) for c in ("shard", "island", "lengths", "elites"))):
                seed = (shard.as_py() * EPOCHS + epoch) * ISLANDS + island.as_py()
                best.append(evolve(lengths.values.to_numpy().astype(np.int64),
                                   [e.values.to_numpy().astype(np.int64) for e in elites], capacity, seed))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("lengths"), pa.array(best, pa.list_(pa.int32()))],
                names=["shard", "lengths", "best"])
    return run


def _place(capacity: int):
    def run(pieces: pa.Table, solutions: pa.Table) -> pa.Table:
        lengths = pieces.column("length").to_numpy()
        order = np.lexsort([pieces.column("piece_id").to_numpy(), -lengths])
        rivals = [one.values.to_numpy() for one in solutions.column("elites")[0]]
        bins = min(rivals, key=lambda one: fitness(one, lengths[order], capacity))
        by_bin = order[np.argsort(bins, kind="stable")]
        sorted_bins, before = np.sort(bins), np.cumsum(lengths[by_bin]) - lengths[by_bin]
        offsets, numbers = np.empty(len(bins), np.int64), np.empty(len(bins), np.int64)
        offsets[by_bin] = before - before[np.searchsorted(sorted_bins, sorted_bins)]
        numbers[order] = bins
        shard = pieces.column("shard")[0].as_py()
        return (pieces.drop_columns(["shard", "piece_id"]).append_column("sequence_id", pa.array((shard << 32) + numbers))
                .append_column("offset", pa.array(offsets)))
    return run


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece, and ``ids`` (packed) if asked for."""
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = shared_encoder(vocabulary.value)
        for batch in batches:
            rows, at = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + SEPARATOR
                for piece, (start, length) in enumerate(cut_document(len(ids) // 4, capacity)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((piece, start, length, zlib.crc32(part), part if keep_ids else None))
                    at.append(i)
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), *(
                    pa.array(c, k) for c, k in list(zip(columns, kinds))[:4 + keep_ids])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """The place of every piece of every document: ``sequence_id, offset`` beside the columns of :func:`encode_pieces`.

    Sequences are filled without gaps from offset 0.  A null or empty text is
    one piece that holds the separator; repeated rows are packed each; other
    columns are ignored; no documents, no pieces.  ``tokenizer`` is the path of
    a byte-level vocabulary in JSON form, readable where the job is started.
    """
    checkpoint_dir(docs.sparkSession)
    # The stored table fixes the piece ids, which differ from run to run.
    pieces = encode_pieces(docs, tokenizer, capacity, keep_ids).withColumn(
        "piece_id", F.monotonically_increasing_id()).checkpoint()
    shorter = pieces.where(F.col("length") < capacity)
    shards = shorter.count() // SHARD_PIECES + 1
    shorter = shorter.withColumn("shard", F.pmod(F.xxhash64("piece_id"), F.lit(shards)))
    state = shorter.groupBy("shard").agg(F.sort_array(F.collect_list("length"), False).alias("lengths")).withColumn(
        "elites", F.array().cast("array<array<int>>"))
    for epoch in range(EPOCHS):
        islands = state.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        state = (islands.repartition("shard", "island")
                 .mapInArrow(_evolve_islands(capacity, epoch), "shard long, lengths array<long>, best array<int>")
                 .groupBy("shard").agg(F.first("lengths").alias("lengths"), F.collect_list("best").alias("elites")))
    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    columns = [f for f in pieces.schema.fields if f.name != "piece_id"]
    packed = shorter.groupBy("shard").cogroup(state.select("shard", "elites").groupBy("shard")).applyInArrow(
        _place(capacity), T.StructType([*columns, *places]))
    whole = pieces.where(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("piece_id"))
    return packed.unionByName(whole.drop("piece_id").withColumn("offset", F.lit(0).cast("long")))
