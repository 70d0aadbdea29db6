"""Near-duplicate documents by SimHash fingerprints.

Each word shingle votes on 64 bits; texts that share most shingles get
fingerprints that differ in few bits.  Pairs are found by the pigeonring
principle.  Cut the fingerprint into four segments on a ring: when two differ in
at most three bits, then from some segment on, the first segment is equal, the
first two differ in at most one bit, the first three in at most two.  So only
fingerprints that share that segment and half of the next are compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.llm.words import utf8
from natalis.operators.one_per_key import join_one_per_key
from natalis.session import checkpoint_dir

SEGMENTS = 4
_VOTES = 1 << 16  # shingles whose bits are unpacked at a time


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams), np.uint64)
    votes = sum(np.unpackbits(hashes[i:i + _VOTES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), _VOTES))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def _ring_masks(start: int) -> list[int]:
    """Bits of the first one, two, ... segments of the ring from ``start`` on."""
    width = 64 // SEGMENTS
    masks, mask = [], 0
    for step in range(SEGMENTS):
        mask |= ((1 << width) - 1) << ((start + step) % SEGMENTS * width)
        masks.append(mask)
    return masks


def chain_links(values: np.ndarray, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is linked among fingerprints of one bucket.

    A search from each fingerprint takes its partners out of the remaining
    ones, so a group of near copies costs one pass per member over what is
    left, and yields one link per member rather than one per pair.  A pair is
    checked segment by segment along the ring; each step has its share of the
    allowed bits.
    """
    masks = [np.uint64(m) for m in _ring_masks(start)]
    left, links = values, []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            value = frontier.pop()
            differs = left ^ value
            near = np.arange(len(left))
            for step, mask in enumerate(masks, 1):
                near = near[np.bitwise_count(differs[near] & mask) <= max_bits * step // SEGMENTS]
            found = left[near]
            links += ((int(value), int(other)) for other in found)
            frontier += list(found)
            left = np.delete(left, near)
    return links


def _link_buckets(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for start, prints in zip(batch.column("start").to_pylist(), batch.column("prints")):
                links += chain_links(prints.values.to_numpy().view(np.uint64), start, max_bits)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    return link


def _buckets(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints by a segment and either half of the next one."""
    width = 64 // SEGMENTS
    half = width // 2
    part = lambda at, bits: F.shiftrightunsigned("print", at).bitwiseAND((1 << bits) - 1)
    keys = [F.struct(F.lit(start).alias("start"), F.lit(side).alias("side"), part(start * width, width).alias("same"),
                     part((start + 1) % SEGMENTS * width + side * half, half).alias("next"))
            for start in range(SEGMENTS) for side in (0, 1)]
    return (prints.select("print", F.explode(F.array(*keys)).alias("key")).groupBy("key")
            .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
            .select("key.start", "prints"))


def find_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` (up to 3) bits
    are linked; the component is the smallest ``doc_id`` reachable over links.
    A null or empty text has fingerprint zero and is linked like any other;
    repeated rows are returned each; without ids a component has none.
    Other columns are ignored.  Copies share a fingerprint, and only distinct
    fingerprints are compared.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be below {SEGMENTS}")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in utf8(batch.column("text"))), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])

    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketched = docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, print long").checkpoint()
    prints = sketched.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = _buckets(prints).mapInArrow(_link_buckets(max_bits), "a long, b long")
    members = connected_components(links).withColumnRenamed("node", "print")
    # Only fingerprints with links have a component of several; the rest stand alone.
    grouped = prints.join(members, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = join_one_per_key(grouped, smallest, "component").select("print", "component_id")
    return sketched.join(labels, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
