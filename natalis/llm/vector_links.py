"""Near-duplicate embeddings, found through small-world graphs.

The different vectors of a label are dealt into shards of bounded size with a
graph each, and the vectors of every shard query every graph of their label.
Beams widen until an audit against brute force finds hardly a link and hardly a
nearest vector missing, and for each query until the beam reaches beyond its links.  A task returns how many
links each vector has and a few links that connect the same vectors as all do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.llm.small_world import BLOCK, DEGREE, SmallWorld
from natalis.operators.one_per_key import join_one_per_key
from natalis.session import checkpoint_dir

SHARD_VECTORS = 8192
BEAM = 32
AUDITED = 64  # queries per shard that are also answered by brute force
NEAREST = 8  # vectors that each of them should find, however far they are
MIN_RECALL = 0.99
ROUNDING = 1e-4  # of similarities in single precision


def links_of(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple:
    """Pairs ``query, vector`` with a cosine of at least ``least``, for unit vectors in double precision.

    A query whose beam is half full of links may have more and tries a wider
    one; once the links of a beam are as many as all vectors, it is compared with each.
    """
    pairs, open_ = [], np.arange(len(queries))
    while len(open_):
        if DEGREE * beam >= len(exact):
            at, member = np.nonzero(queries[open_] @ exact.T >= least)
            pairs.append((open_[at], member))
            break
        found, near = graph.search(queries[open_].astype(np.float32), beam)
        full = np.median(near, axis=1) >= least - ROUNDING
        at, slot = np.nonzero((near >= least - ROUNDING) & ~full[:, None])
        at, member = open_[at], found[at, slot]
        sure = np.einsum("nd,nd->n", queries[at], exact[member]) >= least
        pairs.append((at[sure], member[sure]))
        open_, beam = open_[full], 4 * beam
    return tuple(np.concatenate(part) for part in zip(*pairs))


def audited_beam(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float) -> int:
    """A beam with which brute force finds hardly any link or nearest vector that the graph misses.

    The nearest vectors test the graph also where the sample has few links.
    """
    beam, sample = BEAM, queries[::max(1, len(queries) // AUDITED)]
    similar = sample @ exact.T
    expected = int((similar >= least).sum())
    nearest = np.sort(similar, axis=1)[:, -NEAREST:][:, :1]

    def misses() -> bool:
        near = graph.search(sample.astype(np.float32), beam)[1] >= nearest - ROUNDING
        return (np.minimum(near.sum(axis=1), NEAREST).mean() < MIN_RECALL * NEAREST
                or len(links_of(graph, exact, sample, least, beam)[0]) < MIN_RECALL * expected)

    while DEGREE * beam < len(exact) and misses():
        beam *= 2
    return beam


def _unit(packed: pa.Scalar, size: int) -> np.ndarray:
    vectors = np.frombuffer(packed.as_py(), np.float32).reshape(-1, size).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(members: pa.Table) -> pa.Table:
    """One row with the vectors of a shard, in the random order of their keys, and their graph."""
    members = members.sort_by("key")
    size = members.column("size")[0].as_py()
    vectors = members.column("embedding").combine_chunks().values.to_numpy().astype(np.float32)
    packed = pa.scalar(vectors.tobytes())
    graph = SmallWorld.build(_unit(packed, size).astype(np.float32))
    layers = [links.astype(np.int32).tobytes() for links in graph.layers]
    return members.select(["label", "size", "shards", "shard"]).slice(0, 1).append_column(
        "keys", pa.array([members.column("key").to_numpy().tobytes()], pa.binary())).append_column(
        "copies", pa.array([members.column("copies").to_numpy().tobytes()], pa.binary())).append_column(
        "vectors", pa.array([packed.as_py()], pa.binary())).append_column(
        "layers", pa.array([layers], pa.list_(pa.binary())))


def _query(least: float):
    def run(pair: pa.Table) -> pa.Table:
        row = {name: pair.column(name)[0] for name in pair.column_names}
        size = row["size"].as_py()
        queries, exact = _unit(row["vectors"], size), _unit(row["in_vectors"], size)
        keys, members = (np.frombuffer(row[name].as_py(), np.int64) for name in ("keys", "in_keys"))
        copies = np.frombuffer(row["in_copies"].as_py(), np.int64)
        graph = SmallWorld(exact.astype(np.float32), [
            np.frombuffer(links, np.int32).reshape(-1, 16).astype(np.int64) for links in row["layers"].as_py()])
        beam = audited_beam(graph, exact, queries, least)
        nodes, group = np.unique(np.concatenate([keys, members]), return_inverse=True)
        own, other = group[:len(keys)], group[len(keys):]
        group = np.arange(len(nodes))  # nodes that the kept links connect share a number
        # In its own shard, a vector's copies are known without a search.
        counts, kept = copies.copy() if row["shard"] == row["in_shard"] else np.zeros(len(keys), np.int64), []
        for at in range(0, len(queries), BLOCK):
            query, member = links_of(graph, exact, queries[at:at + BLOCK], least, beam)
            apart = own[at + query] != other[member]
            query, member = query[apart], member[apart]
            np.add.at(counts, at + query, copies[member])
            order = np.argsort(query, kind="stable")
            a, b = own[at + query][order], other[member][order]
            begins = np.flatnonzero(np.diff(a, prepend=-1))
            for node, near in zip(a[begins], np.split(b, begins[1:]) if len(a) else []):
                apart, which = np.unique(group[near], return_index=True)
                which = which[apart != group[node]]
                if len(which):
                    kept += ((nodes[node], nodes[near[k]]) for k in which)
                    group[np.isin(group, apart)] = group[node]
        links = np.array(kept, np.int64).reshape(-1, 2)
        none = pa.nulls(len(keys), pa.int64())
        return pa.concat_tables([
            pa.table({"a": keys, "b": none, "links": counts}),
            pa.table({"a": links[:, 0], "b": links[:, 1], "links": pa.nulls(len(links), pa.int64())})])
    return run


def link_vectors(vectors: DataFrame, least: float = 0.93, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors of the same label, equally long, are linked from a cosine of
    ``least`` on.  ``n_links`` counts the other rows linked directly, the
    component is the smallest ``vec_id`` reachable, and ``kept`` marks the rows
    that stand for their component.  Without a label, or with a vector that is
    null, zero or holds null or non-finite parts, a row is alone.  Repeated rows
    are linked rows of their own.  Other columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    square = "aggregate(embedding, 0D, (sum, x) -> sum + double(x) * double(x))"
    sound = F.expr(f"label IS NOT NULL AND {square} > 0 AND {square} < double('Infinity')")
    rows = vectors.select("vec_id", "label", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding"))
                          .alias("key"), F.col("embedding").cast("array<float>").alias("embedding"))
    # Copies share a key; only different vectors are compared.
    different = rows.where("key IS NOT NULL").groupBy("key", "label").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")
    ).withColumn("size", F.size("embedding")).checkpoint()
    shards = different.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("shards"))
    dealt = different.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("key"), "shards"))
    kind = vectors.schema["label"].dataType.simpleString()
    graphs = dealt.select("label", "size", "shards", "shard", "key", "copies", "embedding").groupBy(
        "label", "size", "shard").applyInArrow(
        _build, f"label {kind}, size int, shards long, shard long, keys binary, copies binary, vectors binary, "
                "layers array<binary>").checkpoint()
    # Each pair of shards is a key of its own, so a frequent label fills no single task.
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    queries = graphs.select("label", "size", "shard", each.alias("in_shard"), "keys", "vectors")
    queried = graphs.select("label", "size", each.alias("shard"), F.col("shard").alias("in_shard"),
                            F.col("keys").alias("in_keys"), F.col("copies").alias("in_copies"),
                            F.col("vectors").alias("in_vectors"), "layers")
    pair = ["label", "size", "shard", "in_shard"]
    found = (queries.join(queried, pair).groupBy(pair)
             .applyInArrow(_query(least), "a long, b long, links long").checkpoint())
    counts = found.where("b IS NULL").groupBy("a").agg((F.sum("links") - 1).alias("n_links"))
    members = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    grouped = (different.select("key", "first_id").join(counts, F.col("key") == F.col("a")).drop("a")
               .join(members, F.col("key") == F.col("node"), "left").withColumn("group", F.coalesce("component", "key")))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = join_one_per_key(grouped, smallest, "group").select("key", "n_links", "component_id")
    return (rows.select("vec_id", "key").join(labels, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
