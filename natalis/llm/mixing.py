"""Mixing sources to target weights.

Every document draws a ticket, a hash of its id.  A source that should give part
of its words gives the documents with tickets below a threshold.  The threshold
is found from histograms: words are summed per source and ticket range, the
range in which the budget runs out is split again, and so on, until it holds one
document.  No documents are sorted, and the choice is the same at every run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.words import WORD_PATTERN
from natalis.session import checkpoint_dir

TICKET_BITS = 60
LEVEL_BITS = 12


def cycle_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """Weights that repeat over the sources in their given order."""
    return [cycle[i % len(cycle)] for i in range(len(sources))]


def share_budget(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Targets in proportion to the weights, none above ``most`` times its source's size.

    What a full source cannot take is shared by the others, again by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size and weights[i] > 0]
    while open_:
        per_weight = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if per_weight * weights[i] >= most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else per_weight * weights[i]
        if not full:
            break
        budget -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def _ticket(doc_id: str = "doc_id"):
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - TICKET_BITS)


def _size(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _boundaries(sized: DataFrame, open_: DataFrame, shift: int) -> list:
    """Per source, the ticket range in which its budget runs out, one level finer."""
    ranges = (sized.join(F.broadcast(open_), sized.source.eqNullSafe(open_.in_source)
                         & (F.shiftright("ticket", shift + LEVEL_BITS) == F.col("prefix")))
              .groupBy("in_source", "rest", F.shiftright("ticket", shift).alias("range"))
              .agg(F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("docs")))
    up_to = F.sum("words").over(Window.partitionBy("in_source").orderBy("range"))
    return (ranges.withColumn("up_to", up_to).where("up_to > rest").groupBy("in_source")
            .agg(F.min_by(F.struct("range", "up_to", "words", "docs"), "range").alias("at")).select("in_source", "at.*")
            .collect())


def find_thresholds(sized: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float,
                    most: float) -> DataFrame:
    """``in_source, source_size, target, whole, threshold``: a row per source.

    There are as many rows as sources to weigh, so this table and its parts
    pass through the driver as the weights do.
    """
    totals = sorted((tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sources, sizes = [r[0] for r in totals], [r[1] for r in totals]
    targets = share_budget(sizes, weigh(sources), share * sum(sizes), most)
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    rest = {s: t - w * n for s, t, w, n in zip(sources, targets, whole, sizes)}
    thresholds = dict.fromkeys(sources, 0)
    open_ = {s: 0 for s in sources if rest[s] > 0}
    spark = sized.sparkSession
    for shift in range(TICKET_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        if not open_:
            break
        table = spark.createDataFrame([(s, p, rest[s]) for s, p in open_.items()],
                                      "in_source string, prefix long, rest double")
        open_ = {}
        for row in _boundaries(sized, table, shift):
            source, before = row.in_source, row.up_to - row.words
            if row.docs > 1 and shift:
                open_[source] = row.range
                rest[source] -= before
            else:  # one document: take it if that comes nearer to the target
                nearer = row.up_to - rest[source] < rest[source] - before
                thresholds[source] = (row.range + nearer) << shift
    return spark.createDataFrame(list(zip(sources, sizes, map(float, targets), whole, thresholds.values())),
                                 "in_source string, source_size long, target double, whole long, threshold long")


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]] = cycle_weights,
                share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document: ``mix`` columns beside the given ones.

    The mix holds ``share`` times the words of all documents, shared among the
    sources by ``weigh(sources)``, with the sources in code point order, null
    last.  No source gives more than ``most`` times its words.  Adds
    ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_copies``; given columns of these names are replaced.  A null text has
    no words; rows with equal ids are taken together; no documents, no mix.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("source", _ticket().alias("ticket"), _size().alias("size")).checkpoint()
    table = find_thresholds(sized, weigh, share, most).select(
        F.col("in_source").alias("mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("whole").alias("mix_whole"),
        F.col("threshold").alias("mix_threshold"))
    taken = F.col("mix_whole") + (_ticket() < F.col("mix_threshold")).cast("long")
    # A row per source, as the weights have: documents meet their threshold without moving.
    return (docs.withColumn("mix_size", _size()).join(F.broadcast(table), docs.source.eqNullSafe(table.mix_source))
            .withColumn("mix_copies", taken).drop("mix_source", "mix_whole", "mix_threshold"))
