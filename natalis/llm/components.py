"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.operators.one_per_key import join_one_per_key
from natalis.session import checkpoint_dir


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return join_one_per_key(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")


def _towards_parent(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    others = join_one_per_key(down, smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns of longs).

    The component is its smallest node.  Alternating star operations shorten
    every path until each component is a star around its smallest node, which
    takes a number of rounds that grows with the logarithm of the path length.
    The links of a node at the centre of a large group are split among tasks.
    Links of a node to itself are ignored; an empty table gives no rows.
    """
    checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _towards_parent(_towards_smallest(links)).distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
