"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import Scratch, stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (columns ``a`` and ``b``): columns node and component, its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest node it sees. Paths shrink
    to stars in about log(n) rounds; every round is stored, and a node of any
    degree is a join key, never a list in one row.
    """
    scratch = Scratch()
    edges = scratch.store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a")
        small = tied.select("a", F.col("m").alias("b")).union(tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = scratch.store(small.distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    labels = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots), "components")
    scratch.drop()
    return labels
