"""Connected components of an edge table, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.decontamination import small
from gaugeflow.llm.storage import settled, stored


def _towards_lowest(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to its lowest one."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "components-lowest")
    return both.where("b > a").join(small(lowest), "a").select(
        F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _under_lowest(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the lowest of them."""
    lowest = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "components-lowest")
    others = edges.join(small(lowest), "a").where("b > low")
    return others.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        lowest.select("a", "low")).distinct()


def _stars(edges: DataFrame) -> DataFrame:
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "components"), None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = after
        nearer = stored(_towards_lowest(edges), "components")
        edges = stored(_under_lowest(nearer), "components")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest reachable node) for every node with an edge.

    ``edges`` has columns ``a`` and ``b``; loops, repeats and either direction
    are fine. The graph turns into one star per component in a number of
    rounds that grows with the log of its size. Minima are partly taken before
    the shuffle. They are stored before edges are joined to them, so that the
    edges of a much-linked node stay where they are if the minima are few, and
    else come from a plain shuffle that adaptive execution can split.
    """
    return settled(lambda: _stars(edges), "components")
