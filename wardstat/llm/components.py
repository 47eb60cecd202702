"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.materialize import materialize


#: A node with more edges than this share of all of them is a hub.  As an edge has two ends, hubs are fewer than 2 / HUB.
HUB = 1 / 1000


def _with_low(edges: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """``edges`` (a, b) with the ``low`` of their ``a`` from ``nodes`` (a, low, n), n being the edges of a.

    The few hubs are sent to all tasks, so a hub's edges stay dealt over them;
    only the edges of other nodes are shuffled by node."""
    hub = F.col("n") > total * HUB
    hubs = F.broadcast(nodes.filter(hub).select("a", "low"))
    others = edges.join(hubs.select("a"), "a", "left_anti").join(nodes.filter(~hub).select("a", "low"), "a")
    return edges.join(hubs, "a").union(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it reaches.

    Alternates two steps until no edge changes: every node's larger neighbours,
    then its smaller ones and itself, are linked to the smallest node nearby.
    Each pass is written, so lineage stays short.  Loops and repeated edges do
    no harm; a hub only ever sends one minimum to each neighbour."""
    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = materialize(ordered(edges), "edges")
    before, after = None, state(now)
    while after != before:
        both = now.union(now.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
        large = _with_low(both.filter("b > a"), nearest, after[0]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = now.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = _with_low(now, lowest, after[0]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = large.union(small).union(lowest.select("a", F.col("low").alias("b")))
        now = materialize(ordered(linked), "edges")
        before, after = after, state(now)
    tops = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
