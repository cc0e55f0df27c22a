"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``root``.

    ``links`` has two columns of one orderable type.  Each step re-attaches the
    neighbours of every node to the smallest of them, first the larger ones, then
    the smaller ones, until all nodes hang on their root; the number of steps grows
    with the logarithm of the longest path.  Nodes are only ever aggregated and
    joined, never gathered, so a node may have any number of links.
    """
    a, b = links.columns
    edges = _cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                 .where("u <> v").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        before, edges = edges, _cut(_attach(_attach(both, "v > u"), "v < u"))
        discard(before)
        last, state = state, _state(edges)
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _attach(edges: DataFrame, side: str) -> DataFrame:
    """Links the neighbours of each node on one ``side`` of it, and the node, to the least of all."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    moved = edges.where(side).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where("u <> v").distinct()


def _cut(edges: DataFrame) -> DataFrame:
    return materialize(edges, "links")


def _state(edges: DataFrame) -> tuple:
    """Tells whether a step changed anything: the number of links and a sum over them."""
    mixed = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
