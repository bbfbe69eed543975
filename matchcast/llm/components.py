"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import stored


def _mark(links: DataFrame) -> tuple:
    """Number of links and a hash of them all; equal marks mean equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); the component is the smallest node that can be reached.

    Every round hangs each node's greater neighbours on its smallest neighbour, then each node's smaller ones, until
    all nodes hang on their component's smallest.  A round's edges are written to the shared folder, so a lost
    executor costs one round at most.  Only minima are gathered by node, never lists of neighbours.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .where("node <> low").distinct(), "links")
    mark = _mark(links)
    for _ in range(rounds):
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
                 .where("node <> low").distinct())
        floor = large.groupBy("node").agg(F.min("low").alias("m"))
        small = (large.join(floor, "node").select(F.when(F.col("low") == F.col("m"), F.col("node")).otherwise(F.col("low")).alias("node"),
                                                  F.col("m").alias("low")).where("node <> low").distinct())
        after = stored(small, "links")
        links, before, mark = after, mark, _mark(after)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    roots = links.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select("node", F.col("low").alias("component")).unionByName(roots)
