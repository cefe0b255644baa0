"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected pairs (a, b); a component is its smallest node.

    Each step points nodes at the smallest neighbour they know of.  A large
    star step does so for larger neighbours, a small star step for smaller
    ones, and the number of steps grows with the logarithm of the longest
    chain.  Both only group and join links; no component is ever gathered in
    one place.  Every step is checkpointed, so a lost executor costs one step.
    """
    links = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = links.where("node > component").distinct().checkpoint()
    before = None
    while (now := _digest(links)) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return links


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", F.col("component").alias("other")).union(links.select("component", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("center"), F.least("node", "least").alias("component"))
    return (both.where("other > node").join(least, F.col("node") == F.col("center"))
            .select(F.col("other").alias("node"), "component").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("component").alias("least")).select(F.col("node").alias("center"), "least")
    moved = links.join(least, F.col("node") == F.col("center")).where("component > least").select(
        F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.union(least).distinct()
