"""Connected components of an edge list, as a few joins and aggregates per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root


def _to_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges (a, b), a > b. Every node first ties its larger neighbours to the
    smallest node around it, then itself and its smaller neighbours to the smallest of those."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(smallest, "a")
    larger = larger.select(F.col("other").alias("a"), F.col("to").alias("b")).distinct()
    smallest = larger.groupBy("a").agg(F.min("b").alias("to"))
    smaller = larger.join(smallest, "a").select(F.when(F.col("b") == F.col("to"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("to").alias("b"))
    return smaller.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of whole numbers: every node and the smallest node it can reach.

    Rounds of ``_to_smallest`` turn each component into a star around its smallest node. There
    are never more edges than before, and the rounds grow with the logarithm of the longest
    path (12 for a path of 10,000 nodes in random order). Edges are checkpointed to the shared
    folder between rounds. Nodes without an edge do not appear; an edge from a node to itself
    makes it appear."""
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    last = given.where("a > b")
    many = last.count()
    while many:
        new = _to_smallest(last).checkpoint()
        before, many = many, new.count()
        if many == before and not new.join(last, ["a", "b"], "left_anti").head(1):
            break
        last = new
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    stars = last.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
