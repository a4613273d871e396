"""Connected components of things that share something (accounts and products, texts and copies).

Memberships become a graph that is never larger than they are: each member of a group is tied to
the group's least member, so a value held by many nodes is one star instead of all pairs of its
nodes. Two kinds of steps then alternate: each node's larger neighbours move to its least
neighbour, and then its smaller ones do. Distances shrink by a constant factor each time, so a
chain of a thousand takes about ten rounds, where passing labels from node to node takes a
thousand. Each round is checkpointed, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Ties both ends of each (u, v) to the least v of its u."""
    least = edges.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("m"))
    ends = edges.join(least, F.col("u") == F.col("k"))
    return ends.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e")).select(
        F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) that has a neighbour.

    ``component`` is the least node of the component, itself included. Edges may repeat and
    point either way; null ends and loops are ignored.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy(F.col("u").alias("k")).agg(F.least(F.min("v"), F.min("u")).alias("m"))
        larger = both.where("v > u").join(least, F.col("u") == F.col("k")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _joined_to_least(larger.distinct()).checkpoint()
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = edges.select("v").distinct().select("v", F.col("v").alias("c"))
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component, component_size) for every node of ``memberships``.

    ``memberships`` holds (node, group) pairs; two nodes are connected when they share a group,
    directly or through a chain. ``component`` is the least node id of the component.
    """
    pairs = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(
        F.col("n").isNotNull() & F.col("g").isNotNull()
    ).distinct().checkpoint()
    least = pairs.groupBy("g").agg(F.min("n").alias("b"))
    found = component_labels(pairs.join(least, "g").select(F.col("n").alias("a"), "b"))
    labels = pairs.select("n").distinct().join(found, F.col("n") == F.col("node"), "left").select(
        "n", F.coalesce("component", "n").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("n").alias(node), "component", "component_size")
