"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from abiflow.session import materialize


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the least of them all."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a").select(
        F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e")
    ).select(F.col("e.b").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node that has a lesser neighbour has that one edge only."""
    ends = [F.struct(F.col(end).alias("node"), F.lit(up).alias("up")) for end, up in (("a", 1), ("b", 0))]
    counted = edges.select(F.explode(F.array(*ends)).alias("e")).groupBy("e.node").agg(F.sum("e.up").alias("up"), F.count("*").alias("edges"))
    return counted.where("up > 0 AND edges > 1").isEmpty()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b) but the roots; root is the least node of a component.

    Alternates two star operations: each node links its larger neighbours to
    the least node it knows, then its smaller ones.  The depth of the graph
    falls fast and every node ends with one edge, to its root.  The edges of
    one node stream through one task, as pairs of ids, unless adaptive
    execution splits them; none is held in memory whole.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    while not _are_stars(edges):
        least = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        larger = edges.join(least, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
        edges = materialize(_to_least(larger.distinct()))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups`, as `connected` gives them, once `links` (a, b) are added.

    Only the roots of groups that a link leads out of are connected anew.
    """
    for end in ("a", "b"):
        root = groups.select(F.col("node").alias(end), "root")
        links = links.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    merged = connected(links)
    moved = merged.select(F.col("node").alias("root"), F.col("root").alias("to"))
    return materialize(groups.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")).union(merged))
