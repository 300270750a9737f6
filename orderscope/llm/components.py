"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node that has a link the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeats
    and loops do not matter, and links with a null end are ignored.  Returns
    ``node`` and ``root``.  Alternating large-star and small-star steps hang
    all nodes under ever smaller neighbours until every component is a star;
    the number of steps grows with the logarithm of the component sizes.  Each
    step is an aggregation and a join, so no component is gathered in a task.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges, before = materialize(edges), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        edges, before = _small_star(_large_star(edges)), now


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    smallest = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return materialize(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = materialize(edges.groupBy("a").agg(F.min("b").alias("m")))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return materialize(moved.union(smallest.select("a", "m")).distinct())
