"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import write_table


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Smallest neighbour of each ``a``, or ``a`` itself where it is smaller."""
    return neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; NULL ends
    and edges from a node to itself are ignored.  Returns ``node`` and
    ``component``.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Components
    shrink to stars in a number of rounds that grows with the logarithm of
    their size.  Only minima are aggregated, so a node with very many
    neighbours is reduced before each shuffle; each round is a written table.
    """
    edges = write_table(
        edges.select("a", "b").where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_edges")
    before = None
    while True:
        around = _both_ways(edges)
        larger = (around.join(_to_smallest(around), "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())
        nearest = _to_smallest(larger)
        smaller = (larger.join(nearest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                   .select("e.a", "e.b").where("a != b").distinct())
        edges = write_table(smaller, "component_edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
