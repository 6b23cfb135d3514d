"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: each step points the neighbours
of every node at the smallest one, so the edge table itself converges to one
star per component.  A step is a minimum per node (combined before the
shuffle, so a hub costs one row per task) and a join back.  The minimums are
stored before that join: adaptive execution splits the edges of a hub over
several tasks only where both sides of a join come straight from a shuffle.
The edge table is checkpointed after each round; only two numbers per round
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.session import reliable_checkpoint


def _downhill(pairs: DataFrame) -> DataFrame:
    """Distinct edges as (hi, lo), without loops."""
    return pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Each neighbour above a node is tied to the smallest node next to it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = reliable_checkpoint(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it are tied to the smallest of them."""
    least = reliable_checkpoint(edges.groupBy("hi").agg(F.min("lo").alias("m")))
    return edges.join(least, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b")).union(
        least.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b) that has a neighbour.

    ``root`` is the smallest node of the component.  Edges with a null end or
    equal ends are left out; repeated edges count once.
    """
    edges = reliable_checkpoint(_downhill(edges))
    before, now = None, _state(edges)
    while now != before:
        edges = reliable_checkpoint(_downhill(_small_star(_downhill(_large_star(edges)))))
        before, now = now, _state(edges)
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    )
