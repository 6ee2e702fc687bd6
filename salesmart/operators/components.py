"""Connected components of a graph given as links, for graphs of any size and shape.

Each round lets every node hand its neighbours on to the smallest node it knows, first to
larger neighbours, then to smaller ones, until each component is a star around its
smallest node. Paths shrink by a constant factor per round, so the number of rounds grows
with the logarithm of the longest path. A node's neighbours are never gathered: each step
is a pre-aggregated minimum joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node reachable) for every node with a link to another.

    `links` has columns a and b of one comparable type. Their direction and repetition
    do not matter; links from a node to itself and links with a null end are ignored.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = links.filter("a <> b").select(high, low).distinct().checkpoint()
    state = _state(stars)
    while True:
        stars = _to_smaller(_to_larger(stars)).checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """A checksum of the set of links; it stays when a round changes nothing."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours with the smallest of the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    over = links.join(smallest.withColumnRenamed("a", "b"), "b", "left")
    return over.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours with the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    below = links.join(smallest, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return below.unionByName(smallest.withColumnRenamed("least", "b")).distinct()
