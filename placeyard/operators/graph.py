"""Connected components of an undirected graph given as an edge table.

Edges are rewritten until every node hangs directly on the least node of its component. Each
round first links a node's greater neighbours to its least neighbour, then its lesser ones,
so a chain shortens by a factor each round instead of by one hop: rounds grow with the
logarithm of the longest chain. Every round is checkpointed to cut lineage, and the loop
ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeyard.session import checkpoint_root


def components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) for every node appearing in ``edges``; label = least node of its component.

    An edge with a null end links nothing; its other end is a node like any other.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).checkpoint()
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = _fingerprint(links), None
    while state != before:
        links = _linked_to_least(_greater_linked_to_least(links)).checkpoint()
        state, before = _fingerprint(links), state
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("label")
    )


def _greater_linked_to_least(links: DataFrame) -> DataFrame:
    """Each node's greater neighbours, linked to the least of the node and its neighbours."""
    directed = links.select("a", "b").union(links.select("b", "a"))
    least = directed.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return directed.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _linked_to_least(links: DataFrame) -> DataFrame:
    """Each node and its lesser neighbours, linked to the least of those neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lesser = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lesser.union(least).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
