"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(high: str, low: str) -> list:
    a, b = F.col(high), F.col(low)
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("near")]


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links`` that is linked to another
    one; ``component`` is the smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. That takes a
    number of rounds that grows with the logarithm of the graph, and keeps no
    more links than there were. A node's neighbours are only ever reduced to
    their minimum, never gathered, so a node with very many links does no harm.
    Each round is a reliable checkpoint.
    """
    edges = links.where(F.col(a) != F.col(b)).select(*_edges(a, b)).distinct().checkpoint()
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
        large = (
            both.where(F.col("near") > F.col("node"))
            .join(least, "node")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = large.join(least, "node").where(F.col("near") != F.col("least")).select(*_edges("near", "least"))
        edges = small.union(least.select("node", "least")).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select("node", F.col("near").alias("component")).union(
        edges.select("near", F.col("near").alias("component")).distinct()
    )
