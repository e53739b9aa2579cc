"""Connected components of an undirected graph by repeated joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of an edge.

    ``edges`` has the orderable columns ``a`` and ``b``; ``store`` writes a table to
    the shared folder and reads it back, so that rounds don't pile up in one plan. Each
    round first hangs all larger neighbours of a node on its smallest neighbour, then
    does the same with the smaller ones, until every node hangs directly on its
    component's smallest node. Rounds grow with the logarithm of the longest chain,
    and no round emits more edges than it reads.
    """
    links = edges
    before = None
    while True:
        links = store(_small_star(_large_star(links)))
        # A round that changes nothing leaves the same links, hence the same count and sum of hashes.
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Hangs the larger neighbours of every node on the smallest node around it."""
    around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.where("b > a").join(smallest, "a")
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs every node and its smaller neighbours on the smallest of them; links lead from large to small."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
    return moved.union(smallest.select("a", F.col("root").alias("b"))).distinct()
