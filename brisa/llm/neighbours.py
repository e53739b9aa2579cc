"""Approximate nearest neighbours by collision counting on sorted projections.

Every vector is projected on random lines. A query opens a window around itself
on each line and widens all windows step by step; vectors that fall into the
windows of many lines are near with high probability, and once enough of them
have collided often enough, they are compared with the query exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.common import stored

LINES = 64
WIDTHS = (0.9, 1.1, 1.4, 2.0, 3.0)  # half widths of the windows, in standard deviations of the projections
THRESHOLD = 0.5  # share of the lines on which a vector must collide
ENOUGH = 0.35  # share of a block's vectors that must pass the threshold before the widening stops
NEIGHBOURS = 20
BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
SEED = 6


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Adds a component that makes all vectors equally long, so that the nearest one has the largest inner product."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


def colliding(projected: np.ndarray, queries: np.ndarray, wanted: int, spread: float):
    """For each query, the positions of the vectors that collide with it on enough lines.

    ``projected`` and ``queries`` hold a row per line. Windows widen, and count only
    what they newly take in, until enough vectors pass the threshold.
    """
    order = np.argsort(projected, axis=1, kind="stable")
    lines = np.take_along_axis(projected, order, axis=1)
    needed, size = THRESHOLD * len(lines), projected.shape[1]
    edges = [
        np.array([[np.searchsorted(line, q - w * spread), np.searchsorted(line, q + w * spread)] for line, q in zip(lines, queries)])
        for w in WIDTHS
    ]  # width, line, side, query
    for query in range(queries.shape[1]):
        counts = np.zeros(size, np.int64)
        low = high = edges[0][:, 0, query]
        for width in edges:
            left, right = width[:, 0, query], width[:, 1, query]
            fresh = [part for k in range(len(lines)) for part in (order[k, left[k] : low[k]], order[k, high[k] : right[k]])]
            counts += np.bincount(np.concatenate(fresh), minlength=size)
            low, high = left, right
            found = np.flatnonzero(counts >= needed)
            if len(found) >= wanted:
                break
        else:
            found = np.arange(size)
        yield query, found


def search_block(candidates: pd.DataFrame, queries: pd.DataFrame, longest: float, neighbours: int) -> pd.DataFrame:
    """Each query's best candidates of one block, with their exact inner products."""
    ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    vectors, asked = np.stack(candidates["vector"]).astype(float), np.stack(queries["vector"]).astype(float)
    # Queries only need a direction: at the common length, near in space means a large product.
    scaled = asked * (longest / np.linalg.norm(asked, axis=1))[:, None]
    directions = np.random.default_rng(SEED).standard_normal((LINES, vectors.shape[1] + 1))
    projected = directions @ lift(vectors, longest).T
    wanted = min(len(ids), max(4 * neighbours, int(ENOUGH * len(ids))))
    rows = []
    for at, found in colliding(projected, directions[:, :-1] @ scaled.T, wanted, longest):
        found = found[ids[found] != query_ids[at]]
        rough = vectors[found] @ asked[at]
        if len(found) > neighbours:  # keeps all that rounding could place among the best
            least = np.partition(rough, -neighbours)[-neighbours]
            found = found[rough >= least - 1e-9 * max(1.0, abs(least))]
        scores = (vectors[found] * asked[at]).sum(axis=1)  # equal vectors get equal sums, so ties are ties
        best = np.lexsort((ids[found], -scores))[:neighbours]
        rows.append(pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[found[best]], "score": scores[best]}))
    return pd.concat(rows)


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is neither null nor zero and wholly finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite & F.exists(vector, lambda x: x != 0)).select("vec_id", vector.alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product found for each query, nearest first.

    Both tables come from ``usable_vectors`` and hold vectors of one length. A
    query's own row is no candidate. Blocks of queries meet blocks of vectors, so a
    task holds one block of each whatever the tables' sizes, and every vector is
    searched. Returns ``query_id``, ``rank`` (from 1, ties to smaller ids), ``vec_id``, ``score``.
    """
    vectors, queries = stored(vectors, "vectors"), stored(queries, "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = vectors.agg(F.count("*").alias("rows"), F.max(norm).alias("longest")).first()
    blocks, groups = -(-size["rows"] // BLOCK_ROWS), -(-queries.count() // QUERY_ROWS)
    longest = size["longest"]

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        dealt_to = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(max(1, copies) - 1))).alias(other)
        return table.select("*", dealt_to, every)

    def search(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(candidates, asked, longest, neighbours)

    left = dealt(vectors, "block", blocks, "part", groups).groupBy("block", "part")
    right = dealt(queries, "part", groups, "block", blocks).groupBy("block", "part")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
