"""Nearest neighbours by cosine, from vantage-point trees over shards.

Vectors are dealt to shards of bounded size, and queries to blocks. For each shard
and block, one task builds the shard's vantage-point tree and searches it for the
whole block at once. A branch is skipped when the triangle inequality shows that it
holds nothing nearer than what a query has found; ``relax`` above one skips more,
and one searches exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.sources.tables import read_table

SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
#: Decimal places in which the unit vectors of one direction agree.
DIRECTION_DIGITS = 12
#: Decimal places in which the cosines of such vectors agree, whatever their lengths.
TIE_DIGITS = 13
#: Vectors in a leaf of the tree.
LEAF = 128


class VantageTree:
    """A vantage-point tree over unit vectors, searched for many queries at once."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self._points, self._random = points, np.random.default_rng(seed)
        self._root = self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        vantage = self._points[self._random.choice(members)]
        distance = np.linalg.norm(self._points[members] - vantage, axis=1)
        radius = np.median(distance)
        inside = distance <= radius
        if inside.all():  # many points at the same distance
            inside = distance < radius
            if not inside.any():
                return members
        return vantage, radius, self._build(members[inside]), self._build(members[~inside])

    def search(self, queries: np.ndarray, count: int, relax: float) -> np.ndarray:
        """Positions of the ``count`` nearest points of each unit query, nearest
        first; -1 where there are fewer points."""
        near = np.full((len(queries), count), np.inf)
        found = np.full((len(queries), count), -1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                distance = np.sqrt(np.maximum(0, 2 - 2 * queries[active] @ self._points[node].T))
                distance = np.hstack([near[active], distance])
                place = np.hstack([found[active], np.broadcast_to(node, (len(active), len(node)))])
                order = np.argsort(distance, axis=1, kind="stable")[:, :count]
                near[active] = np.take_along_axis(distance, order, 1)
                found[active] = np.take_along_axis(place, order, 1)
                return
            vantage, radius, inner, outer = node
            gap = np.linalg.norm(queries[active] - vantage, axis=1) - radius
            visit(inner, active[gap <= 0])
            visit(outer, active[gap > 0])
            crossing = np.abs(gap) * relax <= near[active, -1] + 1e-9
            visit(outer, active[crossing & (gap <= 0)])
            visit(inner, active[crossing & (gap > 0)])

        visit(self._root, np.arange(len(queries)))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _search(rows: pd.DataFrame, count: int, relax: float) -> pd.DataFrame:
    """The nearest of one shard's vectors for one block of queries."""
    asked, held = rows[rows["asks"]], rows[~rows["asks"]].sort_values("vec_id")
    result = []
    if len(asked) and len(held):
        vectors, which = np.unique(np.vstack(held["vector"]).astype(float), axis=0, return_inverse=True)
        # Of equal vectors, only those with the smallest ids can be among the nearest.
        ids = held["vec_id"].groupby(which.ravel()).apply(lambda own: own.tolist()[:count + 1])
        # Vectors that only differ in length are as near as each other, so they are one point of the tree.
        _, points, point_of = np.unique(_unit(vectors).round(DIRECTION_DIGITS) + 0.0, axis=0, return_index=True, return_inverse=True)
        order = np.argsort(point_of.ravel(), kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(point_of.ravel()[order])) + 1)
        queries = np.vstack(asked["vector"]).astype(float)
        places = VantageTree(_unit(vectors[points])).search(_unit(queries), count + 1, relax)
        for query_id, query, found in zip(asked["vec_id"], queries, places):
            found = np.concatenate([members[point] for point in found if point >= 0])
            norms = np.sqrt((vectors[found] ** 2).sum(axis=1)) * np.sqrt((query ** 2).sum())
            scores = (vectors[found] * query).sum(axis=1) / norms
            pairs = sorted((-round(score, TIE_DIGITS), vec_id, score) for score, at in zip(scores, found) for vec_id in ids[at] if vec_id != query_id)
            result += [(query_id, vec_id, score) for _, vec_id, score in pairs[:count]]
    return pd.DataFrame(result, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_vectors(embeddings: DataFrame, is_query: Column, count: int, relax: float) -> DataFrame:
    """The ``count`` nearest vectors of each query, by cosine in double precision.

    Takes (vec_id, embedding), vec_id unique and not null; rows for which
    ``is_query`` holds are queries, and every other row of the same dimension is a
    candidate. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. A vector that is null, empty or zero, or holds null or
    non-finite components, takes no part. Other columns are ignored.
    """
    vector = F.col("vector")
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0))
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def dealt(part: DataFrame, own: str, own_count: int, other: str, other_count: int, asks: bool) -> DataFrame:
        return part.select("vec_id", "vector", F.lit(asks).alias("asks"), F.size(vector).alias("dimension"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                           F.explode(F.expr(f"sequence(0L, {other_count - 1}L)")).alias(other))

    work = dealt(rows, "shard", shards, "block", blocks, False).unionByName(
        dealt(rows.where("asks"), "block", blocks, "shard", shards, True))
    found = work.groupBy("dimension", "shard", "block").applyInPandas(
        partial(_search, count=count, relax=relax), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", TIE_DIGITS)), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, count=5, relax=1.2)
