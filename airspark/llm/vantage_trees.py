"""Nearest-neighbour search with vantage-point trees, one for each shard of the vectors.

A tree node holds a vantage point and splits the vectors below it by their
distance to that point. The triangle inequality then tells which side cannot
hold a nearer neighbour. ``relax`` tunes that pruning: 1 keeps the search exact,
larger values skip more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block: what one task holds at a time.
SHARD_ROWS = 20_000
BLOCK_ROWS = 2_000
LEAF = 64


class VantageTree:
    """Vantage-point tree over the rows of a matrix; leaves hold up to ``LEAF`` rows."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.order, self.nodes = vectors, np.arange(len(vectors)), []
        if len(vectors):
            self._split(0, len(vectors))

    def _split(self, start: int, end: int) -> int:
        """Add the node of ``order[start:end]``: (start, end, vantage point, halves with their distances)."""
        number, rows = len(self.nodes), self.order[start:end]
        self.nodes.append((start, end, None, ()))
        if end - start <= LEAF:
            return number
        point = self.vectors[rows[0]]
        distance = np.sqrt(((self.vectors[rows] - point) ** 2).sum(1))
        by_distance = np.argsort(distance, kind="stable")
        self.order[start:end], distance = rows[by_distance], distance[by_distance]
        half = len(rows) // 2
        near = (distance[0], distance[half - 1], self._split(start, start + half))
        far = (distance[half], distance[-1], self._split(start + half, end))
        self.nodes[number] = (start, end, point, (near, far))
        return number

    def nearest(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, relax: float):
        """Ids and distances of the ``k`` nearest rows of each query, ties to smaller ids; ``own`` ids are left out.

        All queries go down the tree together. A node is passed on to those
        queries for which it may still hold a nearer row.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))] if self.nodes else []
        while stack:
            number, asking, bound = stack.pop()
            open_ = bound * relax <= best[asking, -1] * (1 + 1e-12)
            asking = asking[open_]
            start, end, point, halves = self.nodes[number]
            if not len(asking):
                continue
            if point is None:
                rows = self.order[start:end]
                distance = np.sqrt(((queries[asking, None] - self.vectors[rows]) ** 2).sum(2))
                distance[own[asking, None] == ids[rows]] = np.inf
                both = np.concatenate((best[asking], distance), 1)
                names = np.concatenate((found[asking], np.broadcast_to(ids[rows], distance.shape)), 1)
                order = np.lexsort((names, both))[:, :k]
                best[asking], found[asking] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
                continue
            distance, bound = np.sqrt(((queries[asking] - point) ** 2).sum(1)), bound[open_]
            gaps = [np.maximum(np.maximum(low - distance, distance - high), bound) for low, high, _ in halves]
            first = int(np.median(gaps[0] - gaps[1]) > 0)  # the half that most queries lie nearer to comes first
            for side in (1 - first, first):
                stack.append((halves[side][2], asking, gaps[side]))
        return found, best


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components and not zero, in double precision, one row for each id."""
    x = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", x.alias("embedding"))
            .where("vec_id is not null and size(embedding) > 0 and exists(embedding, v -> v <> 0) and "
                   "forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))")
            .dropDuplicates(["vec_id"]))


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
           shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    Both tables have ``vec_id`` and ``embedding``. A query's own id is not among
    its neighbours. Null, zero and non-finite vectors take no part; of rows that
    repeat an id one counts. All vectors must have the same number of components.
    Every shard meets the queries block by block, so a task holds one shard and one block.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.withColumn("shard", place(shards)).withColumn("block", numbers(blocks))
    right = queries.withColumn("block", place(blocks)).withColumn("shard", numbers(shards))

    def near(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = asked["vec_id"].to_numpy(np.int64)
        found, score = VantageTree(np.stack(rows["embedding"].to_numpy())).nearest(
            np.stack(asked["embedding"].to_numpy()), rows["vec_id"].to_numpy(np.int64), own, k, relax)
        there = np.isfinite(score)
        return pd.DataFrame({"query_id": np.repeat(own, k)[there.ravel()], "vec_id": found[there], "score": score[there]})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        near, "query_id long, vec_id long, score double")
    # Each shard sent k rows for a query at most.
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
