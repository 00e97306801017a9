"""Nearest neighbours with vantage-point trees, one per shard of the vectors.

A tree node holds a vantage point and the median distance of its other points
to it; the nearer half lies on one side, the rest on the other. A search skips
a side when the query's distance to the median shell, times ``factor``, is
beyond the best distances found. Factor 1 is the triangle inequality and finds
the exact neighbours; larger factors skip more and may miss some.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package

SHARD_ROWS = 8192
BLOCK_QUERIES = 512
LEAF_ROWS = 64


def distances(query: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences."""
    gaps = points - query
    return np.sqrt(np.einsum("...i,...i->...", gaps, gaps))


def plant(points: np.ndarray, leaf: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points in the tree, and the median distance of each node.

    A node is a range of the order: its first point is the vantage point, the
    nearer half of the others follows, then the farther half.
    """
    order, radius = np.arange(len(points)), np.zeros(len(points))
    nodes = [(0, len(points))]
    while nodes:
        low, high = nodes.pop()
        if high - low <= leaf:
            continue
        rest = order[low + 1 : high]
        away = distances(points[order[low]], points[rest])
        half = len(rest) // 2
        ranks = np.argpartition(away, half)
        order[low + 1 : high] = rest[ranks]
        radius[low] = away[ranks[half]]
        nodes += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, radius


class TreeSearch:
    """The ``k`` nearest points of one tree for a block of queries."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, radius: np.ndarray, factor: float, leaf: int = LEAF_ROWS):
        self.ids, self.points, self.radius, self.factor, self.leaf = ids, points, radius, factor, leaf
        self.norms = np.einsum("ij,ij->i", points, points)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances per query, nearest first, ties to the smaller id; gaps are infinite."""
        self.query_ids, self.queries = query_ids, queries
        self.query_norms = np.einsum("ij,ij->i", queries, queries)
        self.found = np.full((len(queries), k), np.inf)
        self.found_ids = np.full((len(queries), k), np.iinfo("int64").max)
        self._visit(0, len(self.points), np.arange(len(queries)))
        return self.found_ids, self.found

    def _visit(self, low: int, high: int, rows: np.ndarray) -> None:
        if not len(rows) or low == high:
            return
        if high - low <= self.leaf:
            self._compare(low, high, rows)
            return
        self._compare(low, low + 1, rows)
        away = distances(self.points[low], self.queries[rows])
        middle = low + 1 + (high - low - 1) // 2
        near, far = (low + 1, middle), (middle, high)
        inside = away < self.radius[low]
        self._visit(*near, rows[inside])
        self._visit(*far, rows[~inside])
        shell = np.abs(away - self.radius[low]) * self.factor
        self._visit(*far, rows[inside & (shell <= self.found[rows, -1])])
        self._visit(*near, rows[~inside & (shell <= self.found[rows, -1])])

    def _compare(self, low: int, high: int, rows: np.ndarray) -> None:
        # A matrix product rules out most pairs; its rounding error is far below the slack.
        norms = self.query_norms[rows][:, None] + self.norms[low:high][None]
        square = norms - 2 * self.queries[rows] @ self.points[low:high].T
        close = square <= self.found[rows, -1:] ** 2 + 1e-9 * norms
        close &= self.query_ids[rows][:, None] != self.ids[low:high][None]
        left, right = np.nonzero(close)
        exact = np.full(close.shape, np.inf)
        exact[left, right] = distances(self.queries[rows[left]], self.points[low + right])
        changed = np.flatnonzero(close.any(axis=1))
        at, k = rows[changed], self.found.shape[1]
        both = np.concatenate([self.found[at], exact[changed]], axis=1)
        own = np.where(np.isfinite(exact[changed]), self.ids[low:high][None], np.iinfo("int64").max)
        ids = np.concatenate([self.found_ids[at], own], axis=1)
        best = np.lexsort((ids, both), axis=1)[:, :k]
        self.found[at] = np.take_along_axis(both, best, axis=1)
        self.found_ids[at] = np.take_along_axis(ids, best, axis=1)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of each length in a partition: the length, ids and a matrix."""
    parts = [frame for frame in frames if len(frame)]
    if parts:
        rows = pd.concat(parts, ignore_index=True)
        for size, same in rows.groupby(rows["embedding"].map(len)):
            yield int(size), same["vec_id"].to_numpy("int64"), np.stack(same["embedding"]).astype("float64")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 6.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``.

    Both have ``vec_id`` and ``embedding`` (an array of floats). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``. A row with
    the query's own id is no neighbour. Rows whose id or vector is null, or
    whose vector is zero or has null or non-finite components, take no part;
    vectors are compared with vectors of the same length. Fewer than ``k`` candidates
    give fewer rows; repeated rows count each.

    Vectors are dealt evenly over shards of about ``shard_rows``; each block of
    queries meets each shard once.
    """
    share_package(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & _usable("embedding")
    points = vectors.select("vec_id", "embedding").where(usable)
    asked = queries.select("vec_id", "embedding").where(usable)
    shards = max(1, -(-points.count() // shard_rows))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        for size, ids, matrix in _packed(frames):
            order, radius = plant(matrix)
            yield pd.DataFrame({
                "shard": [shard], "size": [size], "ids": [ids[order].tobytes()],
                "points": [matrix[order].astype("float32").tobytes()], "radius": [radius.tobytes()],
            })

    def question_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, ids, matrix in _packed(frames):
            yield pd.DataFrame({
                "size": [size], "query_ids": [ids.tobytes()], "queries": [matrix.astype("float32").tobytes()],
            })

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                def matrix(raw: bytes, size: int = pair.size) -> np.ndarray:
                    return np.frombuffer(raw, "float32").reshape(-1, size).astype("float64")

                query_ids = np.frombuffer(pair.query_ids, "int64")
                tree = TreeSearch(np.frombuffer(pair.ids, "int64"), matrix(pair.points), np.frombuffer(pair.radius), factor)
                ids, found = tree.nearest(query_ids, matrix(pair.queries), k)
                row, column = np.nonzero(np.isfinite(found))
                yield pd.DataFrame({
                    "query_id": query_ids[row], "vec_id": ids[row, column], "score": found[row, column],
                })

    index = points.repartition(shards).mapInPandas(trees, "shard int, size int, ids binary, points binary, radius binary")
    asked_blocks = asked.repartition(blocks).mapInPandas(question_blocks, "size int, query_ids binary, queries binary")
    everywhere = asked_blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = everywhere.join(index, ["shard", "size"]).mapInPandas(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
