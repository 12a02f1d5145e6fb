"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, each to the nearest of ``K``
centroids, so ``K * K`` cells share two short lists of centroids.  A query ranks
the centroids of each half and walks through pairs of them, nearest sum first,
with a heap.  The entries of the cells it meets are reranked with the exact
inner product, until it has seen its share of the block.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.blocks import best, search_blocks

FOUND = "query_id long, vec_id long, score double"
# Queries whose scores over a block are held together.
AT_ONCE = 256


def fit_centroids(points: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of k-means, started from evenly spread points."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = closest(points, centroids)
        size = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[size > 0] = sums[size > 0] / size[size > 0, None]
    return centroids


def closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


class MultiIndex:
    """The vectors of a block by cell: a pair of one centroid for each half."""

    def __init__(self, vectors: np.ndarray, k: int, sample: int):
        self.half = vectors.shape[1] // 2
        some = vectors[np.linspace(0, len(vectors) - 1, min(sample, len(vectors))).astype(int)]
        self.centroids = [fit_centroids(part, k) for part in self.halves(some)]
        first, second = (closest(part, c) for part, c in zip(self.halves(vectors), self.centroids))
        self.width = len(self.centroids[1])
        cell = first * self.width + second
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.r_[0, np.cumsum(np.bincount(cell, minlength=len(self.centroids[0]) * self.width))]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def cells(self, query: np.ndarray, wanted: int) -> list[int]:
        """Cells that hold at least ``wanted`` vectors, from the best pairs of
        centroids: those with the largest sum of inner products."""
        distance = [-(part @ c.T)[0] for part, c in zip(self.halves(query[None]), self.centroids)]
        order = [np.argsort(d) for d in distance]
        near = [d[o].tolist() for d, o in zip(distance, order)]
        first, second = (o.tolist() for o in order)
        heap, cells, found = [(near[0][0] + near[1][0], 0, 0)], [], 0
        while heap and found < wanted:
            _, i, j = heappop(heap)
            cells.append(first[i] * self.width + second[j])
            found += self.starts[cells[-1] + 1] - self.starts[cells[-1]]
            if j + 1 < len(second):
                heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))
        return cells

    def scores(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """Inner products of each query with the vectors of its cells, in the
        order of ``vectors``; those of other cells are minus infinity."""
        out = np.full((len(queries), len(self.vectors)), -np.inf)
        visits = [self.cells(q, wanted) for q in queries]
        query, cell = np.repeat(np.arange(len(queries)), [len(v) for v in visits]), np.concatenate(visits)
        by_cell = np.argsort(cell, kind="stable")
        for some in np.split(by_cell, np.flatnonzero(np.diff(cell[by_cell])) + 1):
            own = slice(self.starts[cell[some[0]]], self.starts[cell[some[0]] + 1])
            if own.start < own.stop:
                out[query[some], own] = queries[query[some]] @ self.vectors[own].T
        return out


def usable(vector_col: str):
    """Whether a vector has a direction: not null or zero, all numbers finite."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return v.isNotNull() & finite & F.exists(v, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    centroids: int = 16, share: float = 0.7, sample: int = 4096, row_block: int = 1 << 14, query_block: int = 1 << 12,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found nearest to each
    query by inner product, in double precision, ties to the smaller id.

    Each query reranks at least a ``share`` of every block, and never fewer than
    ``k`` vectors; more find more of the true neighbours, and 1 finds all.  The
    centroids of a block are fitted to at most ``sample`` of its vectors.  A query
    is no neighbour of itself.  Vectors that are null or zero, or hold a null or
    non-finite number, take no part, nor do null ids; vectors of another length
    are no neighbours.  Other columns are not read.
    """

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if not len(rows) or not len(asked):
            return out[0]
        index = MultiIndex(np.stack(rows["vector"]).astype(float), centroids, sample)
        ids, wanted = rows["id"].to_numpy()[index.order], max(k + 1, int(share * len(rows)))
        for lo in range(0, len(asked), AT_ONCE):
            some = asked.iloc[lo : lo + AT_ONCE]
            queries = np.stack(some["vector"]).astype(float)
            scores = index.scores(queries, wanted)
            scores[some["id"].to_numpy()[:, None] == ids] = -np.inf
            last = max(0, len(ids) - k)
            least = np.partition(scores, last, axis=1)[:, last]
            for query_id, query, row, kth in zip(some["id"], queries, scores, least):
                # Equal vectors must tie: score the nearest ones anew, all alike.
                place = np.flatnonzero((row >= kth - 1e-9 * abs(kth)) & (row > -np.inf))
                score = (index.vectors[place] * query).sum(1)
                top = np.lexsort((ids[place], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[place[top]], "score": score[top]}))
        return pd.concat(out[1:])

    def known(df: DataFrame) -> DataFrame:
        good = df.where(usable(vector_col) & F.col(id_col).isNotNull())
        good = good.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).distinct()
        return good.withColumn("size", F.size("vector"))

    found = search_blocks(known(vectors), known(queries), search, FOUND, row_block, query_block, apart=("size",))
    return best(found, "query_id", [F.desc("score"), "vec_id"], k).select("query_id", "rank", "vec_id", "score")
