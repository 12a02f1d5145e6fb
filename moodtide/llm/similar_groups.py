"""Groups of lexically similar documents, all of about the same size.

A document's BM25 weights are projected to a short vector.  A tree learned from a
bounded sample halves the documents again and again, each time across the
direction in which they differ most, until a part has the wanted size.  Copies
cannot be told apart by their words, so a part that is too large and has no such
direction is dealt to several groups by a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.tokens import forget_tokenizers

# Usual BM25 settings: how fast repeats stop counting, and how much length does.
K1, B = 1.2, 0.75
# Length of the projected vectors, and how many of them the tree is learned from.
WIDTH, SAMPLE = 128, 32_768
# Projections that are closer than this count as equal.
EQUAL = 1e-6


class Weights:
    """BM25 weights by the document frequencies and mean length of a whole table."""

    def __init__(self, df: np.ndarray, n_docs: int, n_tokens: int):
        self.idf = np.log1p((n_docs - df + 0.5) / (df + 0.5))
        self.n_docs, self.n_tokens = n_docs, n_tokens

    def __call__(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and weight of each distinct term of each document."""
        doc = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        keys, counts = np.unique(doc << np.uint64(32) | tokens, return_counts=True)
        term = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        doc = (keys >> np.uint64(32)).astype(np.int64)
        norm = K1 * (1 - B + B * sizes * self.n_docs / self.n_tokens)
        return doc, term, self.idf[term] * counts * (K1 + 1) / (counts + norm[doc])


def corpus_weights(rows: DataFrame) -> Weights:
    """Weights for the documents of ``rows`` (``size, token_ids``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        df = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                terms = np.unique(np.frombuffer(ids, "<u4"))
                if terms[-1] >= len(df):
                    df = np.r_[df, np.zeros(int(terms[-1]) + 1, np.int64)]
                df[terms] += 1
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(df[found])], ["term", "docs"])

    counts = rows.select("token_ids").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect()
    df = np.zeros(max((r["term"] for r in counts), default=0) + 1, np.int64)
    for r in counts:
        df[r["term"]] = r["docs"]
    total = rows.agg(F.count("size"), F.sum("size")).first()
    return Weights(df, total[0], total[1] or 0)


@lru_cache(1)
def projection(terms: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((terms, WIDTH), np.float32)


def vectors(batch: pa.RecordBatch, weights: Weights) -> np.ndarray:
    """Unit vectors of the documents of a batch (``size, token_ids, ...``)."""
    out = np.zeros((batch.num_rows, WIDTH), np.float32)
    for lo in range(0, batch.num_rows, 256):
        some = batch.slice(lo, 256)
        doc, term, weight = weights(np.frombuffer(b"".join(some.column(1).to_pylist()), "<u4"), some.column(0).to_numpy())
        weight, onto = weight.astype(np.float32), projection(len(weights.idf))
        for i, (a, b) in enumerate(pairwise(np.searchsorted(doc, np.arange(some.num_rows + 1)))):
            out[lo + i] = weight[a:b] @ onto[term[a:b]]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), np.float32(1e-30))


class Tree:
    """Cuts that lead a vector to its part, and the groups of each part."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, groups: int):
        self.direction, self.threshold, self.below = [], [], []
        self.first, self.groups = [], []
        todo = [(self._node(0, groups), np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if self.groups[node] == 1 or len(own) < 2:
                continue
            apart = points[own] - points[own].mean(0)
            direction = np.linalg.eigh(apart.T @ apart)[1][:, -1]
            along = points[own] @ direction
            order = np.argsort(along, kind="stable")
            own, along = own[order], along[order]
            cuts = np.flatnonzero(np.diff(along) > EQUAL)
            if not len(cuts):
                continue
            n, share = self.groups[node], np.cumsum(sizes[own]) / sizes[own].sum()
            cut = cuts[np.argmin(np.abs(share[cuts] - n // 2 / n))]
            left = min(n - 1, max(1, round(n * share[cut])))
            self.direction[node], self.threshold[node] = direction, (along[cut] + along[cut + 1]) / 2
            self.below[node] = self._node(self.first[node], left)
            self._node(self.first[node] + left, n - left)
            todo += [(self.below[node], own[: cut + 1]), (self.below[node] + 1, own[cut + 1 :])]
        self.direction = np.array(self.direction, np.float32)
        self.threshold, self.below, self.first, self.groups = map(np.array, (self.threshold, self.below, self.first, self.groups))

    def _node(self, first: int, groups: int) -> int:
        for values, v in ((self.direction, np.zeros(WIDTH)), (self.threshold, 0.0), (self.below, 0), (self.first, first), (self.groups, groups)):
            values.append(v)
        return len(self.first) - 1

    def __call__(self, points: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The group of each point; ``marks`` deal a part that has several."""
        node = np.zeros(len(points), np.int64)
        while len(inner := np.flatnonzero(self.below[node])):
            at = node[inner]
            along = np.einsum("ij,ij->i", points[inner], self.direction[at])
            node[inner] = self.below[at] + (along > self.threshold[at])
        return self.first[node] + (marks >> 32) % self.groups[node]


def group_finder(rows: DataFrame, weights: Weights, group_tokens: int) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``group`` to rows of ``doc_id, size, token_ids, mark``,
    where ``mark`` is a hash of the row.  Groups have about ``group_tokens`` tokens."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([v.tobytes() for v in vectors(batch, weights)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(0), found], ["mark", "size", "vector"])

    groups = -(-weights.n_tokens // max(1, group_tokens)) or 1
    sample = []
    if groups > 1:
        some = rows.where(F.pmod("mark", F.lit(1 << 30)) < int(min(1, SAMPLE / weights.n_docs) * (1 << 30)))
        some = some.select("size", "token_ids", "mark").mapInArrow(sketch, "mark long, size long, vector binary")
        sample = sorted(some.limit(2 * SAMPLE).collect())
    points = np.frombuffer(b"".join(r["vector"] for r in sample), np.float32).reshape(-1, WIDTH)
    tree = Tree(points, np.array([r["size"] for r in sample], np.int64), groups)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = vectors(batch, weights) if groups > 1 else np.zeros((batch.num_rows, WIDTH), np.float32)
            found = tree(points, batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], ["size", "token_ids", "mark", "doc_id", "group"])

    schema = "size long, token_ids binary, mark long, doc_id long, group long"
    return lambda rows: rows.select("size", "token_ids", "mark", "doc_id").mapInArrow(find, schema)
