"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and each segment has a table from its value
to the codes that have it.  If two codes differ in at most ``m * (r + 1) - 1``
bits, one of their ``m`` segments differs in at most ``r``.  So a search looks up
all segment values within a growing radius, verifies the whole distance of what
it finds, and stops once the k-th distance lies within the proven bound.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.blocks import best, search_blocks
from moodtide.llm.gray_index import ranges

BITS = 64
FOUND = "query_id long, neighbour_id long, distance int"


class SegmentTables:
    """The codes of a block, sorted by the value of each segment."""

    def __init__(self, codes: np.ndarray, segments: int):
        self.codes, self.segments, self.width = codes, segments, BITS // segments
        values = [self.segment(codes, s) for s in range(segments)]
        self.order = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.r_[0, np.cumsum(np.bincount(v, minlength=1 << self.width))] for v in values]

    def segment(self, codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * self.width) & np.uint64((1 << self.width) - 1)).astype(np.int64)

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the codes, and the distance, up to which each query's
        nearest ``k`` are proven; ties at that distance are all there."""
        n, out, places = len(self.codes), [], np.arange(len(query))
        k = min(k, n)
        if not k:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = np.zeros((len(query), n), bool)
        within = np.zeros((len(query), BITS + 1), np.int64)  # verified codes by distance
        for radius in range(self.width + 1):
            flips = [sum(1 << b for b in c) for c in combinations(range(self.width), radius)]
            for s in range(self.segments):
                # Looking up more values than there are codes is dearer than
                # verifying every code, which proves any distance.
                everything = len(flips) * self.segments > n
                if everything:
                    new = np.nonzero(~seen[places])
                else:
                    value = (self.segment(query[places], s)[:, None] ^ np.array(flips)).ravel()
                    lo, hi = self.starts[s][value], self.starts[s][value + 1]
                    row = np.repeat(np.repeat(np.arange(len(places)), len(flips)), hi - lo)
                    code = self.order[s][ranges(lo, hi - lo)]
                    fresh = ~seen[places[row], code]
                    new = row[fresh], code[fresh]
                row, code = places[new[0]], new[1]
                seen[row, code] = True
                distance = np.bitwise_count(query[row] ^ self.codes[code]).astype(np.int64)
                np.add.at(within, (row, distance), 1)
                out.append((row, code, distance))
                proven = BITS if everything else self.segments * radius + s
                open_ = within[places, : proven + 1].sum(1) < k
                places = places[open_]
                if not len(places):
                    row, code, distance = (np.concatenate(c) for c in zip(*out))
                    kth = (np.cumsum(within, axis=1) < k).sum(1)
                    near = distance <= kth[row]
                    return row[near], code[near]
        raise AssertionError("a search that has seen every segment value is over")


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 4, id_col: str = "id", code_col: str = "code",
    row_block: int = 1 << 16, query_block: int = 1 << 12, at_once: int = 256,
) -> DataFrame:
    """``query_id, rank, neighbour_id, distance``: the ``k`` codes nearest to
    each query by Hamming distance, ties to the smaller id.

    ``codes`` and ``queries`` have an id and a 64-bit code as a long.  A query is
    no neighbour of itself, that is, of rows with its id.  Null ids and codes take
    no part, repeated rows count once, and other columns are not read.  With
    fewer than ``k`` other codes, all are returned.
    """

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        tables = SegmentTables(rows["code"].to_numpy().view(np.uint64), segments)
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        query, out = asked["code"].to_numpy().view(np.uint64), []
        # A query's own rows, one for each code of its id, are found too but don't count.
        own = int(np.unique(ids[np.isin(ids, query_ids)], return_counts=True)[1].max(initial=0))
        for lo in range(0, len(query), at_once):
            row, code = tables.nearest(query[lo : lo + at_once], k + own)
            part = pd.DataFrame({"query_id": query_ids[lo + row], "neighbour_id": ids[code], "distance": np.bitwise_count(query[lo + row] ^ tables.codes[code]).astype(np.int32)})
            part = part[part["query_id"] != part["neighbour_id"]].sort_values(["query_id", "distance", "neighbour_id"])
            out.append(part.groupby("query_id").head(k))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})

    def known(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).cast("long").alias("code")).dropna().distinct()

    found = search_blocks(known(codes), known(queries), search, FOUND, row_block, query_block)
    return best(found, "query_id", ["distance", "neighbour_id"], k).select("query_id", "rank", "neighbour_id", "distance")


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, code``: one bit for each of the first 64 components, set when it is
    positive.  Vectors that are null, or shorter than 64, have the bits they have."""
    bits = F.transform(F.slice(vector_col, 1, BITS), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return vectors.select(F.col(id_col).alias("id"), code.alias("code"))
