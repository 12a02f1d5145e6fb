"""Hard negatives for contrastive training, from exact integer scores.

An anchor's positives are its nearest rows of the same label.  Its hard negatives
are rows of other labels whose scores lie within a band below a positive's score.

Scores come from lookups.  For every eight dimensions of an anchor, a table has
the sums of all subsets of its eight numbers.  A row's numbers are taken apart
into bit planes, so eight dimensions of one plane are one byte, which names a
subset.  Looking up these bytes, doubling from plane to plane and adding gives the
whole inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.blocks import best, search_blocks

# Anchors whose tables are held together, and rows scored with them at a time.
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 2048


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes by plane, row and group of eight dimensions, from the highest plane
    down.  The highest one holds the signs, as in two's complement."""
    width = max(int(rows.max(initial=0)).bit_length(), int(~rows.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in reversed(range(width))])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of the numbers
    that its set bits name, for every anchor."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).astype(kind)
    sums = np.zeros((padded.shape[1] // 8, 1, len(anchors)), kind)
    for bit in range(8):
        sums = np.concatenate([sums, sums + padded[:, bit::8].T[:, None]], axis=1)
    return sums


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact score of every anchor (a row of the result) with every row."""
    largest = [max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (anchors, rows)]
    most = 4 * (largest[0] + 1) * (largest[1] + 1) * max(anchors.shape[1], 1)
    if 100 * most >= 1 << 63:
        raise OverflowError("the vectors' components are so large that a score may not fit into 64 bits")
    out = np.empty((len(anchors), len(rows)), np.int64)
    planes = bit_planes(rows)
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        tables = subset_sums(anchors[a : a + ANCHORS_AT_ONCE], np.int32 if most < 1 << 31 else np.int64)
        for r in range(0, len(rows), ROWS_AT_ONCE):
            scores = 0
            for i, plane in enumerate(planes[:, r : r + ROWS_AT_ONCE]):
                sums = sum(table[plane[:, g]] for g, table in enumerate(tables))
                scores = 2 * scores + sums if i else -sums
            out[a : a + ANCHORS_AT_ONCE, r : r + ROWS_AT_ONCE] = scores.T if len(tables) else 0
    return out


def first(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, ties to the first."""
    own = scores[places]
    if len(places) > k:
        near = own >= np.partition(own, len(own) - k)[len(own) - k]
        places, own = places[near], own[near]
    return places[np.argsort(-own, kind="stable")[:k]]


def whole_numbers(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, label, vector, size`` of the rows that take part, one for each id."""
    good = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    known = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & good)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    known = known.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))
    known = known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    return known.withColumn("size", F.size("vector"))


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", row_block: int = 1 << 13, anchor_block: int = 1 << 12,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of these whole numbers.  Higher scores come first, ties by the smaller
    id.  An anchor's positives are its first ``positives`` other rows of the same
    label.  For each, the first ``negatives`` rows of other labels are returned
    whose score is from ``low`` to ``high`` percent of the positive's; fewer if
    there are no more.  A positive with a negative score has none.

    Null ids, labels and vectors, and vectors with a null or non-finite number,
    take no part.  Of rows that repeat an id, the one with the smallest label, then
    vector counts.  Vectors of another length don't meet.  An empty table gives no
    rows, and other columns are not read.
    """

    def unpacked(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = part.sort_values("id")
        return part["id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"]).astype(np.int64)

    def search_same(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(part) and len(asked):
            (ids, _, vectors), (anchor_ids, _, own) = unpacked(part), unpacked(asked)
            for anchor, scores in zip(anchor_ids, inner_products(own, vectors)):
                near = first(scores, np.flatnonzero(ids != anchor), positives)
                found.append((np.full(len(near), anchor), ids[near], scores[near]))
        return pd.DataFrame(dict(zip(["anchor_id", "positive_id", "positive_score"], map(np.concatenate, zip(*found)))))

    def search_others(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 5]
        if len(part) and len(asked):
            ids, labels, vectors = unpacked(part)
            for lo in range(0, len(asked), ANCHORS_AT_ONCE):
                some = asked.iloc[lo : lo + ANCHORS_AT_ONCE]
                all_scores = inner_products(np.stack(some["vector"]).astype(np.int64), vectors)
                for anchor, label, own, scores in zip(some["id"], some["label"], some["positives"], all_scores):
                    others, hundredfold = np.flatnonzero(labels != label), 100 * scores
                    for positive in own:
                        score = positive["positive_score"]
                        within = others[(hundredfold[others] >= low * score) & (hundredfold[others] <= high * score)]
                        near = first(scores, within, negatives)
                        same = [np.full(len(near), x) for x in (anchor, positive["positive_id"], score)]
                        found.append((*same, ids[near], scores[near]))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    known = whole_numbers(rows, id_col, label_col, vector_col, scale)
    asked = whole_numbers(anchors, id_col, label_col, vector_col, scale)
    near = search_blocks(known, asked, search_same, "anchor_id long, positive_id long, positive_score long", row_block, anchor_block, apart=("size", "label"))
    near = best(near, "anchor_id", [F.desc("positive_score"), "positive_id"], positives).groupBy(F.col("anchor_id").alias("id"))
    asked = asked.join(near.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id")
    found = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = search_blocks(known, asked, search_others, found, row_block, anchor_block, apart=("size",))
    hard = best(hard, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
