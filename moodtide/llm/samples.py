"""Bounded samples of labelled documents, and terms counted over them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, chosen by a hash
    of their id.  Labels other than 0 and 1, and those of ids that ``docs`` lacks,
    are left out.  Only the sample's ids,
    whose number is bounded, are sent to all executors."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.min(label).cast("int").alias("label"))
    known = known.join(docs.select(F.col(id_col).alias("_id")), "_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "_id").select("text", "label"), "labelled_sample")


def term_counts(sample: DataFrame, terms: Callable[[str], set[str]], min_docs: int, most: int, telling: bool = False) -> list[tuple[str, int, int]]:
    """``(term, documents with label 1, with label 0)`` of terms that occur in
    ``min_docs`` documents of the sample: the ``most`` common ones or, when
    ``telling``, those whose share differs most between the two labels."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = {y: Counter() for y in (0, 1)}
            for text, y in zip(part["text"], part["label"]):
                found[y].update(terms(text))
            every = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"term": every, "yes": [found[1][t] for t in every], "no": [found[0][t] for t in every]})

    counts = sample.mapInPandas(run, "term string, yes long, no long").groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    rank = F.col("yes") + F.col("no")
    if telling:
        size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        rank = F.abs(F.col("yes") / size.get(1, 1) - F.col("no") / size.get(0, 1))
    common = counts.where(F.col("yes") + F.col("no") >= min_docs).orderBy(rank.desc(), "term").limit(most)
    return [(r["term"], r["yes"], r["no"]) for r in common.collect()]


def term_rows(sample: DataFrame, terms: Callable[[str], set[str]], vocabulary: dict[str, int]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each document of the sample, the places of its terms in the
    vocabulary; and all labels."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = [sorted(vocabulary[t] for t in terms(text) & vocabulary.keys()) for text in part["text"]]
            yield pd.DataFrame({"places": own, "label": part["label"]})

    rows = sample.mapInPandas(run, "places array<int>, label int").collect()
    return [np.array(r["places"], np.int64) for r in rows], np.array([r["label"] for r in rows], np.int64)
