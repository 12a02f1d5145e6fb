"""From raw documents to packed training sequences, in four stages.

Each stage reads what the one before it kept.  Its result is written to the
shared work folder and read back, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.llm import jobs, packing, quality, toxicity
from moodtide.llm.near_copies import without_near_copies
from moodtide.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality.scorer(spark, model)("text") >= 0.5)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = jobs.toxicity_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scorer(spark, model)("text") < 0.5)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return without_near_copies(docs, shingle=3, max_bits=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of full training sequences, with their token ids."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near copies", one_of_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
