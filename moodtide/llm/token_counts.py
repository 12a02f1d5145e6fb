"""Token counts of documents, kept in a cache table by content digest.

The cache holds one row for each digest of a normalised text and each digest
of a tokenizer file.  A run joins its documents to the cache, encodes only
distinct texts that are not in it, and appends their counts.  Copies of a text
are encoded once, and a later run over overlapping documents only pays for new
texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.tokens import token_ids

CACHE = "content_digest string, tokenizer_digest string, n_tokens long"


def file_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def normalised(text: Column, drops_spaces: bool) -> Column:
    """A form that texts with equal ids share: null is empty, and each run of
    white space is one space if the tokenizer drops white space anyway."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ") if drops_spaces else text


def read_cache(spark: SparkSession, path: str, tokenizer_digest: str) -> DataFrame | None:
    """``content_digest, n_tokens`` of one tokenizer; None before the first run."""
    try:
        rows = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    rows = rows.where(F.col("tokenizer_digest") == tokenizer_digest)
    return rows.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    ``tokenizer`` is a file of the ``tokenizers`` library, found at the same
    path on every machine; ``cache`` is a table folder that all executors reach
    and that is created when missing.  Whole texts are counted, without added
    tokens.  A null text is empty: 0 bytes and 0 tokens.  Null and repeated ids
    are carried along, and other columns are not read.
    """
    spark, version = docs.sparkSession, file_digest(tokenizer)
    plain = normalised(F.col(text_col), token_ids(tokenizer).drops_spaces)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"), plain.alias("text"))
    texts = texts.withColumn("content_digest", F.sha2("text", 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sizes = token_ids(tokenizer).encode(batch.column(1).cast(pa.binary()).to_pylist())
            versions = pa.array([version] * len(sizes), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), versions, pa.array(sizes)], ["content_digest", "tokenizer_digest", "n_tokens"])

    known, new = read_cache(spark, cache, version), texts.select("content_digest", "text")
    if known is not None:
        new = new.join(known, "content_digest", "left_anti")
    new.dropDuplicates(["content_digest"]).mapInArrow(encode, CACHE).write.mode("append").parquet(cache)
    counts = read_cache(spark, cache, version)
    return texts.drop("text").join(counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
