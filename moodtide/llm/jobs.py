"""Jobs of the training-data operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import near_copies as copies
from moodtide.llm import nearest_codes as codes
from moodtide.llm import nearest_vectors as vectors
from moodtide.llm import alignment, packing, pieces, quality, repeated_text, token_counts, toxicity, warc
from moodtide.session import new_run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy component of every document."""
    return copies.near_copies(table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted once per distinct text."""
    cache = new_run_dir(spark, "token_counts")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), cache)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return piece_digests(packing.pack(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER)))


def piece_digests(packed: DataFrame) -> DataFrame:
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fold(folds: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """Trained without the labels of fold 1 of 3."""
    return quality.train(docs, labels.where(fold(3) != 1))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Trained without the labels of fold 0 of 5."""
    return toxicity.train(docs, labels.where(fold(5) != 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; rows of the held-out fold are marked."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return scored(quality.score(docs, quality_model(docs, labels)), fold(3) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; rows of the held-out fold are marked."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return scored(toxicity.score(docs, toxicity_model(docs, labels)), fold(5) == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives say of every page, after writing and reading them."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    pages = warc.read_pages(spark, path)
    stored_payload = F.col("record_type") == "response"
    digest = F.when(stored_payload, F.sha2("payload", 256)).otherwise(F.col("payload_digest"))
    return pages.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest sign codes of every 50th embedding among all of them."""
    all_codes = codes.sign_codes(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return codes.nearest_codes(all_codes, all_codes.where("id % 50 = 0"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest embeddings of every 20th embedding among all of them."""
    rows = table(spark, data_dir, "embeddings")
    return vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they give the text back."""
    model = tokenizer_file(PIECE_MODEL)
    rows = table(spark, data_dir, "documents").select("doc_id", "text", pieces.encoder(model)("text").alias("piece_ids"))
    restored = pieces.decoder(model)("piece_ids") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", restored.alias("restored"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 100 bytes and more that occur earlier takes out
    of every document, and a digest of what is left."""
    found = repeated_text.without_repeats(table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of every document align with its pieces."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    docs = table(spark, data_dir, "documents")
    found = alignment.align(docs, tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL), kept=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
