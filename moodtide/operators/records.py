"""Operators over message-topic records (the columns of a broker source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.payloads import decode_reason, decode_text, score_columns


def decode_records(records: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Drop the key and decode each value; one row per record.

    ``text`` is null and ``reason`` is ``missing`` or ``not_utf8`` for values
    that cannot be decoded; decoded text keeps every character, a leading
    byte-order mark included.
    """
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_text(F.col("value"), charset).alias("text"),
        decode_reason(F.col("value"), charset).alias("reason"),
    )


def parse_scores(records: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Turn number-string payloads into ``score`` with a rejection ``reason``."""
    score, reason = score_columns(F.col("value"))
    return records.select(*keep, score.alias("score"), reason.alias("reason"))


def valid_scores(records: DataFrame, keep=("timestamp",)) -> DataFrame:
    """Only the accepted scores, with ``keep`` columns."""
    return parse_scores(records, keep).where(F.col("reason").isNull()).select(*keep, "score")


def rejected_scores(records: DataFrame) -> DataFrame:
    """Rejected payloads with their position, raw bytes and reason."""
    _, reason = score_columns(F.col("value"))
    return records.select("partition", "offset", "timestamp", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def reject_report(tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """Rejected payloads per topic and reason, with their share of the topic.

    One aggregate over both topics gives a row per (topic, reason), accepted
    rows included; the per-topic total is a window over those few rows.
    """
    tw = tweets.select("topic", decode_reason(F.col("value")).alias("reason"))
    sc = scores.select("topic", score_columns(F.col("value"))[1].alias("reason"))
    counts = tw.unionByName(sc).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("topic"))
    return (
        counts.withColumn("share", F.col("n") / total)
        .where(F.col("reason").isNotNull())
        .select("topic", "reason", "n", "share")
    )


def delivery_report(records: DataFrame) -> DataFrame:
    """Per topic and partition: rows, distinct offsets, replays, offset range
    and holes in it."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("offset").alias("n_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .select(
            "topic",
            "partition",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_offsets",
            (F.col("n_rows") - F.col("n_offsets")).cast("bigint").alias("replayed"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_offsets")).alias("missing"),
        )
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); replayed copies are equal."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def starting_offsets(records: DataFrame, start_time) -> dict[int, int | None]:
    """Per partition of a topic, the smallest offset whose timestamp is at or
    after ``start_time``; None where there is no such record yet."""
    reached = F.when(F.col("timestamp") >= F.lit(start_time).cast("timestamp"), F.col("offset"))
    return {r["partition"]: r["start"] for r in records.groupBy("partition").agg(F.min(reached).alias("start")).collect()}
