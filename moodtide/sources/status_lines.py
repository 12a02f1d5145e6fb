"""Raw JSON feed lines: statuses, notices and the quarantine.

Each line is parsed once into a variant (``try_parse_json``), which keeps
the JSON types, so the checks below can tell an integer ``id`` from a
string one without inferring a schema.  Every line ends up in exactly one
of three places: a status row, a feed notice (``delete`` or ``limit``), or
the quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a line is quarantined, in the order they are tested.
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
NO_TEXT = "no_text"
BAD_TIME = "bad_time"

# The two created_at forms the collectors write:
# 'Mon Jun 02 14:03:11 +0000 2025' and '2025-06-02T14:03:11.123Z'.
FEED_TIME = "MMM dd HH:mm:ss Z yyyy"
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]X"


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_integer(v: Column, path: str) -> Column:
    return F.coalesce(_type_of(v, path).isin(list(INTEGER_TYPES)), F.lit(False))


def _string_at(v: Column, path: str) -> Column:
    return F.when(_type_of(v, path) == "STRING", F.variant_get(v, path, "string"))


def parse_created_at(s: Column) -> Column:
    """Timestamp of either created_at form; null for anything else.

    Day names cannot be parsed by Spark's datetime patterns, so the leading
    ``'Mon '`` of the feed form is checked by a regex and cut off.
    """
    feed = F.when(
        s.rlike(r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"),
        F.try_to_timestamp(F.substring(s, 5, 1000), F.lit(FEED_TIME)),
    )
    iso = F.when(
        s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"),
        F.try_to_timestamp(s, F.lit(ISO_TIME)),
    )
    return F.coalesce(feed, iso)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('status', 'notice' or 'quarantine'), ``reason`` and the
    parsed status columns to every line."""
    # Parsing stops at the end of an object; as the first of two elements, text
    # behind it makes the whole invalid.
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(",0]")))
    alone = (F.try_variant_get(pair, "$[1]", "int") == 0) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    df = lines.withColumn("_v", F.when(alone, F.try_variant_get(pair, "$[0]", "variant")))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    is_notice = is_object & (F.variant_get(v, "$.delete", "variant").isNotNull() | F.variant_get(v, "$.limit", "variant").isNotNull())
    id_str = _string_at(v, "$.id_str")
    post_id = F.when(_is_integer(v, "$.id"), F.variant_get(v, "$.id", "bigint")).otherwise(
        F.when(id_str.rlike(r"^[0-9]+$"), id_str.try_cast("bigint"))
    )
    text = F.coalesce(_string_at(v, "$.extended.full_text"), _string_at(v, "$.text"))
    created = _string_at(v, "$.created_at")
    ts = parse_created_at(created)
    df = (
        df.withColumn("post_id", post_id)
        .withColumn("text", text)
        .withColumn("ts", ts)
        .withColumn("_is_object", is_object)
        .withColumn("_is_notice", is_notice)
    )
    reason = (
        F.when(F.col("payload").rlike(r"^[\p{IsWhite_Space}]*$"), F.lit(BLANK))
        .when(~F.col("_is_object"), F.lit(MALFORMED))
        .when(F.col("_is_notice"), F.lit(None))
        .when(F.col("post_id").isNull(), F.lit(NO_ID))
        .when(F.col("text").isNull(), F.lit(NO_TEXT))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
    )
    kind = F.when(F.col("_is_notice") & F.col("_is_object"), F.lit("notice")).when(reason.isNull(), F.lit("status")).otherwise(
        F.lit("quarantine")
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("kind", kind)
        .withColumn("lang", _string_at(v, "$.lang"))
        .withColumn("author_id", F.when(_is_integer(v, "$.user.id"), F.variant_get(v, "$.user.id", "bigint")))
        .withColumn("handle", _string_at(v, "$.user.handle"))
        .withColumn(
            "delete_id",
            F.when(F.col("_is_notice") & _is_integer(v, "$.delete.id"), F.variant_get(v, "$.delete.id", "bigint")),
        )
        .drop("_v", "_is_object", "_is_notice")
    )


def parse_status_lines(classified: DataFrame) -> DataFrame:
    """Status rows of raw feed lines, with the declared post columns."""
    return (
        classified
        .where(F.col("kind") == "status")
        .select(
            "source_file",
            "line_no",
            "post_id",
            "ts",
            F.col("received_at").alias("arrived_at"),
            "lang",
            "author_id",
            "text",
        )
    )


def quarantine_status_lines(classified: DataFrame) -> DataFrame:
    """Unusable lines, unchanged, each with one reason."""
    return (
        classified
        .where(F.col("kind") == "quarantine")
        .select("source_file", "line_no", "received_at", "payload", "reason")
    )


def per_status(classified: DataFrame, *columns: str) -> DataFrame:
    """``post_id, line, deliveries, deleted`` of every id with a status or a delete.

    ``line`` has the columns of the line received first (ties: smaller file, then
    smaller line number) and is null when only deletes name the id.
    """
    known = F.col("kind") == "status"
    rows = classified.where(known | F.col("delete_id").isNotNull())
    return rows.groupBy(F.when(known, F.col("post_id")).otherwise(F.col("delete_id")).alias("post_id")).agg(
        F.min(F.when(known, F.struct("received_at", "source_file", "line_no", *columns))).alias("line"),
        F.count_if(known).alias("deliveries"),
        F.bool_or(~known).alias("deleted"),
    )


def line_counts(classified: DataFrame) -> DataFrame:
    """Lines per outcome: statuses, notices and each quarantine reason."""
    return classified.groupBy(F.coalesce(F.col("reason"), F.col("kind")).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def delete_report(classified: DataFrame) -> DataFrame:
    """How many distinct deleted ids matched a status, and how many did not."""
    c = classified
    ids = c.where(F.col("kind") == "status").select("post_id").distinct().withColumn("known", F.lit(True))
    deletes = c.where(F.col("delete_id").isNotNull()).select(F.col("delete_id").alias("post_id")).distinct()
    return (
        deletes.join(ids, "post_id", "left")
        .groupBy()
        .agg(
            F.count_if(F.col("known").isNotNull()).alias("deletes_applied"),
            F.count_if(F.col("known").isNull()).alias("deletes_unmatched"),
        )
    )
