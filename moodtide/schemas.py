"""Declared schemas of every table the service reads or writes.

Nothing is inferred: sources are read with these schemas so that a change
upstream fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# Columns of a message-broker source; a landed records folder uses the same.
RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STATUS_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("ratings", T.ArrayType(T.IntegerType())),
    ]
)

MODIFIERS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

TRACKED_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "posts": POSTS,
    "tweet_records": RECORDS,
    "score_records": RECORDS,
    "status_lines": STATUS_LINES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "tracked_terms": TRACKED_TERMS,
}
