"""Tables kept current across landing loads.

Each function merges one load into a stored table keyed by its natural key
(see :mod:`moodtide.operators.upserts`): a load that is run again changes
nothing, and the table after all loads equals one merge of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.polarity import PolarityModel
from moodtide.operators import scoring, windows
from moodtide.operators.records import valid_scores
from moodtide.operators.upserts import merge_load
from moodtide.sources.status_lines import per_status

SCORED_POSTS = ("post_id", "ts", "lang", "text", "score", "first_arrived_at", "deliveries")


def merge_scored_posts(spark: SparkSession, table: str, load_id: str, posts: DataFrame, model: PolarityModel) -> DataFrame:
    """Merge a load of landed posts into the scored-posts table.

    Per status id the table keeps the stored columns, the score (null for a
    null text), the earliest arrival and the number of deliveries, summed
    over loads.
    """
    first = F.min_by(F.struct("ts", "lang", "text", F.col("arrived_at").alias("first_arrived_at")), F.col("arrived_at"))
    per_id = posts.groupBy("post_id").agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
    per_id = per_id.select("post_id", "first.*", "deliveries")
    partials = scoring.sentiment_score(per_id, model).drop("compound")

    def combine(p: DataFrame) -> DataFrame:
        first = F.min_by(F.struct("ts", "lang", "text", "score", "first_arrived_at"), F.col("first_arrived_at"))
        merged = p.groupBy("post_id").agg(first.alias("first"), F.sum("deliveries").cast("bigint").alias("deliveries"))
        return merged.select("post_id", "first.*", "deliveries")

    return merge_load(spark, table, load_id, partials, ["post_id"], combine)


def merge_timeline(spark: SparkSession, table: str, load_id: str, records: DataFrame, size: str = "1 minute") -> DataFrame:
    """Merge a load of score records into the stored minute timeline.

    A load is reduced to an exact (count, sum) per window; every window the
    load touches is recomputed from the partials of all loads, which is the
    same as recomputing it from every row loaded so far.
    """
    s = valid_scores(records, keep=("timestamp",))
    partials = s.groupBy(windows.floor_time(F.col("timestamp"), size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast(windows.EXACT)).alias("s")
    )

    def combine(p: DataFrame) -> DataFrame:
        return p.groupBy("window_start").agg(F.sum("n").cast("bigint").alias("n"), F.sum("s").alias("s")).select(
            "window_start", "n", (F.col("s").cast("double") / F.col("n")).alias("mean")
        )

    return merge_load(spark, table, load_id, partials, ["window_start"], combine)


def merge_status_lines(spark: SparkSession, table: str, load_id: str, classified: DataFrame) -> DataFrame:
    """Merge a load of classified feed lines into the statuses table.

    A status takes its columns from the line received first (ties: smaller file,
    then smaller line number) and counts its lines as ``deliveries``.  A delete
    notice removes its id whatever the order of status and notice, also when they
    come in different loads; deletes of unknown ids change nothing.
    """
    columns = ("ts", "lang", "author_id", "text")
    partials = per_status(classified, *columns)

    def combine(p: DataFrame) -> DataFrame:
        merged = p.groupBy("post_id").agg(
            F.min("line").alias("line"), F.sum("deliveries").cast("bigint").alias("deliveries"), F.bool_or("deleted").alias("deleted")
        )
        return merged.where("NOT deleted AND line IS NOT NULL").select(
            "post_id", *[f"line.{c}" for c in columns], F.col("line.received_at").alias("first_received_at"), "deliveries"
        )

    return merge_load(spark, table, load_id, partials, ["post_id"], combine)
