"""Streaming jobs run over the landed tables until the input is used up.

Each function replays landed files through the same streaming query a live
deployment runs, with a fresh checkpoint and sinks in the shared work
folder (see :func:`moodtide.session.work_root`), and returns what the
query wrote.  Event-time windows still open at the end of the input are
closed by an end-of-input marker (see :mod:`moodtide.streaming.replay`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import AVERAGE_TOPIC, MAX_FILES_PER_TRIGGER, SENTIMENT_TOPIC, TWEET_TOPIC
from moodtide.functions.payloads import score_columns
from moodtide.operators import terms as T
from moodtide.operators import windows
from moodtide.operators.records import rejected_scores, starting_offsets, valid_scores
from moodtide.plans.common import model, tables
from moodtide.schemas import POSTS, RECORDS
from moodtide.session import disk_state_session, ensure_utc, stored
from moodtide.sources.posts import read_posts
from moodtide.sources.tables import stream_path
from moodtide.sources.topics import publish_means, read_topic, subscribe_means
from moodtide.streaming import jobs
from moodtide.streaming.replay import END_OF_INPUT, Replay, batch_writer, last_updates, run_available

POST_MARKER = {"post_id": -1, "ts": END_OF_INPUT, "arrived_at": END_OF_INPUT, "lang": "en", "text": ""}
SCORE_MARKER = {"value": b"0.5", "topic": SENTIMENT_TOPIC, "partition": -1, "offset": -1, "timestamp": END_OF_INPUT, "timestampType": 0}


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_posts(spark, stream_path(data_dir, "posts"), streaming=True, max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def _topic(spark: SparkSession, data_dir: str, table: str, topic: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, topic, path=stream_path(data_dir, table), streaming=True, max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def _append(df: DataFrame, path: str, checkpoint: str):
    return df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")


def stream_ingest(spark: SparkSession, data_dir: str, terms=("happy",), languages=("en",)) -> DataFrame:
    """Stage 1: kept post texts published as keyless messages on 'tweet'."""
    r = Replay(spark, "stream_ingest")
    out = jobs.ingest(_posts(spark, data_dir), terms, languages, TWEET_TOPIC)
    run_available(_append(out, r.path("tweet"), r.checkpoint("ingest")))
    return spark.read.parquet(r.path("tweet")).select("key", "value", "topic")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: scores of the tweet topic published on 'sentiment', with
    undecodable records in a side output."""
    r = Replay(spark, "stream_score")
    m = model(spark, data_dir)
    good, bad = batch_writer(r.path("sentiment")), batch_writer(r.path("rejected"))

    def both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good(jobs.score_records(batch, m), batch_id)
        bad(jobs.rejected_records(batch), batch_id)
        batch.unpersist()

    src = _topic(spark, data_dir, "tweet_records", TWEET_TOPIC)
    run_available(src.writeStream.foreachBatch(both).option("checkpointLocation", r.checkpoint("score")))
    return spark.read.parquet(r.path("sentiment")).select("src_partition", "src_offset", "score", "key", "value", "topic")


def window_mean_replay(spark: SparkSession, source: DataFrame, r: Replay, window: str, watermark: str) -> DataFrame:
    """Stage 3 over ``source`` records, closed at the end of the input."""
    src = source.unionByName(r.control_source(RECORDS))
    means = jobs.window_means(jobs.valid_score_rows(src), window, None, watermark)
    writer = _append(means, r.path("means"), r.checkpoint("means"))
    run_available(writer)
    r.end_input(SCORE_MARKER, RECORDS)
    run_available(_append(means, r.path("means"), r.checkpoint("means")))
    return spark.read.parquet(r.path("means")).select(*jobs.MEANS)


def window_mean_run(spark: SparkSession, landing: str, r: Replay, window: str, watermark: str, close: bool) -> DataFrame:
    """One run of stage 3 over a landing folder of score records.

    Runs share the replay's checkpoint, so a run started after a stop
    resumes where the last one ended: files already read are skipped and
    open windows keep their state.  ``close`` ends the input after the run.
    """
    src = read_topic(spark, SENTIMENT_TOPIC, path=landing, streaming=True).unionByName(r.control_source_existing(RECORDS))
    means = jobs.window_means(jobs.valid_score_rows(src), window, None, watermark)
    run_available(_append(means, r.path("means"), r.checkpoint("means")))
    if close:
        r.end_input(SCORE_MARKER, RECORDS)
        run_available(_append(means, r.path("means"), r.checkpoint("means")))
    return spark.read.parquet(r.path("means")).select(*jobs.MEANS)


def stream_window_mean(spark: SparkSession, data_dir: str, window: str = "2 seconds", watermark: str = "10 minutes") -> DataFrame:
    """Stage 3: mean per 2-second event-time window, each window emitted once."""
    r = Replay(spark, "stream_window_mean")
    return window_mean_replay(spark, _topic(spark, data_dir, "score_records", SENTIMENT_TOPIC), r, window, watermark)


def stream_update_mean(spark: SparkSession, data_dir: str, window: str = "2 seconds") -> DataFrame:
    """Live means in update mode; the result is each window's last update.

    Files may be read in any order, so no watermark drops a row.
    """
    r = Replay(spark, "stream_update_mean")
    src = _topic(spark, data_dir, "score_records", SENTIMENT_TOPIC)
    means = jobs.window_means(jobs.valid_score_rows(src), window, None, watermark=None)
    writer = means.writeStream.outputMode("update").foreachBatch(batch_writer(r.path("updates"))).option(
        "checkpointLocation", r.checkpoint("updates")
    )
    run_available(writer)
    return last_updates(spark.read.parquet(r.path("updates")), ["window_start"]).select(*jobs.MEANS)


def stream_arrival_mean(spark: SparkSession, data_dir: str, window: str = "2 seconds") -> DataFrame:
    """Means of kept posts by the window of their arrival; nothing is ever late.

    The recorded ``arrived_at`` is the clock.  Files may be read in any order,
    so no watermark drops a row: every window stays open until the replay ends,
    and the result is its last update.
    """
    r = Replay(spark, "stream_arrival_mean")
    scored = jobs.scored_posts(_posts(spark, data_dir), model(spark, data_dir), time="arrived_at")
    means = jobs.window_means(scored, window, None, watermark=None)
    writer = means.writeStream.outputMode("update").foreachBatch(batch_writer(r.path("updates"))).option(
        "checkpointLocation", r.checkpoint("updates")
    )
    run_available(writer)
    return last_updates(spark.read.parquet(r.path("updates")), ["window_start"]).select(
        "window_start", "window_end", "n", "mean"
    )


def stream_pipeline(spark: SparkSession, data_dir: str, window: str = "2 seconds", watermark: str = "1 hour") -> DataFrame:
    """The whole service as one fused query: posts to a stored timeline,
    each point also published on topic 'average'."""
    r = Replay(spark, "stream_pipeline")
    posts = _posts(spark, data_dir).unionByName(r.control_source(POSTS))
    m = model(spark, data_dir)
    means = jobs.window_means(jobs.scored_posts(posts, m, time="ts"), window, None, watermark)
    timeline, topic = batch_writer(r.path("timeline")), r.path("average")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        timeline(jobs.timeline_rows(batch), batch_id)
        publish_means(batch, topic, batch_id, AVERAGE_TOPIC)
        batch.unpersist()

    def writer():
        return means.writeStream.outputMode("append").foreachBatch(deliver).option("checkpointLocation", r.checkpoint("fused"))

    run_available(writer())
    r.end_input(POST_MARKER | {"text": "happy"}, POSTS)
    run_available(writer())
    return spark.read.parquet(r.path("timeline")).select("ts", "sentiment", "n")


def stream_term_counts(spark: SparkSession, data_dir: str, watermark: str = "12 hours") -> DataFrame:
    """Hourly mentions of every tracked term, emitted as hours close.

    Files may be read in any order, so the watermark waits for the end of the input.
    """
    r = Replay(spark, "stream_term_counts")
    terms = stored(T.normalize_terms(tables(spark, data_dir, "tracked_terms")), "terms")
    posts = r.open_until_end(_posts(spark, data_dir), POSTS, "ts", watermark)
    counts = jobs.term_counts(posts, terms, "1 hour", watermark=None)
    run_available(_append(counts, r.path("counts"), r.checkpoint("counts")))
    r.end_input(POST_MARKER, POSTS)
    run_available(_append(counts, r.path("counts"), r.checkpoint("counts")))
    return spark.read.parquet(r.path("counts")).select("window_start", "term", "n")


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status once, its first delivery.

    Files may be read in any order, so every id is remembered until the replay
    ends: with its earliest arrival only, on the executors' disks.  The rows
    themselves are fetched from the landed posts at the end.
    """
    r = Replay(spark, "stream_dedupe_posts")
    firsts = jobs.earliest_arrivals(_posts(disk_state_session(spark), data_dir))
    writer = firsts.writeStream.outputMode("update").foreachBatch(batch_writer(r.path("updates"))).option(
        "checkpointLocation", r.checkpoint("dedupe")
    )
    run_available(writer)
    first = last_updates(spark.read.parquet(r.path("updates")), ["post_id"]).select("post_id", F.col("arrived_at").alias("_first"))
    posts = tables(spark, data_dir, "posts").join(first, "post_id").where(F.col("arrived_at").eqNullSafe(F.col("_first")))
    return posts.dropDuplicates(["post_id"]).select(*[f.name for f in POSTS.fields])


def stream_reject_quarantine(spark: SparkSession, data_dir: str, window: str = "2 seconds", watermark: str = "1 hour") -> DataFrame:
    """Rejected score payloads, stored with position and reason, while the valid
    ones flow on to the window means (folder ``means`` of the run)."""
    r = Replay(spark, "stream_reject_quarantine")
    good, bad = batch_writer(r.path("valid")), batch_writer(r.path("quarantine"))

    def both(batch: DataFrame, batch_id: int) -> None:
        bad(rejected_scores(batch), batch_id)
        good(batch.where(score_columns(F.col("value"))[1].isNull()), batch_id)

    src = _topic(spark, data_dir, "score_records", SENTIMENT_TOPIC)
    run_available(src.writeStream.foreachBatch(both).option("checkpointLocation", r.checkpoint("quarantine")))
    window_mean_replay(spark, read_topic(spark, SENTIMENT_TOPIC, path=r.path("valid"), streaming=True), r, window, watermark)
    return spark.read.parquet(r.path("quarantine")).select("partition", "offset", "timestamp", "value", "reason")


def stage_chain_over_broker(spark: SparkSession, data_dir: str, window: str = "2 seconds", watermark: str = "1 hour") -> DataFrame:
    """Ingest, scoring and windowing as three independent queries linked by
    topic folders, as separately deployed services would run."""
    r = Replay(spark, "stage_chain_over_broker")
    run_available(_append(jobs.ingest(_posts(spark, data_dir)), r.path("tweet"), r.checkpoint("ingest")))
    m = model(spark, data_dir)
    tweets = read_topic(spark, TWEET_TOPIC, path=r.path("tweet"), streaming=True)
    scored = jobs.score_records(tweets, m).select(
        "key", "value", "topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"),
    )
    run_available(_append(scored, r.path("sentiment"), r.checkpoint("score")))
    scores = read_topic(spark, SENTIMENT_TOPIC, path=r.path("sentiment"), streaming=True)
    return window_mean_replay(spark, scores, r, window, watermark)


def replay_topic_from_offsets(spark: SparkSession, data_dir: str, start_time: str = "2025-06-03 00:00:00") -> DataFrame:
    """The sentiment topic consumed again from ``start_time`` on: a new stream,
    without an earlier checkpoint, begins at offsets found by time."""
    r = Replay(spark, "replay_topic")
    start = starting_offsets(tables(spark, data_dir, "score_records"), start_time)
    src = read_topic(spark, SENTIMENT_TOPIC, path=stream_path(data_dir, "score_records"), streaming=True, max_files_per_trigger=MAX_FILES_PER_TRIGGER, start=start)
    run_available(_append(src, r.path("replayed"), r.checkpoint("replay")))
    return spark.read.schema(RECORDS).parquet(r.path("replayed")).select("partition", "offset", "timestamp", "value")


def subscribe_means_job(spark: SparkSession, data_dir: str, window: str = "2 seconds") -> DataFrame:
    """The web tier's listener: window means published on 'average' are
    decoded and handed, batch by batch and in offset order, to a callback
    (here one that stores them)."""
    r = Replay(spark, "subscribe_means")
    means = windows.tumbling_mean(valid_scores(tables(spark, data_dir, "score_records")), "timestamp", "score", window)
    publish_means(means, r.path("average"), 0, AVERAGE_TOPIC)
    store = batch_writer(r.path("delivered"))
    src = read_topic(spark, AVERAGE_TOPIC, path=r.path("average"), streaming=True)
    q = subscribe_means(src, store, r.checkpoint("listener"))
    q.awaitTermination()
    return spark.read.parquet(r.path("delivered")).select("offset", "average")


def publish_means_job(spark: SparkSession, data_dir: str, window: str = "2 seconds") -> DataFrame:
    """Window means published on 'average', keyed by the topic name, one
    partition, offsets in window-end order."""
    r = Replay(spark, "publish_means")
    means = windows.tumbling_mean(valid_scores(tables(spark, data_dir, "score_records")), "timestamp", "score", window)
    publish_means(means, r.path("average"), 0, AVERAGE_TOPIC)
    return spark.read.parquet(r.path("average")).select("key", "value", "topic", "timestamp")


def read_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statuses read as a stream with the declared schema."""
    r = Replay(spark, "read_posts")
    run_available(_append(_posts(spark, data_dir), r.path("posts"), r.checkpoint("posts")))
    return spark.read.schema(POSTS).parquet(r.path("posts"))
