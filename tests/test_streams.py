"""Streaming jobs over tables that are stored as folders of part files."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from moodtide.operators.windows import floor_time
from moodtide.plans import batch, streams
from moodtide.plans.common import tables
from tests.conftest import data_dir

SMALL_TABLES = ("lexicon", "modifiers", "tracked_terms")


@pytest.fixture(scope="module")
def folder(spark):
    """The small tables, with growing ones in three part files each; the files
    with the latest arrivals are the oldest, so they are read first."""
    out = tempfile.mkdtemp()
    source = data_dir("sf0.001")
    for name in SMALL_TABLES:
        os.symlink(f"{source}/{name}.parquet", f"{out}/{name}.parquet")
    for name, order in (("posts", "arrived_at"), ("score_records", "timestamp"), ("tweet_records", "timestamp")):
        rows = tables(spark, source, name)
        rows = rows.withColumn("part", F.ntile(3).over(streams_order(order)))
        for part in (3, 2, 1):
            rows.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
            time.sleep(0.02)
    return out


def streams_order(column):
    from pyspark.sql import Window

    return Window.orderBy(column)


def rows(df, *columns):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else str(v) for v in r) for r in df.select(*columns).collect())


def test_all_posts_are_read(spark, folder):
    posts = tables(spark, folder, "posts")
    assert rows(streams.read_posts_job(spark, folder), *posts.columns) == rows(posts, *posts.columns)


def test_late_arrivals_count(spark, folder, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    scored = batch.scored_selection(spark, folder, keep=("arrived_at",))
    want = scored.groupBy(floor_time(F.col("arrived_at"), "2 seconds").alias("window_start")).agg(F.count("*").alias("n"), F.avg("score").alias("mean"))
    assert rows(streams.stream_arrival_mean(spark, folder), "window_start", "n", "mean") == rows(want, "window_start", "n", "mean")


def test_stages_equal_batch(spark, folder):
    texts = rows(streams.stream_ingest(spark, folder), F.col("value").cast("string"))
    assert texts == rows(batch.scored_selection(spark, folder), "text")
    decoded = batch.decode_records(spark, folder).where("text IS NOT NULL")
    assert rows(streams.stream_score(spark, folder), "src_partition", "src_offset") == rows(decoded, "partition", "offset")
    means = ("window_start", "n", "mean")
    assert rows(streams.stream_window_mean(spark, folder, watermark="3 days"), *means) == rows(batch.tumbling_mean(spark, folder), *means)


def test_rejected_scores_and_published_topics(spark, folder):
    bad = batch.parse_scores(spark, folder).where("reason IS NOT NULL")
    place = ("partition", "offset", "reason")
    assert rows(streams.stream_reject_quarantine(spark, folder, watermark="3 days"), *place) == rows(bad, *place)
    posts = tables(spark, folder, "posts").where("text IS NOT NULL")
    assert rows(batch.write_topic_job(spark, folder), F.col("value").cast("string")) == rows(posts, "text")
    means = batch.tumbling_mean(spark, folder)
    assert streams.publish_means_job(spark, folder).count() == means.count()
    heard = [r.offset for r in streams.subscribe_means_job(spark, folder).orderBy("offset").collect()]
    assert heard == list(range(means.count()))


def test_terms_add_up_to_the_single_term_job(spark, folder):
    means = ("window_start", "n", "mean")
    happy = batch.sentiment_pipeline_terms(spark, folder).where("term = 'happy'")
    languages = {r.term: r.languages for r in batch.tracked_terms_normalize(spark, folder).collect()}["happy"]
    posts = tables(spark, folder, "posts").select("lang").distinct()
    known = [r.lang for r in posts.collect() if r.lang] if languages is None else languages
    single = batch.sentiment_pipeline(spark, folder, languages=known)
    if languages is not None:
        assert rows(happy, *means) == rows(single, *means)
    else:
        assert happy.agg(F.sum("n")).first()[0] >= single.agg(F.sum("n")).first()[0]


def test_hourly_terms(spark, folder):
    want = batch.hourly_term_sentiment(spark, folder)
    assert rows(streams.stream_term_counts(spark, folder, watermark="3 days"), "window_start", "term", "n") == rows(want, "window_start", "term", "n")


def test_no_row_is_late_when_files_are_read_one_by_one(spark, folder, monkeypatch):
    monkeypatch.setattr(streams, "MAX_FILES_PER_TRIGGER", 1)
    posts = tables(spark, folder, "posts")
    firsts = posts.groupBy("post_id").agg(F.min("arrived_at").alias("arrived_at"))
    assert rows(streams.stream_dedupe_posts(spark, folder), "post_id", "arrived_at") == rows(firsts, "post_id", "arrived_at")
    means = ("window_start", "n", "mean")
    assert rows(streams.stream_update_mean(spark, folder), *means) == rows(batch.tumbling_mean(spark, folder), *means)
    terms = ("window_start", "term", "n")
    assert rows(streams.stream_term_counts(spark, folder), *terms) == rows(batch.hourly_term_sentiment(spark, folder), *terms)
