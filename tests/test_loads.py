"""Keyed tables, redeliveries that differ, and payloads with trailing text."""

from datetime import datetime, timedelta

from moodtide.functions.payloads import score_columns
from moodtide.operators.terms import match_terms, normalize_terms
from moodtide.plans import batch
from moodtide.plans.loads import merge_status_lines, merge_timeline
from moodtide.session import new_run_dir
from moodtide.sources.status_lines import classify_lines

T0 = datetime(2025, 6, 2)


def test_nothing_may_follow_a_number(spark):
    df = spark.createDataFrame([("0.5 ",), ("0.5\x85",), ("0.5\n",), ("NaN ",)], "v string")
    got = [r[0] for r in df.select(score_columns(df["v"].cast("binary"))[1]).collect()]
    assert got == ["not_a_number", "not_a_number", None, "not_a_number"]


def lines(spark, *payloads, start=0):
    rows = [("f", start + i, T0 + timedelta(seconds=start + i), p) for i, p in enumerate(payloads)]
    return classify_lines(spark.createDataFrame(rows, "source_file string, line_no long, received_at timestamp, payload string"))


# Made up for the test: a status and what may go wrong behind it.
STATUS = '{"id": %d, "text": "hi", "created_at": "2025-06-02T10:00:00Z"}'


def test_a_line_is_one_whole_object(spark):
    one = STATUS % 1
    got = lines(spark, one, f" {one}\n", one + " xyz", one + one, one + ",0", one + "]", one[:-3], "[]", " ").orderBy("line_no").collect()
    assert [r.kind for r in got] == ["status"] * 2 + ["quarantine"] * 7
    assert [r.reason for r in got][2:] == ["malformed"] * 6 + ["blank"]


def test_deletes_hold_across_loads(spark):
    table = new_run_dir(spark, "statuses_test")
    merge_status_lines(spark, table, "load1", lines(spark, STATUS % 1, STATUS % 2, STATUS % 1, '{"delete": {"id": 3}}'))
    both = merge_status_lines(spark, table, "load2", lines(spark, STATUS % 3, '{"delete": {"id": 2}}', STATUS % 1, STATUS % 4, start=10))
    assert sorted((r.post_id, r.deliveries) for r in both.collect()) == [(1, 3), (4, 1)]


def test_running_a_load_again_changes_nothing(spark):
    def scores(*at):
        rows = [(b"0.5", T0 + timedelta(minutes=m)) for m in at]
        return spark.createDataFrame(rows, "value binary, timestamp timestamp")

    table = new_run_dir(spark, "timeline_again")
    merge_timeline(spark, table, "load1", scores(1, 2))
    once = sorted(merge_timeline(spark, table, "load2", scores(2, 3)).collect())
    again = sorted(merge_timeline(spark, table, "load1", scores(1, 2)).collect())
    assert once == again
    assert [r["_written_by"] for r in once] == ["load1", "load2", "load2"]


def test_first_delivery_counts(spark):
    folder = new_run_dir(spark, "posts_test")
    late = timedelta(hours=1)
    rows = [(1, T0, T0 + late, "en", 7, "happy #b"), (1, T0, T0, None, 7, None), (2, T0, T0, "en", None, "x #a"), (2, T0, T0 + late, "en", 8, "x")]
    for order in (rows, rows[::-1]):
        posts = spark.createDataFrame(order, "post_id long, ts timestamp, arrived_at timestamp, lang string, author_id long, text string")
        posts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/posts.parquet")
        got = sorted(map(tuple, batch.dedupe_posts(spark, folder).collect()))
        assert got == [(1, T0, T0, None, 7, None, 2), (2, T0, T0, "en", None, "x #a", 2)]


def test_ten_thousand_terms(spark):
    terms = spark.range(10_000).selectExpr("id AS term_id", "concat('w', id, if(id % 2 = 0, ' end', '')) AS term", "CAST(NULL AS array<string>) AS languages")
    posts = spark.createDataFrame([(1, "en", "#W7 and w8"), (2, "en", "end @w8 w9999 w7x"), (3, "en", None)], "id int, lang string, text string")
    got = sorted((r.id, r.term) for r in match_terms(posts, normalize_terms(terms)).collect())
    assert got == [(1, "w7"), (2, "w8 end"), (2, "w9999")]
