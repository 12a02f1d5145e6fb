"""Compacted batches give what all batches give."""

import random

import pytest

from moodtide.session import new_run_dir
from moodtide.sources.compaction import compact, read_latest
from moodtide.streaming.replay import batch_writer


def test_reading_needs_few_folders_and_gives_the_latest_rows(spark):
    folder, rng, want = new_run_dir(spark, "compaction") + "/means", random.Random(2), {}
    write = batch_writer(folder)
    with pytest.raises(FileNotFoundError):
        read_latest(spark, folder, ["k"])
    compact(spark, folder, ["k"])

    def batch(i, rows):
        write(spark.createDataFrame(rows, "k int, v double").coalesce(1), i)
        want.update({k: (v, i) for k, v in rows})

    for i in range(9):
        batch(i, [(k, rng.random()) for k in rng.sample(range(12), 4)])
        if i in (3, 4, 7):
            compact(spark, folder, ["k"])
        latest = read_latest(spark, folder, ["k"])
        assert {r.k: (r.v, r.batch_id) for r in latest.collect()} == want
    folders = {f.rsplit("/", 2)[1] for f in latest.inputFiles()}
    assert folders == {"upto=6", "batch_id=7", "batch_id=8"}
    batch(8, [(k, 0.5) for k, (_, i) in want.items() if i == 8])  # written again after a stop
    assert {r.k: (r.v, r.batch_id) for r in read_latest(spark, folder, ["k"]).collect()} == want
