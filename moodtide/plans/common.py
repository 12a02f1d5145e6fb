"""Shared pieces of the jobs: loading tables, the scoring model, selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.polarity import PolarityModel, StoredLexiconModel
from moodtide.session import ensure_utc
from moodtide.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str):
    ensure_utc(spark)
    out = tuple(read_table(spark, data_dir, n) for n in names)
    return out[0] if len(out) == 1 else out


def model(spark: SparkSession, data_dir: str, join_lexicon: bool = False) -> PolarityModel:
    """The scoring model of a data folder.  By default the lexicon travels inside
    the query plan, which suits one of some thousand words; with ``join_lexicon``
    it stays a table and may have any size."""
    lexicon, modifiers = tables(spark, data_dir, "lexicon", "modifiers")
    return (StoredLexiconModel if join_lexicon else PolarityModel).from_tables(lexicon, modifiers)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out before CPU-heavy work when the session asks for it.

    A small table stored as one row group is read by one core.  Setting
    ``moodtide.scoring.partitions`` deals its rows to that many tasks; unset, as
    for large tables, the scan's partitions stay and nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get("moodtide.scoring.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def first_delivery(posts: DataFrame, *columns: str) -> DataFrame:
    """``post_id`` and ``columns`` as its earliest delivery has them.  Later
    deliveries of a status may lack a text or a language."""
    first = F.min_by(F.struct(*columns), F.col("arrived_at"))
    return posts.groupBy("post_id").agg(first.alias("_first")).select("post_id", "_first.*")


def utc_day(ts) -> F.Column:
    return F.to_date(ts)
