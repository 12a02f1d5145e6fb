"""Keyed tables kept current by merging loads (upserts) into snapshots.

A table is a folder of snapshots; each merge writes the next snapshot and
readers take the latest.  A load is first reduced to one partial row per
key and stored under its load id, overwriting any earlier run of the same
load, so running a load twice changes nothing.  The keys a load touches
are then recomputed from the partials of every load and replace their
rows in the snapshot; all other rows are carried over unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _snapshots(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/snapshots")
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete snapshot of ``table``, or None before any load."""
    versions = _snapshots(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/snapshots/v={versions[-1]}")


def merge_load(
    spark: SparkSession,
    table: str,
    load_id: str,
    partials: DataFrame,
    key: list[str],
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge one load into ``table`` and return the new snapshot.

    ``partials`` holds this load's rows reduced per key; ``combine`` turns
    the partials of all loads (for the touched keys) into final rows.  Column
    ``_written_by`` names the newest load that has the key; load ids sort in the
    order of the loads.
    """
    partials.write.mode("overwrite").parquet(f"{table}/loads/load={load_id}")
    all_partials = spark.read.parquet(f"{table}/loads")
    touched = spark.read.parquet(f"{table}/loads/load={load_id}").select(*key).distinct()
    all_partials = all_partials.join(touched, key, "left_semi")
    newest = all_partials.groupBy(*key).agg(F.max(F.col("load").cast("string")).alias("_written_by"))
    fresh = combine(all_partials).join(newest, key)
    current = read_current(spark, table)
    if current is None:
        merged = fresh
    else:
        merged = current.join(touched, key, "left_anti").unionByName(fresh.select(*current.columns))
    versions = _snapshots(spark, table)
    nxt = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{table}/snapshots/v={nxt}")
    return spark.read.parquet(f"{table}/snapshots/v={nxt}")
