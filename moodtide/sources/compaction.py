"""Tables that a stream writes batch by batch, and their compaction.

Every batch has a folder of its own, ``batch_id=<n>``, so the number of folders
grows as long as a service runs.  A compaction holds the latest row of each key up
to some batch; reading then needs the newest compaction and the batches after it.
Nothing is deleted, and a compaction counts once it is complete, so readers and
the running service are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_folders(spark: SparkSession, folder: str, name: str, after: int = -1) -> list[int]:
    """The numbers above ``after`` of the complete folders ``<name>=<number>``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(folder)):
        return []
    names = [s.getPath().getName() for s in files.listStatus(path(folder))]
    numbers = sorted(int(n.partition("=")[2]) for n in names if n.startswith(f"{name}="))
    return [n for n in numbers if n > after and files.exists(path(f"{folder}/{name}={n}/_SUCCESS"))]


def read_latest(spark: SparkSession, folder: str, key: list[str], upto: int | None = None) -> DataFrame:
    """The latest row of each ``key`` in the batches of ``folder``, with its
    ``batch_id``; only in those up to batch ``upto`` if given."""
    compacted = [n for n in numbered_folders(spark, f"{folder}_compacted", "upto") if upto is None or n <= upto]
    since = compacted[-1] if compacted else -1
    later = [n for n in numbered_folders(spark, folder, "batch_id", since) if upto is None or n <= upto]
    parts = [spark.read.parquet(f"{folder}_compacted/upto={since}")] if compacted else []
    if later:
        parts.append(spark.read.option("basePath", folder).parquet(*(f"{folder}/batch_id={n}" for n in later)))
    if not parts:
        raise FileNotFoundError(f"no batch has been written to {folder}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in key]), F.col("batch_id"))
    return rows.groupBy(*key).agg(latest.alias("_latest")).select(*key, "_latest.*")


def compact(spark: SparkSession, folder: str, key: list[str]) -> None:
    """Put the latest rows of all batches but the last one together.  The last
    batch may be written again after a stop."""
    compacted = numbered_folders(spark, f"{folder}_compacted", "upto")
    since = compacted[-1] if compacted else -1
    whole = numbered_folders(spark, folder, "batch_id", since)[:-1]
    if whole:
        read_latest(spark, folder, key, whole[-1]).write.mode("overwrite").parquet(f"{folder}_compacted/upto={whole[-1]}")
