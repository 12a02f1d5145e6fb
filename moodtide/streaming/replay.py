"""Running a streaming query over landed files until the input is used up.

A live query runs until stopped.  Replaying landed files (a backfill, a
reprocessing request, a test) needs two more things: every batch is
processed and then the query stops (``availableNow``), and event-time
windows still open at the end are closed.  Append mode closes a window only
once the watermark passes its end, so at the end of the input an
end-of-input marker is written to a control folder read by the same
query: a row far in the future that moves the watermark past every real
window.  The marker's own window never closes, so it never reaches the
output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide.session import new_run_dir

# Event time of the end-of-input marker.
END_OF_INPUT = datetime(9000, 1, 1)


class Replay:
    """Folders of one replay run: checkpoints, sinks and the control folder."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def control_source(self, schema: StructType, name: str = "control") -> DataFrame:
        """A stream over this run's control folder, to union with the data."""
        folder = self.path(name)
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
        return self.spark.readStream.schema(schema).parquet(folder)

    def control_source_existing(self, schema: StructType, name: str = "control") -> DataFrame:
        """Like :meth:`control_source`, keeping the folder of earlier runs."""
        folder = self.path(name)
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        if not p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)
        return self.spark.readStream.schema(schema).parquet(folder)

    def open_until_end(self, rows: DataFrame, schema: StructType, time: str, watermark: str) -> DataFrame:
        """``rows`` under a watermark that does not move before the end of the input.

        A query goes by the lowest watermark of its streams.  The second stream
        over the control folder has none until the marker comes, so no row is
        late, in whatever order files are read.
        """
        rows = rows.unionByName(self.control_source(schema)).withWatermark(time, watermark)
        return rows.unionByName(self.control_source_existing(schema).withWatermark(time, watermark))

    def end_input(self, row: dict, schema: StructType, name: str = "control") -> None:
        """Append the end-of-input marker to the control folder."""
        values = [row.get(f.name) for f in schema.fields]
        self.spark.createDataFrame([tuple(values)], schema).write.mode("append").parquet(self.path(name))


def run_available(writer) -> None:
    """Start a query that processes everything available, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to its own folder.

    A batch replayed after a failure overwrites its own folder, so the
    output stays exactly-once even though ``foreachBatch`` is at-least-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def last_updates(updates: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row of the latest batch (the final state of an update stream)."""
    latest = F.max_by(F.struct(*[c for c in updates.columns if c not in key]), F.col("batch_id"))
    return updates.groupBy(*key).agg(latest.alias("_r")).select(*key, "_r.*").drop("batch_id")
