"""Reading the service's stored tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Where a stream finds the files of ``name``.  The pattern matches the
    table itself, so it may be one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
