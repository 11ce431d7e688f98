"""Load the workload's raw tables from a folder of Parquet files.

Every table is a Parquet file or folder ``<base>/<name>.parquet``. Callers select the
columns they need right after loading so the scan reads only those columns.

Spark gives a Parquet row group to one task. Tables written as few large row
groups would be parsed by few cores; the session setting
``spark.tidemark.scanPartitions`` deals their rows to so many tasks first. It
costs one exchange of the columns read, so leave it unset for tables that have
enough row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Batch read of one table, optionally pruned to ``columns``."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        # The workload's wall times, hour and day boundaries are UTC.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(base_dir, name))
    df = df.select(*columns) if columns else df
    spread = spark.conf.get("spark.tidemark.scanPartitions", None)
    return df.repartition(int(spread)) if spread else df


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay one table's files as a stream.

    A table is a file or a folder of part files. Spark resolves the pattern
    ``<name>*.parquet``, on any file system; files added later are picked up
    by the next run. The schema comes from a batch read, as file streams need
    a fixed one.
    """
    path = f"{base_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
