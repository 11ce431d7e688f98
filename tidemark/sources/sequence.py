"""Bounded sources: integer ranges and literal collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Integers ``first..last`` inclusive, generated on the executors."""
    return spark.range(first, last + 1, numPartitions=num_partitions).withColumnRenamed("id", "value")


def elements(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small literal collection as a table."""
    return spark.createDataFrame(rows, schema)
