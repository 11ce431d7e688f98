"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_dir, written_once
from tidemark.sources.tables import table_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path of its own under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Steps that follow start from the files, so a lost executor costs its own
    tasks and not the steps before, and a table used twice is computed once.
    """
    return written_once(df, name)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
