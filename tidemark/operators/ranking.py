"""Rank a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import Running, running
from tidemark.session import checkpoint_dir


def ranked(df: DataFrame, order: Sequence[str], so_far: Sequence[Running] = ()) -> DataFrame:
    """Add ``rank``, from 1 in the given order, and running values over all rows up to each one.

    ``order`` must be unique. Rows are dealt to tasks by ranges of it; each
    range is then numbered on its own, after the totals of those before it.
    The ranges are sampled, so they are kept in a checkpoint: a range that is
    computed again after a loss must hold the same rows.
    """
    checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    return running(dealt, [], order, F.col("_range"), [Running("rank", F.lit(1), "count"), *so_far]).drop("_range")
