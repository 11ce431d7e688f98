"""Find records that a producer sent again under a new id.

A record is a retry if a record with the same content and a smaller id lies
within ``within_us`` of it, earlier or later. Most records have no copy that
close and are left out first, by the time to the nearest one.

For the others, time is cut into blocks of twice that length. Then the span
around a record reaches from somewhere in one block to somewhere in the next,
so the smallest id in it is the lesser of two running minima: one from the end
of the first block, one from the start of the second.
Each block of a content is a group of its own. The work grows with the rows,
however many copies lie close together, and a content that holds a large share
of all records is spread over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div

# ``close_copies`` compares times within periods of so many times ``within_us``.
# About an eighth of the records reach into two periods and are exchanged twice.
PERIOD = 16


def close_copies(rows: DataFrame, within_us: int) -> DataFrame:
    """The rows with another row of the same ``_content`` at most ``within_us`` from their ``_at``.

    A row counts in every period that the span around it reaches into, so all
    its neighbours are in its own period. Rows without a time are all kept.
    """
    at = F.col("_at")
    period = lambda time: floor_div(time, PERIOD * within_us)
    in_time = Window.partitionBy("_content", "_period").orderBy("_at")
    close = (at - F.lag("_at").over(in_time) <= within_us) | (F.lead("_at").over(in_time) - at <= within_us)
    return (rows.withColumn("_period", F.explode(F.array_distinct(F.array(period(at - within_us), period(at + within_us)))))
            .withColumn("_close", at.isNull() | close)
            .where(F.col("_close") & F.col("_period").eqNullSafe(period(at))).select(*rows.columns))


def retried_ids(records: DataFrame, id_col: str, ts_col: str, content_col: str, within_us: int) -> DataFrame:
    """``id_col`` of every retry. Rows without content are none; ids must be unique."""
    sent = (records.where(F.col(content_col).isNotNull())
            .select(F.col(id_col).cast("long").alias(id_col), F.unix_micros(ts_col).alias("_at"),
                    F.unhex(F.md5(content_col)).alias("_content")))
    at = F.col("_at")
    entry = lambda when, kind, value: F.struct(when.alias("_at"), F.lit(kind).alias("_kind"), value.alias("_value"))
    entries = F.explode(F.array(
        entry(at, 0, F.col(id_col)), entry(at - within_us, 1, F.lit(None).cast("long")),
        entry(at + within_us, 2, F.lit(None).cast("long"))))
    rows = (close_copies(sent, within_us).select(id_col, "_content", entries.alias("_e")).select(id_col, "_content", "_e.*")
            .withColumn("_block", floor_div(F.col("_at"), 2 * within_us)))
    block = Window.partitionBy("_content", "_block")
    up_to, from_on = (block.orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                      for o in (F.col("_at"), F.col("_at").desc()))
    smallest = F.when(F.col("_kind") == 1, F.min("_value").over(from_on)).when(
        F.col("_kind") == 2, F.min("_value").over(up_to))
    return (rows.withColumn("_least", smallest).where("_kind > 0").groupBy(id_col).agg(F.min("_least").alias("_least"))
            .where(F.col("_least") < F.col(id_col)).select(id_col))
