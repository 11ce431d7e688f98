"""Jobs over the two keyed join streams (side ``a`` left, ``b`` right)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import INT_TEXT
from tidemark.functions.timecols import millis_to_timestamp
from tidemark.operators import joins
from tidemark.operators.iterate import iterate_values
from tidemark.sources.broker import one_per_id
from tidemark.sources.tables import read_table

ARRIVAL = ["arrived_at", "row_id"]
SIZE_US = 10 * 1_000_000
DELAY_US = 1_000_000


def stream_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per row_id; rows without a key take no part."""
    rows = one_per_id(read_table(spark, base_dir, "join_stream_rows",
                                 ["row_id", "side", "key", "value", "ts_ms", "arrived_at"]), "row_id")
    return rows.filter(F.col("key").isNotNull()).withColumn("ts", millis_to_timestamp(F.col("ts_ms")))


def kept_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.keep_open_windows(stream_rows(spark, base_dir), "side", ["a", "b"], ARRIVAL, "ts",
                                   SIZE_US, DELAY_US)


def _side(kept: DataFrame, side: str) -> DataFrame:
    return kept.filter(F.col("side") == side).select(
        "key", "window_start", F.col("row_id").alias(f"{side}_row_id"),
        F.col("value").alias(f"{side}_value"), F.col("ts_ms").alias(f"{side}_ts_ms"))


COLUMNS = ["key", "window_start", "a_row_id", "b_row_id", "a_value", "b_value", "a_ts_ms", "b_ts_ms"]


def window_inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (a, b) pair with equal key in the same 10 s window."""
    kept = kept_rows(spark, base_dir)
    return joins.window_join(_side(kept, "a"), _side(kept, "b"), "key").select(*COLUMNS)


def window_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inner pairs plus every kept ``a`` row without a partner, right fields null."""
    kept = kept_rows(spark, base_dir)
    return joins.window_join(_side(kept, "a"), _side(kept, "b"), "key", "left").select(*COLUMNS)


def window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides' rows of each key and 10 s window handed over together."""
    return joins.cogroup_lists(kept_rows(spark, base_dir), "key", "side", ["a", "b"], "value", ARRIVAL)


def count_down(values):
    return values - 1


def above_zero(values):
    return values > 0


def iterate_until(spark: SparkSession, base_dir: str, step=count_down, again=above_zero) -> DataFrame:
    """Each number on side ``a``, fed back through ``step`` until ``again`` no longer holds.

    ``rounds`` says how often the step was applied. Values that are no whole
    number have no start and no result.
    """
    rows = one_per_id(read_table(spark, base_dir, "join_stream_rows", ["row_id", "side", "value"])
                      .where(F.col("side") == "a"), "row_id")
    number = F.when(F.col("value").rlike(INT_TEXT), F.col("value").try_cast("int")).cast("long")
    return iterate_values(rows.select("row_id", number.alias("start_value")), "start_value", step, again)
