"""Input jobs: text files, directory streams, queues and key-value polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div
from tidemark.operators.delivery import failure_actions, first_deliveries
from tidemark.operators.running import Running, id_chunk, running
from tidemark.session import scratch_dir
from tidemark.sources.broker import one_per_id
from tidemark.sources.tables import read_table


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines", ["line_id", "file_path", "line_no", "line"])


def text_file_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every inbox file, text kept exactly."""
    return text_lines(spark, base_dir).select("file_path", "line_no", "line")


def directory_read_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inbox read once as a bounded stream; returns what the stream wrote.

    The stream processes the files present at start and ends; processed
    files are recorded in its checkpoint, so a rerun emits nothing twice.
    """
    from tidemark.streaming.jobs import directory_lines_stream
    work = scratch_dir(spark, "directory-read-once")
    out = f"{work}/out"
    directory_lines_stream(spark, base_dir, out, f"{work}/checkpoint")
    return spark.read.parquet(out).select("file_path", "line_no", "line")


def queue_ingest_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each queue message once: its first delivery per correlation id."""
    deliveries = read_table(spark, base_dir, "queue_messages",
                            ["delivery_id", "received_at", "correlation_id", "body"])
    return first_deliveries(deliveries)


def kv_snapshot_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-empty poll of the hash, whole, as (snapshot_id, polled_at, field, value)."""
    polls = read_table(spark, base_dir, "kv_snapshots", ["snapshot_id", "polled_at", "field", "value"])
    return one_per_id(polls.filter(F.col("field").isNotNull()), ["snapshot_id", "field"])


def recoverable_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per exact line in line_id order; lines starting with ``bug`` are set aside."""
    lines = text_lines(spark, base_dir).select("line_id", "line")
    counted = lines.filter(~F.col("line").startswith("bug"))
    out = running(counted, ["line"], ["line_id"], id_chunk("line_id"),
                  [Running("running_count", F.lit(1), "count")])
    return out.select("line_id", "line", "running_count")


def poison_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dead-letter output of ``recoverable_line_count``."""
    return text_lines(spark, base_dir).select("line_id", "line").filter(F.col("line").startswith("bug"))


def index_failure_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to do about each reply of the search index: done, retry, re-queue, dead letter or fail."""
    replies = read_table(spark, base_dir, "index_write_replies",
                         ["reply_id", "write_id", "attempt", "http_status", "causes"])
    return failure_actions(replies.withColumn("error_type", F.array_join("causes", " "))).select(
        "reply_id", "write_id", "attempt", "http_status", "action", "retry_after_s")


def index_delivery_report(spark: SparkSession, base_dir: str, percent: int = 95) -> DataFrame:
    """Per hour, how the document writes that began in it ended, and how long 95 % of the stored ones took at most.

    A write's last reply tells whether it still waits, was dropped or failed.
    The percentile is exact: equal delays are counted, and the counts added up
    in order, so no task holds all delays of an hour.
    """
    stored = F.col("http_status").between(200, 299)
    reply = F.struct("reply_id", "replied_at")
    causes = F.coalesce(F.col("last.causes"), F.array())
    writes = (read_table(spark, base_dir, "index_write_replies", ["reply_id", "write_id", "replied_at", "http_status", "causes"])
              .groupBy("write_id").agg(F.min(reply).alias("first"), F.min(F.when(stored, reply)).alias("stored"),
                                       F.max(F.struct("reply_id", "causes")).alias("last"), F.count("*").alias("replies"))
              .select(F.date_trunc("hour", "first.replied_at").alias("hour"), "replies",
                      (F.unix_micros("stored.replied_at") - F.unix_micros("first.replied_at")).alias("delay"),
                      F.when(F.col("stored").isNotNull(), "stored")
                      .when(F.array_contains(causes, "es_rejected_execution_exception"), "waiting")
                      .when(F.array_contains(causes, "parse_exception"), "dropped").otherwise("failed").alias("end")))
    ends = ("stored", "waiting", "dropped", "failed")
    hours = writes.groupBy("hour").agg(F.count("*").alias("writes"), *[F.count_if(F.col("end") == e).alias(e) for e in ends],
                                       F.count_if(F.col("replies") > 1).alias("retried"))
    delays = writes.where(F.col("delay").isNotNull()).groupBy("hour", "delay").agg(F.count("*").alias("n"))
    reached = running(delays, ["hour"], ["delay"], floor_div(F.col("delay"), 60_000_000), [Running("so_far", F.col("n"), "sum")])
    slowest = (reached.join(hours.select("hour", "stored"), "hour").where(F.col("so_far") * 100 >= F.col("stored") * percent)
               .groupBy("hour").agg((F.min("delay") / 1_000_000).alias(f"delay_p{percent}")))
    return hours.join(slowest, "hour", "left")
