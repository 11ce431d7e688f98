"""Broker topics (order, mall-order and position feeds) as DataFrames.

A broker record is identified by its ``msg_id``; a redelivered record repeats
the whole row, so one row is kept per id. Batch reads cover the whole log
from the earliest offset; stream reads replay the log files and keep their
position in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table, read_table_stream

RECORD_COLUMNS = ["msg_id", "topic", "kafka_partition", "kafka_offset", "kafka_ts", "payload"]


def one_per_id(df: DataFrame, id_col: str | list[str] = "msg_id") -> DataFrame:
    """Collapse redelivered copies (whole-row repeats) to one row per id.

    Written as a grouping on the id that keeps the first value of every other
    column (copies are equal, so any is the row); Spark combines it map-side
    before the shuffle. It is used instead of ``dropDuplicates(subset)``,
    which on this Spark version breaks a later ``exceptAll`` on the result.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    others = [c for c in df.columns if c not in ids]
    return df.groupBy(*ids).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)


def read_topic(spark: SparkSession, base_dir: str, topics: str | Sequence[str] = "orders",
               columns: Sequence[str] = RECORD_COLUMNS, dedup: bool = True) -> DataFrame:
    """All records of one or more topics, from the earliest offset, once each.

    With ``dedup=False`` copies are left in, for callers that first narrow
    the rows (parse them) and then keep one row per id on the smaller data.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    df = read_table(spark, base_dir, "order_messages", list(columns)) \
        .filter(F.col("topic").isin(topics))
    return one_per_id(df) if dedup else df


def read_topic_stream(spark: SparkSession, base_dir: str, topics: str | Sequence[str] = "orders",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic log as a stream. Offsets live in the query's checkpoint.

    Copies of a record, also those that come after a restart, are dropped by
    streaming de-duplication on ``msg_id``; the ids seen lie in the checkpoint.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    df = read_table_stream(spark, base_dir, "order_messages", max_files_per_trigger)
    return df.select(*RECORD_COLUMNS).filter(F.col("topic").isin(topics)).dropDuplicates(["msg_id"])


def read_feed(spark: SparkSession, base_dir: str, table: str,
              columns: Sequence[str] = ("msg_id", "kafka_ts", "payload")) -> DataFrame:
    """A single-topic feed table (mall orders, vehicle positions), once per id."""
    return one_per_id(read_table(spark, base_dir, table, list(columns)))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """A live topic through Spark's broker connector, as the order log's columns.

    Reading starts at ``earliest``; offsets are tracked in the streaming
    query's checkpoint and never committed to the broker, so a restart
    resumes exactly where the last committed micro-batch ended. Values are
    read as UTF-8 text, unchanged.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("payload"))
