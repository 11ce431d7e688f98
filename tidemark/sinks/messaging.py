"""Publishing records to a broker topic or a message queue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_topic(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Shape rows for the broker writer: the value text unchanged and no key."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Write values to a topic with Spark's broker connector (batch or stream)."""
    shaped = to_topic(df)
    if df.isStreaming:
        return (shaped.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    shaped.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic).save()
    return None


def publish_queue(df: DataFrame, client_factory: Callable[[], object], queue: str,
                  body_col: str = "body") -> None:
    """Publish each non-null body as one message on ``queue``, one client per task."""
    def per_partition(rows):
        client = client_factory()
        try:
            for r in rows:
                client.publish(queue, r[body_col])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    df.filter(F.col(body_col).isNotNull()).select(body_col).foreachPartition(per_partition)
