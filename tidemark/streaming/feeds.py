"""Live jobs over the order feeds whose results must not double after a stop.

What a micro-batch leaves behind is written under its id, and the next batch
reads it there. A batch that is cut short runs again from the same state and
replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import exact_money, joint_money, large_money
from tidemark.operators import joins, records
from tidemark.plans.lookups import named_by_polls
from tidemark.plans.order_reports import FEEDS, HOUR_US, SECOND, relay_messages
from tidemark.sources.broker import read_topic_stream
from tidemark.streaming.jobs import ORDER_RECORD, _batch_dir, _list_batches, write_batch
from tidemark.streaming.runner import run_available_now

_SUMS = [f"{feed}_{part}" for feed in FEEDS.values() for part in ("count", "exact", "large")]
_WINDOWS = ["province_code", "window_start"]


def _summed(kept: DataFrame) -> DataFrame:
    """Mergeable parts per province and hour: counts and both kinds of money sums of each feed."""
    parts = []
    for feed in FEEDS.values():
        money = F.when(F.col("feed") == feed, F.col("money"))
        parts += [F.count_if(F.col("feed") == feed).alias(f"{feed}_count"), F.sum(exact_money(money)).alias(f"{feed}_exact"),
                  F.sum(large_money(money)).alias(f"{feed}_large")]
    return kept.groupBy(*_WINDOWS).agg(*parts)


def _side_by_side(windows: DataFrame) -> DataFrame:
    return windows.select(*_WINDOWS, *[f"{f}_count" for f in FEEDS.values()], *[
        joint_money(F.col(f"{f}_exact"), F.col(f"{f}_large")).alias(f"{f}_money") for f in FEEDS.values()])


def reconcile_feeds_stream(spark: SparkSession, base_dir: str, out_dir: str, state_dir: str, checkpoint: str,
                           delay_s: int = 600, idle_s: int | None = None,
                           max_files_per_trigger: int | None = None) -> None:
    """Write each province's hour once, when both feeds have passed it.

    A feed that sends nothing would hold all hours open. With ``idle_s``, a
    feed counts as being at most so far behind the other one, so hours close
    by the live feed alone. Orders for hours already written are dropped.
    Hours still open when the input ends are in ``open_hours``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        good, _ = records.parse_orders(batch)
        name = F.create_map(*[F.lit(x) for pair in FEEDS.items() for x in pair])[F.col("topic")]
        rows = good.select("msg_id", "kafka_ts", "province_code", "money", name.alias("feed")).persist()
        before = {feed: None for feed in [*FEEDS.values(), "closed"]}
        windows = None
        if batch_id > 0:
            before |= {r["name"]: r["at_us"] for r in spark.read.parquet(_batch_dir(f"{state_dir}/marks", batch_id - 1)).collect()}
            windows = spark.read.parquet(_batch_dir(f"{state_dir}/windows", batch_id - 1))
        latest = {r["feed"]: r["at"] for r in rows.groupBy("feed").agg(F.max(F.unix_micros("kafka_ts")).alias("at")).collect()}
        # Each feed's greatest time so far takes part as a row in front of all others.
        seeds = [(-1 - i, before[feed], feed) for i, feed in enumerate(FEEDS.values()) if before[feed] is not None]
        led = rows.unionByName(spark.createDataFrame(seeds, "msg_id long, at long, feed string").select(
            "msg_id", F.timestamp_micros("at").alias("kafka_ts"), "feed"), allowMissingColumns=True)
        kept = joins.keep_open_windows(led, "feed", list(FEEDS.values()), ["msg_id"], "kafka_ts", HOUR_US, delay_s * SECOND)
        end = F.unix_micros("window_start") + HOUR_US - 1000
        new = _summed(kept.where((F.col("msg_id") >= 0) & (end > (before["closed"] or -2 ** 63))))
        if windows is not None:
            new = new.unionByName(windows).groupBy(*_WINDOWS).agg(*[F.sum(c).alias(c) for c in _SUMS])

        marks = {f: max((t for t in (before[f], latest.get(f)) if t is not None), default=None) for f in FEEDS.values()}
        newest = max((t for t in marks.values() if t is not None), default=None)
        if idle_s is not None and newest is not None:
            reached = [max(newest - idle_s * SECOND, newest - idle_s * SECOND if t is None else t) for t in marks.values()]
        else:
            reached = list(marks.values())
        passed = [t for t in (before["closed"], None if None in reached else min(reached) - delay_s * SECOND) if t is not None]
        marks["closed"] = max(passed, default=None)
        new = new.persist()
        closed = F.lit(False) if marks["closed"] is None else end <= marks["closed"]
        write_batch(_side_by_side(new.where(closed)), out_dir, batch_id)
        write_batch(new.where(~closed), f"{state_dir}/windows", batch_id)
        write_batch(spark.createDataFrame(list(marks.items()), "name string, at_us long"), f"{state_dir}/marks", batch_id)
        new.unpersist()
        rows.unpersist()

    source = read_topic_stream(spark, base_dir, list(FEEDS), max_files_per_trigger).select(*ORDER_RECORD)
    run_available_now(source, checkpoint, foreach_batch=sink)


def open_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hours that hadn't closed after the last micro-batch, as they stand."""
    return _side_by_side(spark.read.parquet(_list_batches(f"{state_dir}/windows", spark)[-1]))


def relay_orders_stream(spark: SparkSession, base_dir: str, load_snapshots: Callable[[], DataFrame],
                        publish: dict[str, Callable[[DataFrame], None]], ledger_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Relay orders with their city's name to a topic, and unreadable records to a queue.

    ``publish["topic"]`` and ``publish["queue"]`` get ``msg_id, body`` rows, for
    instance to pass them to ``sinks.messaging``. City names come from
    ``load_snapshots()``, called for each micro-batch. The ledger notes, per
    micro-batch and destination, the ids that were published. After a stop in
    the middle of a batch only the destinations without a note are served
    again; of those, readers may see a record twice and can tell by ``msg_id``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = records.parse_orders(batch)
        messages = relay_messages(named_by_polls(good, load_snapshots()), bad).persist()
        for destination, send in publish.items():
            ledger = f"{ledger_dir.rstrip('/')}/{destination}"
            if not _noted(spark, _batch_dir(ledger, batch_id)):
                part = messages.where(F.col("destination") == destination)
                send(part.select("msg_id", "body"))
                write_batch(part.select("msg_id"), ledger, batch_id)
        messages.unpersist()
        batch.unpersist()

    source = read_topic_stream(spark, base_dir, "orders", max_files_per_trigger).select(*ORDER_RECORD)
    run_available_now(source, checkpoint, foreach_batch=sink)


def _noted(spark: SparkSession, folder: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
