"""Streaming jobs over replayed logs and folders, with exactly-once outputs.

Every sink write is keyed by the micro-batch id: a batch replayed after a
crash overwrites its own earlier output instead of adding to it, so the
union of outputs equals one uninterrupted run.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.functions.formatting import money_total, money_total_text
from tidemark.operators import records
from tidemark.operators.delivery import GENERATED_ID_PREFIX
from tidemark.sources.broker import read_topic_stream
from tidemark.sources.tables import read_table_stream

ORDER_RECORD = ["msg_id", "topic", "kafka_ts", "payload"]


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch replaces its own files."""
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


# ---------------------------------------------------------------- orders

def parse_orders_stream(spark: SparkSession, base_dir: str, out_dir: str, quarantine_dir: str,
                        checkpoint: str, topic: str = "orders",
                        max_files_per_trigger: int | None = None) -> None:
    """Read the topic from its earliest offset, parse, and split out the quarantine.

    Copies of a record are dropped by streaming de-duplication on msg_id,
    whose state is checkpointed with the offsets.
    """
    recs = read_topic_stream(spark, base_dir, topic, max_files_per_trigger).select(*ORDER_RECORD)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = records.parse_orders(batch)
        write_batch(good, out_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    from tidemark.streaming.runner import run_available_now
    run_available_now(recs, checkpoint, foreach_batch=sink)


def province_totals_stream(spark: SparkSession, base_dir: str, checkpoint: str, upsert) -> None:
    """Running money per province, each changed total upserted after every batch.

    ``upsert(batch_df)`` receives (field, total_text) rows of the provinces
    whose totals changed; writing the same totals twice is harmless, so a
    replayed batch cannot double count.
    """
    recs = read_topic_stream(spark, base_dir, "orders").select(*ORDER_RECORD)
    good, _ = records.parse_orders(recs)
    totals = good.groupBy("province_code").agg(money_total_text(F.col("money")).alias("total_text"))
    shaped = totals.select(F.col("province_code").cast("string").alias("field"),
                           "total_text")
    from tidemark.streaming.runner import run_available_now
    run_available_now(shaped, checkpoint, foreach_batch=lambda b, _i: upsert(b), output_mode="update")


# ---------------------------------------------------------------- files and queues

def directory_lines_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str) -> None:
    """Read the inbox's line records once as a bounded stream; processed files are in the checkpoint."""
    src = read_table_stream(spark, base_dir, "text_lines")
    from tidemark.streaming.runner import run_available_now
    run_available_now(src.select("file_path", "line_no", "line"), checkpoint, sink_path=out_dir)


def text_files_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str) -> None:
    """Read every text file of a folder once, as (file_path, line_no, line) rows.

    Each file is read whole and split on ``\\n`` only, so carriage returns and
    empty lines survive; processed files are recorded in the checkpoint and
    are not read again after a restart.
    """
    from tidemark.sources.files import split_file_lines
    src = spark.readStream.text(folder, wholetext=True)
    lines = split_file_lines(src.withColumn("file_path", F.input_file_name()))
    from tidemark.streaming.runner import run_available_now
    run_available_now(lines, checkpoint, sink_path=out_dir)


def _first_delivery(key, pdfs, state: GroupState):
    first = None
    for pdf in pdfs:
        least = pdf.sort_values(["received_at", "delivery_id"]).head(1)
        first = least if first is None else pd.concat([first, least]).sort_values(
            ["received_at", "delivery_id"]).head(1)
    if first is not None and not state.exists:
        state.update((True,))
        yield first


def queue_ingest_stream(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep each queue message once, by correlation id, across restarts.

    Of an id's deliveries in the micro-batch that first holds it, the earliest
    stays; later ones find the id in the checkpointed state. Messages without
    an id can't be matched; each stays and gets an id. Rows are written before
    the batch is committed, which is what acknowledges it.
    """
    from tidemark.session import ship_package
    from tidemark.streaming.runner import run_available_now
    ship_package(spark)
    named = source.select("delivery_id", "received_at", F.coalesce(
        "correlation_id", F.concat(F.lit(GENERATED_ID_PREFIX), F.col("delivery_id").cast("string")))
        .alias("correlation_id"), "body")
    kept = named.groupBy("correlation_id").applyInPandasWithState(
        _first_delivery, named.schema, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    run_available_now(kept, checkpoint, sink_path=out_dir)


def publish_topic_stream(spark: SparkSession, base_dir: str, publish, checkpoint: str,
                         topic: str = "orders") -> None:
    """Hand every record's payload on, unchanged, to another topic or a queue.

    ``publish(batch)`` gets ``msg_id, value`` rows per micro-batch, for
    instance to pass them to ``sinks.messaging``. After a stop the next run
    goes on behind the last batch that was published whole. A batch cut short
    is published again, so readers see a record at least once and can tell
    copies by ``msg_id``.
    """
    from tidemark.streaming.runner import run_available_now
    values = read_topic_stream(spark, base_dir, topic).select("msg_id", F.col("payload").alias("value"))
    run_available_now(values, checkpoint, foreach_batch=lambda batch, _id: publish(batch))


def _list_batches(root: str, spark: SparkSession | None = None) -> list[str]:
    """Completed per-batch folders under ``root``, oldest first.

    Listed through Hadoop's FileSystem API, so shared folders on HDFS or
    object stores work as well as local ones. A folder counts once its
    ``_SUCCESS`` marker exists, i.e. once its write committed.
    """
    spark = spark or SparkSession.getActiveSession()
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


# ---------------------------------------------------------------- recoverable counting

LINE_COUNT_STATE = "count long"
LINE_COUNT_OUT = "line_id long, line string, running_count long"


def _count_lines(key, pdfs, state: GroupState):
    total = state.get[0] if state.exists else 0
    parts = [p for p in pdfs]
    pdf = pd.concat(parts).sort_values("line_id") if parts else pd.DataFrame({"line_id": [], "line": []})
    counts = range(total + 1, total + 1 + len(pdf))
    state.update((total + len(pdf),))
    yield pd.DataFrame({"line_id": pdf["line_id"].astype("int64").to_numpy(),
                        "line": pdf["line"].to_numpy(),
                        "running_count": pd.Series(list(counts), dtype="int64").to_numpy()})


def line_count_stream(spark: SparkSession, source: DataFrame, out_dir: str, dead_dir: str,
                      checkpoint: str) -> None:
    """Running count per exact line, one output row per line, surviving restarts.

    The per-line count is keyed state in the checkpoint; lines starting with
    ``bug`` are routed to the dead-letter output instead of being counted.
    Within a batch a line's rows are counted in line_id order.
    """
    from tidemark.session import ship_package
    ship_package(spark)
    poison = F.col("line").startswith("bug")
    counted = source.filter(~poison).select("line_id", "line").groupBy("line").applyInPandasWithState(
        _count_lines, LINE_COUNT_OUT, LINE_COUNT_STATE, "append", GroupStateTimeout.NoTimeout)

    from tidemark.streaming.runner import run_available_now
    run_available_now(counted, checkpoint + "/counts", sink_path=out_dir)
    run_available_now(source.filter(poison).select("line_id", "line"), checkpoint + "/dead", sink_path=dead_dir)


# ---------------------------------------------------------------- native streaming windows

def windowed_counts_stream(stream: DataFrame, key: str, ts: str, size: str, delay: str,
                           out_dir: str, checkpoint: str, slide: str | None = None,
                          money: str | None = None) -> None:
    """Rows per key and event-time window, each window written once when it closes.

    With ``money``, the exact sum of that column is written as ``money_total``.

    Spark keeps one state row per open (key, window) and emits it in append
    mode once the watermark (greatest event time seen minus ``delay``) passes
    the window end; rows for windows already closed are dropped.
    """
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    sums = [] if money is None else [money_total(F.col(money)).alias("money_total")]
    counts = (stream.withWatermark(ts, delay).groupBy(F.col(key), win.alias("w"))
              .agg(F.count(F.lit(1)).alias("row_count"), *sums)
              .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count",
                      *(["money_total"] if sums else [])))
    from tidemark.streaming.runner import run_available_now
    run_available_now(counts, checkpoint, sink_path=out_dir)


def window_join_stream(left: DataFrame, right: DataFrame, key: str, ts: str, size: str, delay: str,
                       out_dir: str, checkpoint: str, how: str = "inner") -> None:
    """All pairs of rows with equal key in the same event-time window, across micro-batches.

    With ``how="leftOuter"`` a left row without a partner is written once the
    watermark has closed its window. Columns of the two sides other than
    ``key`` and ``ts`` must have different names.
    """
    from tidemark.streaming.runner import run_available_now
    left, right = (side.withWatermark(ts, delay).withColumn("w", F.window(ts, size)).drop(ts)
                   for side in (left, right))
    pairs = left.join(right, [key, "w"], how)
    run_available_now(pairs.withColumn("window_start", F.col("w.start")).drop("w"), checkpoint, sink_path=out_dir)


def global_totals_stream(stream: DataFrame, key: str, checkpoint: str, every: str = "2 seconds",
                         query_name: str = "global_totals"):
    """One endless window per key, its total re-emitted every ``every`` of wall clock.

    Runs in complete mode into an in-memory table named ``query_name``; the
    caller stops the returned query.
    """
    totals = stream.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (totals.writeStream.outputMode("complete").format("memory").queryName(query_name)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())


# ---------------------------------------------------------------- lateness with a side output

def _latest_state(spark: SparkSession, state_dir: str, before_batch: int):
    """The watermark input (greatest event time) stored by the last batch before ``before_batch``."""
    done = [p for p in _list_batches(state_dir, spark)
            if int(os.path.basename(p)[len("batch="):]) < before_batch]
    if not done:
        return None
    return spark.read.parquet(done[-1]).first()["max_ts"]


def lateness_stream(spark: SparkSession, source: DataFrame, main_dir: str, late_dir: str, state_dir: str,
                    checkpoint: str, size_us: int = 10_000_000, lateness_us: int = 1_000_000) -> None:
    """Classify word rows per micro-batch, exactly as one ordered pass would.

    Each batch starts from the greatest event time of all earlier batches,
    stored under its batch id (so a replayed batch reads the same value), and
    classifies its own rows in arrival order. A line that comes again, in the
    same or a later batch, is left out. On-time and accepted rows go to
    the main output, too-late rows to the late side output.
    """
    from tidemark.plans.words import classify_lateness

    def sink(batch: DataFrame, batch_id: int) -> None:
        good, _ = records.parse_words(batch)
        good = good.where(F.col("ts").isNotNull())
        words = good.select("line_id", "arrived_at", "word", "ts")
        carried = _latest_state(spark, state_dir, batch_id)
        rows = words.withColumn("_carried", F.lit(False))
        if carried is not None:
            seed = spark.createDataFrame([(-1, None, None, carried)], words.schema) \
                .withColumn("arrived_at", F.lit("0001-01-01 00:00:00").cast("timestamp")) \
                .withColumn("_carried", F.lit(True))
            rows = rows.unionByName(seed)
        classed = classify_lateness(rows, size_us, lateness_us).filter(~F.col("_carried")).persist()
        write_batch(classed.filter(F.col("class") != "too_late")
                    .select("line_id", "word", "ts", "window_start", "class"), main_dir, batch_id)
        write_batch(classed.filter(F.col("class") == "too_late")
                    .select("line_id", "word", "ts", "arrived_at", "window_start"), late_dir, batch_id)
        top = words.agg(F.max("ts").alias("m")).first()["m"]
        newest = max([t for t in (carried, top) if t is not None], default=None)
        state = spark.createDataFrame([(newest,)], "max_ts timestamp")
        write_batch(state, state_dir, batch_id)
        classed.unpersist()

    from tidemark.streaming.runner import run_available_now
    run_available_now(source.dropDuplicates(["line_id"]), checkpoint, foreach_batch=sink)


# ---------------------------------------------------------------- refreshing lookup

def refreshing_lookup_stream(spark: SparkSession, base_dir: str, load_snapshots, out_dir: str,
                             checkpoint: str, topic: str = "orders") -> None:
    """City names for streamed orders from a lookup map replaced whole at each poll.

    ``load_snapshots()`` returns every poll stored so far as (snapshot_id,
    polled_at, field, value) rows; it is called again for every micro-batch,
    so new polls take effect as they land. Polls are immutable versions and
    each order picks the one in force at its producer time, so a replayed
    batch resolves to the same names.
    """
    from tidemark.operators import lookup

    recs = read_topic_stream(spark, base_dir, topic).select(*ORDER_RECORD)

    def sink(batch: DataFrame, batch_id: int) -> None:
        good, _ = records.parse_orders(batch)
        entries = load_snapshots().filter(F.col("field").isNotNull())
        polls = entries.select("snapshot_id", "polled_at").distinct()
        span = lookup.poll_span(polls, "polled_at")
        versioned = lookup.as_of_version(good.select("msg_id", "kafka_ts", "city_code"), "kafka_ts",
                                         lookup.snapshot_intervals(polls, "snapshot_id", "polled_at", span),
                                         "snapshot_id", span)
        names = entries.select(F.col("snapshot_id").alias("_sid"), F.col("field").alias("_lk"),
                               F.col("value").alias("city_name"))
        named = versioned.withColumns({"_sid": F.col("snapshot_id"), "_lk": F.col("city_code").cast("string")}) \
            .join(names, on=["_sid", "_lk"], how="left")
        write_batch(named.select("msg_id", "city_code", "snapshot_id", "city_name"), out_dir, batch_id)

    from tidemark.streaming.runner import run_available_now
    run_available_now(recs, checkpoint, foreach_batch=sink)


# ---------------------------------------------------------------- per-row keyed state in streams

TOTALS_STATE = "count long, total string"


def _running_totals(order_col: str, key_col: str, value_col: str):
    from decimal import Decimal

    def update(key, pdfs, state: GroupState):
        count, total = (state.get[0], Decimal(state.get[1])) if state.exists else (0, Decimal(0))
        parts = list(pdfs)
        if not parts:
            return
        pdf = pd.concat(parts).sort_values(order_col)
        counts, totals = [], []
        for v in pdf[value_col]:
            count += 1
            if v is not None and not pd.isna(v):
                total += Decimal(repr(float(v)))
            counts.append(count)
            totals.append(float(total))
        state.update((count, str(total)))
        yield pd.DataFrame({order_col: pdf[order_col].astype("int64").to_numpy(),
                            key_col: pdf[key_col].to_numpy(),
                            "running_count": pd.Series(counts, dtype="int64").to_numpy(),
                            "running_total": pd.Series(totals, dtype="float64").to_numpy()})
    return update


def running_totals_stream(spark: SparkSession, source: DataFrame, key_col: str, order_col: str,
                          value_col: str, out_dir: str, checkpoint: str) -> None:
    """One output row per input row: the key's running count and exact running sum.

    The per-key (count, total) is keyed state kept in the checkpoint; within
    a micro-batch a key's rows are folded in ``order_col`` order, so the
    output equals one ordered pass when batches follow that order. Nulls add
    nothing to the sum.
    """
    from tidemark.session import ship_package
    ship_package(spark)
    key_type = source.schema[key_col].dataType.simpleString()
    out_schema = f"{order_col} long, {key_col} {key_type}, running_count long, running_total double"
    folded = source.select(order_col, key_col, value_col).groupBy(key_col).applyInPandasWithState(
        _running_totals(order_col, key_col, value_col), out_schema, TOTALS_STATE, "append",
        GroupStateTimeout.NoTimeout)
    from tidemark.streaming.runner import run_available_now
    run_available_now(folded, checkpoint, sink_path=out_dir)


def order_stream(spark: SparkSession, base_dir: str, topic: str = "orders") -> DataFrame:
    """Parsed orders of a topic as a stream, one per msg_id, quarantine excluded."""
    recs = read_topic_stream(spark, base_dir, topic).select(*ORDER_RECORD)
    good, _ = records.parse_orders(recs)
    return good
