"""Polling and queue stream sources, the sequence source and feedback loops."""

from pyspark.sql import functions as F

from tidemark.operators.iterate import iterate
from tidemark.sources import polling
from tidemark.sources.sequence import sequence
from tidemark.streaming.runner import run_available_now


def test_iterate_counts_down_to_zero(spark):
    df = sequence(spark, 0, 30).withColumnRenamed("value", "v")
    out = iterate(df, lambda d: d.withColumn("v", F.col("v") - 1), lambda: F.col("v") <= 0, max_rounds=40,
                  checkpoint_every=5)
    values = sorted(r.v for r in out.collect())
    assert values == [-1] + [0] * 30


def test_kv_poll_source_emits_a_whole_poll(spark, tmp_path):
    polling.register(spark)
    stream = (spark.readStream.format("kv_poll").option("client", "tests.poll_fakes:make_hash")
              .option("hash", "city").load())
    q = stream.writeStream.format("memory").queryName("kvpoll").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "ck")).start()
    q.awaitTermination(60)
    rows = spark.sql("SELECT * FROM kvpoll").collect()
    assert sorted((r.field, r.value) for r in rows) == [("11000", "Mingze"), ("11001", " 林 ")]


def test_kv_poll_goes_on_after_a_restart(spark, tmp_path):
    polling.register(spark)
    for _ in range(3):
        stream = (spark.readStream.format("kv_poll").option("client", "tests.poll_fakes:make_hash")
                  .option("hash", "city").option("interval_s", "0.1").load())
        run_available_now(stream, str(tmp_path / "ck"), sink_path=str(tmp_path / "out"))
    polls = spark.read.parquet(str(tmp_path / "out")).groupBy("snapshot_id").count().collect()
    assert len(polls) == 3 and {r["count"] for r in polls} == {2}


def test_queue_source_acknowledges_after_commit(spark, tmp_path):
    polling.register(spark)
    stream = (spark.readStream.format("queue").option("client", "tests.poll_fakes:make_queue")
              .option("queue", "orders").load())
    q = stream.writeStream.format("memory").queryName("queuein").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "ck")).start()
    q.awaitTermination(60)
    rows = spark.sql("SELECT * FROM queuein").collect()
    assert sorted(r.delivery_id for r in rows) == [0, 1, 2]
