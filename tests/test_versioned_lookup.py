"""Picking the poll in force at a row's time."""

from pyspark.sql import functions as F

from tidemark.operators import lookup


def test_poll_choice_edges(spark):
    # Poll times and order times are made up for the test.
    polls = spark.createDataFrame([(1, 100), (3, 200), (2, 200), (4, 90000)], "snapshot_id long, t long") \
        .withColumn("polled_at", F.timestamp_seconds("t"))
    rows = spark.createDataFrame([(10, 50), (11, 100), (12, 150), (13, 200), (14, 89999), (15, 95000)],
                                 "msg_id long, t long").withColumn("kafka_ts", F.timestamp_seconds("t"))
    span = lookup.poll_span(polls, "polled_at")
    intervals = lookup.snapshot_intervals(polls.select("snapshot_id", "polled_at"), "snapshot_id", "polled_at", span)
    got = {r.msg_id: r.snapshot_id for r in lookup.as_of_version(rows, "kafka_ts", intervals, "snapshot_id", span).collect()}
    assert got == {10: 1, 11: 1, 12: 1, 13: 3, 14: 3, 15: 4}


def test_no_polls_gives_no_version(spark):
    polls = spark.createDataFrame([], "snapshot_id long, polled_at timestamp")
    rows = spark.createDataFrame([(1, 5)], "msg_id long, t long").withColumn("kafka_ts", F.timestamp_seconds("t"))
    span = lookup.poll_span(polls, "polled_at")
    intervals = lookup.snapshot_intervals(polls, "snapshot_id", "polled_at", span)
    out = lookup.as_of_version(rows, "kafka_ts", intervals, "snapshot_id", span).collect()
    assert [(r.msg_id, r.snapshot_id) for r in out] == [(1, None)]
