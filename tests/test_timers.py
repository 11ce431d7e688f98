"""Alerts and windows that the clock closes, on recorded and on live input."""

import time
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import sensors, words
from tidemark.streaming import timers


def _in_parts(spark, rows, folder, order, parts):
    """Write rows as files in the order of ``order``, and return a stream of the first ``n`` of them."""
    ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order))).persist()
    rows.limit(0).write.mode("append").parquet(folder)

    def add(part):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return add, lambda: spark.readStream.schema(rows.schema).parquet(folder)


def test_silences_of_recorded_readings_over_restarts(spark, small_dir, tmp_path):
    readings = sensors.readings(spark, small_dir).select("line_id", "device", "arrived_at")
    add, stream = _in_parts(spark, readings, str(tmp_path / "in"), ["arrived_at", "line_id"], 3)
    out = str(tmp_path / "out")
    for part in (1, 2, 3):
        add(part)
        timers.silence_alerts_stream(stream(), "device", "arrived_at", out, str(tmp_path / "ck"), clock="EventTime")
    got = {tuple(r) for r in timers.read_silences(spark, out, "device").collect()}
    want = {tuple(r) for r in sensors.sensor_silence_alerts(spark, small_dir).collect()}
    last = readings.agg(F.max("arrived_at")).first()[0]
    assert {r for r in want if r[3] is not None} == {r for r in got if r[3] is not None}
    assert {r for r in want if r[2] < last - timedelta(seconds=1)} <= got <= want


def test_alert_comes_while_the_key_is_silent(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")

    def send():
        now = datetime.now(timezone.utc)
        spark.createDataFrame([("d", now)], "device string, at timestamp").write.mode("append").parquet(folder)

    def wait_for(test):
        end = time.monotonic() + 60
        while time.monotonic() < end:
            try:
                rows = timers.read_silences(spark, out, "device").collect()
            except AnalysisException:                       # nothing written yet
                rows = []
            if test(rows):
                return rows
            time.sleep(0.3)
        raise AssertionError("nothing came in time")

    send()
    live = spark.readStream.schema("device string, at timestamp").parquet(folder)
    query = timers.silence_alerts_stream(live, "device", "at", out, str(tmp_path / "ck"), silence_s=2, every="200 milliseconds")
    try:
        alert = wait_for(lambda rows: len(rows) == 1)[0]
        assert alert.resumed_at is None and alert.silent_at == alert.last_seen + timedelta(seconds=2)
        send()
        back = wait_for(lambda rows: any(r.resumed_at for r in rows))
        assert [r.last_seen for r in back if r.resumed_at] == [alert.last_seen]
    finally:
        query.stop()


def test_clock_closes_windows_of_idle_words(spark, small_dir, tmp_path):
    rows = words.words(spark, small_dir).select("line_id", "word", "arrived_at")
    add, stream = _in_parts(spark, rows, str(tmp_path / "in"), ["arrived_at", "line_id"], 2)
    out = str(tmp_path / "out")
    for part in (1, 2):
        add(part)
        timers.clock_windows_stream(stream(), "word", "arrived_at", 5, out, str(tmp_path / "ck"), clock="EventTime", grace_s=0)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = {tuple(r) for r in words.emit_on_clock(spark, small_dir).collect()}
    last = max(r[2] for r in want)
    assert len(got) == len(set(got)) and set(got) <= want
    assert {r for r in want - set(got)} <= {r for r in want if r[2] == last}
