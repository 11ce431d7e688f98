"""Small hand-built cases with known answers, one per operator family."""

from pyspark.sql import functions as F

from tidemark.operators import joins, windows
from tidemark.operators.running import Running, running, running_tail
from tidemark.plans.words import classify_lateness, kept_sliding, kept_tumbling

S = 1_000_000


def _stream(spark, times_s, key="k", values=None):
    rows = [(i, key, int(t * S), None if values is None else values[i]) for i, t in enumerate(times_s)]
    return spark.createDataFrame(rows, "line_id long, word string, ts_us long, temp int").withColumns({
        "arrived_at": F.timestamp_micros(F.col("line_id") * S), "ts": F.timestamp_micros("ts_us")})


def test_keyed_state_running_values(spark):
    df = spark.createDataFrame([(i, k, 1) for i, k in enumerate("AAABB")], "seq long, key string, value long")
    out = running(df, ["key"], ["seq"], F.col("seq"), [Running("total", F.col("value"), "sum")]).orderBy("seq")
    assert [(r.key, r.total) for r in out.collect()] == [("A", 1), ("A", 2), ("A", 3), ("B", 1), ("B", 2)]
    tails = running_tail(df, ["key"], ["seq"], F.col("seq"), F.col("key"), 8, "t").orderBy("seq")
    text = [r.key + ":" + "".join(x + ">" for x in reversed(r.t)) for r in tails.collect()]
    assert text == ["A:A>", "A:A>A>", "A:A>A>A>", "B:B>", "B:B>B>"]


def test_count_window_emits_full_windows_only(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate("AAABB")], "line_id long, word string")
    out = windows.count_windows(df, ["word"], ["line_id"], 2, F.col("line_id"))
    assert sorted((r.word, r.row_count) for r in out.collect()) == [("A", 2), ("B", 2)]


def test_window_join_fixture(spark):
    left = [10000005000, 10000005400, 10000007990, 10000011500, 10000010000, 10000010800]
    right = [("a", "杭州", 10000005000), ("b", "北京", 10000011500)]
    rows = [(i, "b", k, v, ts, i) for i, (k, v, ts) in enumerate(right)]
    rows += [(10 + i, "a", "a", "1", ts, 10 + i) for i, ts in enumerate(left)]
    df = spark.createDataFrame(rows, "row_id long, side string, key string, value string, ts_ms long, seq long") \
        .withColumns({"arrived_at": F.timestamp_micros(F.col("seq") * S), "ts": F.timestamp_millis("ts_ms")})
    kept = joins.keep_open_windows(df, "side", ["a", "b"], ["arrived_at", "row_id"], "ts", 10 * S, S)

    def side(name):
        return kept.filter(F.col("side") == name).select(
            "key", "window_start", F.col("row_id").alias(f"{name}_id"), F.col("value").alias(f"{name}_v"))
    assert joins.window_join(side("a"), side("b"), "key").count() == 3
    assert joins.window_join(side("a"), side("b"), "key", "left").count() == 6
    groups = joins.cogroup_lists(kept, "key", "side", ["a", "b"], "value", ["arrived_at", "row_id"])
    assert sorted((r.a_count, r.b_count) for r in groups.collect()) == [(0, 1), (3, 0), (3, 1)]


def test_lateness_classes_fixture(spark):
    times = [100, 99, 98, 97, 96, 95, 106, 105, 104, 103, 102, 101, 112, 111, 110, 109, 108, 107]
    out = classify_lateness(_stream(spark, times), 10 * S, S).orderBy("line_id").collect()
    classes = [r["class"] for r in out]
    assert classes == ["on_time"] + ["accepted"] * 5 + ["on_time"] * 9 + ["too_late"] * 3


def test_sliding_window_membership(spark):
    kept = kept_sliding(_stream(spark, [5]), 4 * S, 2 * S)
    assert sorted(r.window_start.timestamp() for r in kept.collect()) == [2.0, 4.0]


def test_early_panes_with_and_without_purge(spark):
    kept = kept_tumbling(_stream(spark, [0, 1, 3]), 4 * S)
    cum = windows.early_panes(kept, ["word"], "ts", 4 * S, 2 * S)
    assert sorted((r.tick.timestamp(), r._count) for r in cum.collect()) == [(2.0, 2), (4.0, 3)]
    purged = windows.early_panes(kept, ["word"], "ts", 4 * S, 2 * S, purge=True)
    assert sorted((r.tick.timestamp(), r._count) for r in purged.collect()) == [(2.0, 2), (4.0, 1)]


def test_fire_every_fourth_row(spark):
    kept = kept_tumbling(_stream(spark, [0.1 * i for i in range(9)]), 3 * S)
    fired = windows.fire_every_n(kept, ["word"], ["arrived_at", "line_id"], 4)
    assert sorted(r.cumulative_count for r in fired.collect()) == [4, 8]


def test_threshold_alert_on_second_hot_reading(spark):
    kept = kept_tumbling(_stream(spark, [0, 1, 2, 3, 4], values=[51, 50, 60, 45, 70]), 10 * S)
    alerts = windows.threshold_alerts(kept, ["word"], ["arrived_at", "line_id"], F.col("temp") > 50, 2)
    assert [(r.alert_index, r.line_id, r.buffered_rows) for r in alerts.collect()] == [(1, 2, 3)]


def test_keep_last_second_is_strict(spark):
    kept = kept_tumbling(_stream(spark, [0, 2, 2.5, 3]), 4 * S)
    left = windows.keep_last_duration(kept, ["word"], "ts", S)
    assert sorted(r.ts_us / S for r in left.collect()) == [2.5, 3.0]
