"""Watermarked sessions: boundary cases and a randomized replay."""

import random

from pyspark.sql import functions as F

from tests.session_replay import sessions as replay
from tidemark.operators.sessions import watermark_sessions

S = 1_000_000


def _run(spark, rows, gap=5 * S):
    df = spark.createDataFrame(rows, "seq long, word string, ts_us long").withColumns({
        "arrived_at": F.timestamp_micros(F.col("seq") * 1000), "ts": F.timestamp_micros("ts_us")})
    out = watermark_sessions(df, "word", ["arrived_at", "seq"], "ts", gap, 0, chunk_seconds=0.002)
    out = out.select("word", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"),
                     "row_count")
    return sorted((r.word, r.s / S, r.e / S, r.row_count) for r in out.collect())


def test_gap_equal_to_limit_merges(spark):
    got = _run(spark, [(0, "k", 0), (1, "k", 5 * S), (2, "k", 11 * S)])
    # 11 s is more than the gap after 5 s, so the third row opens a new session.
    assert [(g[1], g[2], g[3]) for g in got] == [(0.0, 10.0, 2), (11.0, 16.0, 1)]


def test_late_row_behind_watermark_is_dropped(spark):
    got = _run(spark, [(0, "k", 100 * S), (1, "j", 200 * S), (2, "k", 150 * S)])
    assert ("k", 150.0, 155.0, 1) not in got
    assert ("k", 100.0, 105.0, 1) in got


def test_random_streams_match_replay(spark):
    rnd = random.Random(5)
    rows, t = [], 0
    for i in range(400):
        t += rnd.randint(0, 4 * S)
        ts = t - (rnd.randint(0, 30 * S) if rnd.random() < 0.2 else rnd.randint(0, S))
        rows.append((i, rnd.choice(["a", "a", "a", "b", "c"]), ts))
    got = _run(spark, rows)
    want = replay([((i,), w, ts) for i, w, ts in rows], 5 * S)
    assert got == [(k, s / S, e / S, n) for k, s, e, n in want]
    assert len(got) > 20


def test_busy_key_is_added_up_before_the_replay(spark, monkeypatch):
    rnd = random.Random(6)
    rows, t = [], 0
    for i in range(6000):
        t += rnd.randint(0, S // 50) if rnd.random() < 0.998 else rnd.randint(4 * S, 12 * S)
        late = rnd.choice([1, 6, 20]) * S if rnd.random() < 0.02 else S // 2
        rows.append((i, rnd.choice("aaab"), t - rnd.randint(0, late)))
    replayed = []
    frame = type(spark.range(1))
    apply = frame.mapInPandas

    def counted(self, *args, **kwargs):
        replayed.append(self.count())
        return apply(self, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInPandas", counted)
    got = _run(spark, rows)
    assert got == [(k, s / S, e / S, n) for k, s, e, n in replay([((i,), w, ts) for i, w, ts in rows], 5 * S)]
    assert len(got) > 10 and replayed[0] < len(rows) / 10
