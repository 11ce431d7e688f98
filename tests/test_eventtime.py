"""Window-closing decisions from the crossing table equal a per-row watermark scan."""

import random

from pyspark.sql import functions as F

from tidemark.operators import eventtime
from tidemark.operators.windows import tumbling


def test_mark_closed_matches_scan(spark):
    rnd = random.Random(11)
    rows, t = [], 0
    for i in range(300):
        t += rnd.randint(0, 3_000_000)
        late = rnd.random() < 0.3
        ts = t - (rnd.randint(0, 20_000_000) if late else rnd.randint(0, 500_000))
        rows.append((i, ts))
    df = spark.createDataFrame(rows, "seq long, ts_us long").withColumn("ts", F.timestamp_micros("ts_us"))
    size = 5_000_000
    assigned = tumbling(df, "ts", size)
    got = eventtime.mark_closed(assigned, F.col("_we"), ["seq"], df.select("seq", "ts"),
                                F.unix_micros(F.col("ts")), delay_us=1_000_000, step_us=size)
    flags = {r.seq: r._closed for r in got.select("seq", "_closed").collect()}
    wm = None
    for seq, ts in rows:
        end = (ts // size) * size + size
        assert flags[seq] == (wm is not None and wm >= end - 1000), seq
        wm = ts - 1_000_000 if wm is None else max(wm, ts - 1_000_000)


def test_running_watermark_never_moves_back(spark):
    rows = [(i, v * 1_000_000) for i, v in enumerate([10, 4, 12, 11, 30, 2, 31])]
    df = spark.createDataFrame(rows, "seq long, us long").withColumns(
        {"arrived_at": F.timestamp_micros(F.col("seq") * 1_000_000), "ts": F.timestamp_micros("us")})
    out = eventtime.running_watermark(df, ["arrived_at", "seq"], "ts", 0, chunk_seconds=2).orderBy("seq")
    after = [r.wm_after for r in out.collect()]
    before = [r.wm_before for r in out.collect()]
    assert after == sorted(after)
    assert before[0] is None and before[1:] == after[:-1]
