"""Live alerts over restarts equal the batch jobs; encounters and ranks equal plain comparisons."""

import math
import random

from pyspark.sql import functions as F

from tests.test_timers import _in_parts
from tidemark.operators.encounters import encounters
from tidemark.operators.ranking import ranked
from tidemark.operators.running import Running
from tidemark.plans import sensors
from tidemark.streaming import alerts


def test_spikes_over_restarts(spark, small_dir, tmp_path):
    readings = sensors.readings(spark, small_dir)
    add, stream = _in_parts(spark, readings, str(tmp_path / "in"), ["arrived_at", "line_id"], 3)
    out = str(tmp_path / "out")
    for part in (1, 2, 3):
        add(part)
        alerts.spike_alerts_stream(stream(), "device", "arrived_at", "line_id", "temp", out, str(tmp_path / "ck"), before=5)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in sensors.sensor_spike_alerts(spark, small_dir, before=5).collect())
    assert got == want and len(want) > 5


def test_encounters_at_poles_date_line_and_before_1970(spark):
    rng = random.Random(3)
    places = [(0.001, 89.9999), (179.9999, 10.0), (12.5, 55.6), (-70.1, -33.4)]
    rows = []
    for _ in range(400):
        lng, lat = rng.choice(places)
        lng = (lng + rng.uniform(-0.002, 0.002) * (90000 if lat > 89 else 1) + 180) % 360 - 180
        rows.append((rng.choice("abcde"), rng.choice([0, 10 ** 12]) + rng.randrange(-3000, 3000), lng, min(90.0, lat + rng.uniform(-0.001, 0.001))))

    def metres(p, q):
        x, y, u, v = (math.radians(d) for d in (*p[2:], *q[2:]))
        return 2 * 6371000 * math.asin(min(1, math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2)))

    want: dict = {}
    for p in rows:
        for q in rows:
            if p[0] < q[0] and abs(p[1] - q[1]) <= 600 and metres(p, q) <= 100:
                want.setdefault((p[0], q[0]), []).append(max(p[1], q[1]))
    df = spark.createDataFrame(rows, "who string, ts long, lng double, lat double").select("who", "ts", F.struct("lng", "lat").alias("spot"))
    got = {(r.a, r.b): (r.meetings, r.first_met, r.last_met) for r in encounters(df, "who", "ts", "spot", 100, 600).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()} and len(got) == 10


def test_ranks_with_many_ties(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 0, 0, 1, 5])) for i in range(3000)]
    got = ranked(spark.createDataFrame(rows, "id int, n int"), ["n", "id"], [Running("sum", F.col("n"), "sum")]).collect()
    total = 0
    for place, row in enumerate(sorted(got, key=lambda r: r["rank"]), 1):
        total += row["n"]
        assert (row["rank"], row["sum"]) == (place, total)
    assert [(r["n"], r["id"]) for r in sorted(got, key=lambda r: r["rank"])] == sorted((n, i) for i, n in rows)
    assert ranked(spark.createDataFrame([], "id int, n int"), ["n", "id"]).count() == 0
