"""Ordered folds and value loops with functions of the caller's."""

import random

import numpy as np

from tests.oracle import assert_same
from tidemark.operators.fold import ordered_fold
from tidemark.operators.iterate import iterate_values
from tidemark.plans import orders_sql, sensors, state, streams


def test_fold_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice("xyz")) for i in range(30_000)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, i long, v string").repartition(7)
    step = lambda so_far, row: hash((so_far, row.i % 97, ord(row.v))) % 10 ** 9
    want = {}
    for k, i, v in rows:
        n, h = want.get(k, (0, 5))
        want[k] = n + 1, hash((h, i % 97, ord(v))) % 10 ** 9
    assert {r.k: (r.row_count, r.result) for r in ordered_fold(df, ["k"], ["i"], 5, step, "long").collect()} == want
    assert ordered_fold(df.limit(0), ["k"], ["i"], 5, step, "long").count() == 0


def test_callers_reducer_gives_what_the_running_form_gives(spark, small_dir):
    assert_same(state.rolling_reduce(spark, small_dir, state.sum_or_blank), small_dir, orders_sql.FOLDED_PROVINCE_STATE_SQL)


def test_smoothing_stays_between_the_extremes_and_takes_other_steps(spark, mid_dir):
    hottest = lambda so_far, r: float(max(so_far, r.temp))
    coldest = lambda so_far, r: float(min(so_far, r.temp))
    high, low = (sensors.sensor_smoothed_hourly(spark, mid_dir, seed, step).withColumnRenamed("smoothed", name)
                 for seed, step, name in ((-1e9, hottest, "high"), (1e9, coldest, "low")))
    joined = sensors.sensor_smoothed_hourly(spark, mid_dir).join(high, ["device", "window_start"]).join(
        low, ["device", "window_start"])
    assert joined.count() and joined.where("smoothed > high + 1e-9 or smoothed < low - 1e-9").count() == 0


def test_loops_of_any_length(spark):
    starts = [27, 1, 6, 97, None, 27, 1]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(starts)], "i long, n long")
    hailstone = lambda n: np.where(n % 2, 3 * n + 1, n // 2)
    got = iterate_values(df, "n", hailstone, lambda n: n != 1).orderBy("i").collect()
    assert [r.rounds for r in got] == [111, 3, 8, 118, 0, 111, 3]
    assert [r.result for r in got] == [1, 1, 1, 1, None, 1, 1]
    long = iterate_values(df.where("i = 1"), "n", lambda n: n + 1, lambda n: n < 200_000).first()
    assert (long.result, long.rounds) == (200_000, 199_999)


def test_queue_of_values_with_the_callers_loop(spark, small_dir):
    halved = streams.iterate_until(spark, small_dir, lambda n: n // 2, lambda n: n > 3)
    assert halved.where("start_value is not null and (result > 3 or rounds < 1)").count() == 0
