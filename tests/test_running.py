"""Chunked running aggregates equal a plain per-key scan, for any chunking."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import running as R
from tidemark.operators.running import Running, running, running_tail
from tidemark.plans import state


def _brute(rows, kinds):
    out = {}
    by_key = {}
    for seq, key, v in sorted(rows, key=lambda r: r[0]):
        by_key.setdefault(key, []).append((seq, v))
    for key, items in by_key.items():
        seen = []
        for seq, v in items:
            seen.append(v)
            nn = [x for x in seen if x is not None]
            res = {}
            for name, kind in kinds.items():
                if kind == "sum":
                    res[name] = sum(nn) if nn else None
                elif kind == "count":
                    res[name] = len(nn)
                elif kind == "max":
                    res[name] = max(nn) if nn else None
                elif kind == "min":
                    res[name] = min(nn) if nn else None
                elif kind == "last":
                    res[name] = nn[-1] if nn else None
                elif kind == "first":
                    res[name] = seen[0]
                elif kind == "first_nonnull":
                    res[name] = nn[0] if nn else None
            out[seq] = res
    return out


KINDS = {"s": "sum", "c": "count", "mx": "max", "mn": "min", "l": "last", "f": "first", "fn": "first_nonnull"}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60),
       st.integers(1, 7))
def test_running_matches_brute_force(spark, rows, chunk_size):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v long")
    specs = [Running(n, F.col("v"), k) for n, k in KINDS.items()]
    got = running(df, ["key"], ["seq"], F.floor(F.col("seq") / chunk_size), specs).toPandas()
    want = _brute(data, KINDS)
    assert len(got) == len(data)
    for r in got.itertuples():
        for name in KINDS:
            value = getattr(r, name)
            value = None if pd.isna(value) else int(value)
            assert value == want[r.seq][name], (name, r.seq)


@pytest.mark.parametrize("include_current", [True, False])
def test_keys_left_whole_give_the_same(spark, monkeypatch, include_current):
    monkeypatch.setattr(R, "WHOLE_ROWS", 9)
    rnd = random.Random(5)
    keys = [*"aab", *map(str, range(30)), None]              # two busy keys, many small ones, none at all
    data = [(i, rnd.choice(keys + ["a"] * 15), rnd.choice([None, *range(9)])) for i in range(300)]
    df = spark.createDataFrame([*data, (None, "a", 1), (None, "7", 1)], "seq long, key string, v long")
    specs = [Running(n, F.col("v"), k) for n, k in KINDS.items()]
    whole, cut = (sorted(map(tuple, running(df, ["key"], ["seq"], F.floor(F.col("seq") / 20), specs, include_current, many).collect()))
                  for many in (True, False))
    assert repr(whole) == repr(cut)
    assert len(whole) == sum(k is not None for _, k, _ in data)


def test_small_keys_need_one_scan_and_no_totals(spark, small_dir):
    counted = state.map_state_count(spark, small_dir)
    counted.collect()
    plan = counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Scan parquet") == 1
    assert "Join" not in plan
    dealt = next(line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line)
    assert "city_code" in dealt                              # by the columns themselves, not by copies of them


def test_exclusive_running_max_is_strictly_earlier(spark):
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate([5, 3, 9, 1, 9, 2])], "seq long, key string, v long")
    got = running(df, ["key"], ["seq"], F.floor(F.col("seq") / 2), [Running("m", F.col("v"), "max")],
                  include_current=False).orderBy("seq").toPandas()
    assert [None if pd.isna(x) else int(x) for x in got["m"]] == [None, 5, 5, 9, 9, 9]


def test_running_tail_keeps_newest_n_across_chunks(spark):
    rnd = random.Random(3)
    data = [(i, rnd.choice("xy"), str(rnd.randint(0, 99))) for i in range(80)]
    df = spark.createDataFrame(data, "seq long, key string, v string")
    got = running_tail(df, ["key"], ["seq"], F.floor(F.col("seq") / 3), F.col("v"), 4, "tail").toPandas()
    hist = {}
    want = {}
    for seq, key, v in data:
        hist.setdefault(key, []).append(v)
        want[seq] = hist[key][-4:]
    for r in got.itertuples():
        assert list(r.tail) == want[r.seq]
