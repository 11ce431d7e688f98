"""Event time, watermarks and lateness, computed exactly from arrival order.

A stream's watermark after a row is the greatest event time over that row
and every earlier row (in arrival order, across all keys), minus a delay; it
never moves back. Two forms are provided:

* ``running_watermark`` gives the watermark before or after every row, as a
  global running maximum (see ``running``: chunks of arrival time, so no
  task holds more than one chunk).
* ``mark_closed`` answers only "had the watermark already reached this
  row's window end minus 1 ms when the row arrived?". That needs, per grid
  point of window ends, the first arrival at which the watermark crossed it:
  a small table of one row per window index, built with a map-side
  aggregate and a suffix minimum, then joined back. The rows themselves are
  never sorted or shuffled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_MS, floor_div
from tidemark.operators.running import Running, running, time_chunk

INDEX_BLOCK = 4096


def arrival(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def running_watermark(df: DataFrame, arrival_cols: Sequence[str], ts: str, delay_us: int = 0,
                      before: str | None = "wm_before", after: str | None = "wm_after",
                      chunk_seconds: float = 3600.0) -> DataFrame:
    """Add the watermark before and/or after each row, in arrival order.

    ``before`` covers strictly earlier rows (null for the first row);
    ``after`` includes the row itself. The first arrival column must be a
    timestamp; it also defines the chunks.
    """
    specs = []
    ts_us = F.unix_micros(F.col(ts))
    if before:
        specs.append(("_wmb", False))
    if after:
        specs.append(("_wma", True))
    out = df
    for name, inclusive in specs:
        out = running(out, [], list(arrival_cols), time_chunk(arrival_cols[0], chunk_seconds),
                      [Running(name, ts_us, "max")], include_current=inclusive)
    cols = {}
    if before:
        cols[before] = F.timestamp_micros(F.col("_wmb") - F.lit(delay_us))
    if after:
        cols[after] = F.timestamp_micros(F.col("_wma") - F.lit(delay_us))
    return out.withColumns(cols).drop(*[n for n, _ in specs])


def crossing_index(ts_us: Column, delay_us: int, step_us: int, shift_us: int = 0) -> Column:
    """Largest grid index k whose threshold k*step - 1 ms + shift is reached by ts - delay."""
    return floor_div(ts_us - F.lit(delay_us + shift_us) + F.lit(MICROS_PER_MS), step_us)


def first_crossings(events: DataFrame, arrival_cols: Sequence[str], ts_us: Column,
                    query_index: DataFrame | None, delay_us: int, step_us: int,
                    shift_us: int = 0, asked: Column | None = None) -> DataFrame:
    """For each queried grid index k: the first arrival at which the watermark
    reached ``k * step - 1 ms + shift`` (null if it never did).

    Queried indexes come from ``query_index`` (column ``_idx``) or, when the
    rows are their own events, from the ``asked`` expression evaluated on
    ``events`` in the same pass. The result has ``_idx, _first``.
    """
    arr = arrival(arrival_cols)
    reached = crossing_index(ts_us, delay_us, step_us, shift_us)
    if asked is not None:
        both = F.array(F.struct(reached.alias("_idx"), arr.alias("_m")),
                       F.struct(asked.alias("_idx"), F.lit(None).cast(events.select(arr).schema[0].dataType).alias("_m")))
        grid = events.select(F.explode(both).alias("_g")).select("_g._idx", "_g._m")
    else:
        got = events.select(reached.alias("_idx"), arr.alias("_m"))
        grid = got.unionByName(query_index.select("_idx").withColumn(
            "_m", F.lit(None).cast(got.schema["_m"].dataType)))
    grid = grid.groupBy("_idx").agg(F.min("_m").alias("_m"))
    # Suffix minimum over the grid index: a running minimum in descending order.
    grid = grid.withColumn("_neg", -F.col("_idx"))
    scanned = running(grid, [], ["_neg"], floor_div(F.col("_neg"), INDEX_BLOCK),
                      [Running("_first", F.col("_m"), "min")])
    return scanned.select("_idx", "_first")


def mark_closed(rows: DataFrame, end_us: Column, arrival_cols: Sequence[str],
                events: DataFrame | None, event_ts_us: Column, *, delay_us: int, step_us: int,
                shift_us: int = 0, out: str = "_closed",
                event_arrival_cols: Sequence[str] | None = None) -> DataFrame:
    """Flag rows whose window end ``end_us`` was behind the watermark on arrival.

    The watermark is the one produced by ``events`` (greatest event time minus
    ``delay``) over arrivals strictly before the row. A row is flagged when it
    had reached ``end - 1 ms + shift``. Window ends must lie on multiples of
    ``step_us``. With ``events=None`` the rows are their own events, and the
    crossing table is built in the same pass over them.
    """
    event_arrival_cols = list(event_arrival_cols or arrival_cols)
    with_idx = rows.withColumn("_idx", floor_div(end_us, step_us))
    if events is None:
        firsts = first_crossings(rows, arrival_cols, event_ts_us, None, delay_us, step_us, shift_us,
                                 asked=floor_div(end_us, step_us))
    else:
        firsts = first_crossings(events, event_arrival_cols, event_ts_us, with_idx,
                                 delay_us, step_us, shift_us)
    joined = with_idx.join(firsts, on="_idx", how="left")
    flag = F.coalesce(F.col("_first") < arrival(arrival_cols), F.lit(False))
    return joined.withColumn(out, flag).drop("_idx", "_first")


def mark_closed_many(rows: DataFrame, end_us: Column, arrival_cols: Sequence[str], ts_us: Column,
                     *, step_us: int, families: dict) -> DataFrame:
    """Several window-closing flags from one crossing table.

    ``families`` maps an output column to (events, delay_us, shift_us), where
    ``events`` is a boolean Column choosing which rows drive that watermark
    (None: all rows). Each flag is set when that watermark, over arrivals
    strictly before the row, had reached ``end - 1 ms + shift``. One pass over
    the rows feeds every family's table; the suffix minimum runs keyed by
    family, and one join brings all flags back.
    """
    arr = arrival(arrival_cols)
    arr_type = rows.select(arr).schema[0].dataType
    asked = floor_div(end_us, step_us)
    names = list(families)
    entries = []
    for i, name in enumerate(names):
        events, delay_us, shift_us = families[name]
        reached = crossing_index(ts_us, delay_us, step_us, shift_us)
        mark = F.when(events, arr) if events is not None else arr
        entries.append(F.struct(F.lit(i).alias("_fam"), reached.alias("_idx"), mark.alias("_m")))
        entries.append(F.struct(F.lit(i).alias("_fam"), asked.alias("_idx"), F.lit(None).cast(arr_type).alias("_m")))
    grid = (rows.select(F.explode(F.array(*entries)).alias("_g")).select("_g._fam", "_g._idx", "_g._m")
            .groupBy("_fam", "_idx").agg(F.min("_m").alias("_m"))
            .withColumn("_neg", -F.col("_idx")))
    scanned = running(grid, ["_fam"], ["_neg"], floor_div(F.col("_neg"), INDEX_BLOCK),
                      [Running("_first", F.col("_m"), "min")])
    wide = scanned.groupBy("_idx").agg(*[
        F.min(F.when(F.col("_fam") == i, F.col("_first"))).alias(f"_first{i}") for i in range(len(names))])
    joined = rows.withColumn("_idx", asked).join(wide, on="_idx", how="left")
    flags = {name: F.coalesce(F.col(f"_first{i}") < arr, F.lit(False)) for i, name in enumerate(names)}
    return joined.withColumns(flags).drop("_idx", *[f"_first{i}" for i in range(len(names))])
