"""Window assignment and window functions over event or processing time.

Windows are epoch-aligned and half-open ``[start, end)``; times are handled
as epoch microseconds so edges are exact. Groups are (key, window), whose
size is bounded by the window length times the key's rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div, floor_to
from tidemark.operators import eventtime
from tidemark.operators.running import Running, running


def tumbling(df: DataFrame, ts: str, size_us: int, start: str = "window_start",
             end: str | None = "window_end") -> DataFrame:
    """Assign each row its one tumbling window."""
    us = F.unix_micros(F.col(ts))
    out = df.withColumn("_ws", floor_to(us, size_us))
    cols = {start: F.timestamp_micros(F.col("_ws"))}
    if end:
        cols[end] = F.timestamp_micros(F.col("_ws") + F.lit(size_us))
    return out.withColumns(cols).withColumn("_we", F.col("_ws") + F.lit(size_us))


def sliding(df: DataFrame, ts: str, size_us: int, slide_us: int, start: str = "window_start",
            end: str | None = "window_end") -> DataFrame:
    """Assign each row every sliding window that contains it (size/slide rows)."""
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    us = F.unix_micros(F.col(ts))
    last_start = floor_to(us, slide_us)
    n = size_us // slide_us
    starts = F.sequence(last_start - F.lit((n - 1) * slide_us), last_start, F.lit(slide_us))
    out = df.withColumn("_ws", F.explode(starts))
    cols = {start: F.timestamp_micros(F.col("_ws"))}
    if end:
        cols[end] = F.timestamp_micros(F.col("_ws") + F.lit(size_us))
    return out.withColumns(cols).withColumn("_we", F.col("_ws") + F.lit(size_us))


def drop_closed(assigned: DataFrame, arrival_cols: Sequence[str], events: DataFrame | None, ts: str,
                delay_us: int, step_us: int) -> DataFrame:
    """Drop (row, window) pairs whose window had closed before the row arrived.

    A window closes once the watermark of ``events`` reaches its end - 1 ms;
    ``events=None`` means the rows themselves drive the watermark.
    ``assigned`` carries ``_we`` (window end, epoch microseconds).
    """
    marked = eventtime.mark_closed(assigned, F.col("_we"), arrival_cols, events,
                                   F.unix_micros(F.col(ts)), delay_us=delay_us, step_us=step_us)
    return marked.filter(~F.col("_closed")).drop("_closed")


def count_per_window(kept: DataFrame, key: Sequence[str], count: str = "row_count",
                     with_end: bool = True) -> DataFrame:
    group = [*key, "window_start"] + (["window_end"] if with_end else [])
    return kept.groupBy(*group).agg(F.count(F.lit(1)).alias(count))


def ticks_for(start_us: Column, end_us: Column, first_us: Column, tick_us: int) -> Column:
    """Early-firing ticks: the first tick after ``first_us`` through the end."""
    first_tick = floor_to(first_us, tick_us) + F.lit(tick_us)
    return F.sequence(F.least(first_tick, end_us), end_us, F.lit(tick_us))


def early_panes(kept: DataFrame, key: Sequence[str], t_col: str, size_us: int, tick_us: int,
                purge: bool = False, value: str = "count") -> DataFrame:
    """Panes of tumbling windows fired every ``tick_us`` and at the window end.

    The pane at tick t holds rows with time < t; with ``purge`` only those
    since the previous tick. ``kept`` carries ``_ws``/``_we`` (µs). Rows are
    counted per (key, window, tick bucket); a window has at most
    size/tick buckets, so they are gathered into one short array per window
    and every tick's pane is computed from it without another join.
    """
    if size_us % tick_us:
        raise ValueError("window size must be a multiple of the tick")
    us = F.unix_micros(F.col(t_col))
    bucketed = kept.withColumn("_b", floor_to(us, tick_us) + F.lit(tick_us))
    per_bucket = bucketed.groupBy(*key, "_ws", "_we", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(us).alias("_first"))
    per_window = per_bucket.groupBy(*key, "_ws", "_we").agg(
        F.min("_first").alias("_first"), F.collect_list(F.struct("_b", "_n")).alias("_bs"))
    ticks = per_window.select(*key, "_ws", "_bs", F.explode(
        ticks_for(F.col("_ws"), F.col("_we"), F.col("_first"), tick_us)).alias("_t"))
    t = F.col("_t")
    in_pane = (lambda x: x["_b"] == t) if purge else (lambda x: x["_b"] <= t)
    count = F.aggregate(F.filter("_bs", in_pane), F.lit(0).cast("long"), lambda acc, x: acc + x["_n"])
    return ticks.select(*key, F.timestamp_micros("_ws").alias("window_start"),
                        F.timestamp_micros("_t").alias("tick"), count.alias("_count"))


def number_in_window(kept: DataFrame, key: Sequence[str], order: Sequence[str],
                     position: str = "position", size: str | None = None) -> DataFrame:
    """Number each (key, window)'s rows 1..n in arrival order."""
    w = Window.partitionBy(*key, "_ws").orderBy(*order)
    out = kept.withColumn(position, F.row_number().over(w).cast("long"))
    if size:
        out = out.withColumn(size, F.count(F.lit(1)).over(Window.partitionBy(*key, "_ws")))
    return out


def count_windows(df: DataFrame, key: Sequence[str], order: Sequence[str], n: int,
                  chunk: Column) -> DataFrame:
    """Count windows of ``n`` rows per key in arrival order; full windows only.

    Row numbers per key come from a chunked running count, so a hot key is
    numbered by many tasks.
    """
    numbered = running(df, key, order, chunk, [Running("_rn", F.lit(1), "count")])
    ordered = F.struct(*[F.col(c) for c in order])
    grouped = numbered.withColumn("window_index", floor_div(F.col("_rn") - 1, n) + 1).groupBy(
        *key, "window_index").agg(
        F.min_by("line_id", ordered).alias("first_line_id"),
        F.max_by("line_id", ordered).alias("last_line_id"),
        F.count(F.lit(1)).alias("row_count"))
    return grouped.filter(F.col("row_count") == F.lit(n))


def fire_every_n(kept: DataFrame, key: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """A firing on every n-th kept row of each (key, window), never purging.

    Each firing carries its pane index k, the row that fired it and the
    cumulative count k*n; a window gives no result at its end.
    """
    numbered = number_in_window(kept, key, order, "_pos")
    fired = numbered.filter(F.col("_pos") % n == 0)
    return fired.withColumns({"pane_index": (F.col("_pos") / n).cast("long"),
                              "cumulative_count": F.col("_pos")})


def threshold_alerts(kept: DataFrame, key: Sequence[str], order: Sequence[str], hit: Column,
                     every: int) -> DataFrame:
    """One alert per ``every``-th hit of each (key, window), with the rows buffered so far.

    Hits are counted per key and window, never across them.
    """
    w = Window.partitionBy(*key, "_ws").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = kept.withColumns({"_hit": F.coalesce(hit, F.lit(False))}).withColumns({
        "_hits": F.count(F.when(F.col("_hit"), 1)).over(w),
        "buffered_rows": F.count(F.lit(1)).over(w)})
    fired = counted.filter(F.col("_hit") & (F.col("_hits") % every == 0))
    return fired.withColumn("alert_index", (F.col("_hits") / every).cast("long"))


def keep_last_duration(kept: DataFrame, key: Sequence[str], ts: str, keep_us: int) -> DataFrame:
    """Evict rows at or before max(ts) - keep, per (key, window), before the window function."""
    us = F.unix_micros(F.col(ts))
    with_max = kept.withColumn("_max", F.max(us).over(Window.partitionBy(*key, "_ws")))
    return with_max.filter(us > F.col("_max") - F.lit(keep_us)).drop("_max")
