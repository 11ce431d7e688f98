"""Jobs over the word stream: ``WORD_EPOCHMS`` socket lines.

Arrival order is (arrived_at, line_id). The stream's watermark before a row
is the greatest event time over strictly earlier rows (all words together)
minus a delay. A row is dropped from a window once that watermark has reached
the window's end - 1 ms, as a stream processor drops rows for closed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import epoch_ms_text
from tidemark.functions.timecols import floor_to
from tidemark.operators import eventtime, records, windows
from tidemark.operators.running import Running, rate_chunk_seconds, running_passes, time_chunk
from tidemark.sources.broker import one_per_id
from tidemark.sources.tables import read_table

ARRIVAL = ["arrived_at", "line_id"]
SECOND = 1_000_000
MS = 1_000


def word_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Socket lines as read, repeated rows included."""
    return read_table(spark, base_dir, "word_lines", ["line_id", "arrived_at", "line"])


def words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable word lines, one per line_id (repeated rows are one line).

    Repeats are whole-row copies, so they are collapsed after parsing, on
    the narrower parsed rows.
    """
    good, _ = records.parse_words(word_lines(spark, base_dir))
    return one_per_id(good, "line_id")


def timed_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words whose time fits a timestamp; the others are in no event-time window and move no watermark."""
    return words(spark, base_dir).where(F.col("ts").isNotNull())


def word_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bad = records.parse_words(word_lines(spark, base_dir))
    return one_per_id(bad, "line_id")


def word_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable lines as (line_id, arrived_at, word, ts_ms, ts)."""
    return words(spark, base_dir).select("line_id", "arrived_at", "word", "ts_ms", "ts")


def _chunk_seconds(spark: SparkSession, base_dir: str) -> float:
    """Arrival-time chunk length for running aggregates, from the raw clock column only."""
    clock = read_table(spark, base_dir, "word_lines", ["arrived_at"])
    return rate_chunk_seconds(clock, "arrived_at")


def watermark_delay(spark: SparkSession, base_dir: str, delay_s: float = 1.0) -> DataFrame:
    """The watermark after every word: running max event time minus a delay."""
    w = timed_words(spark, base_dir).select("line_id", "arrived_at", "ts")
    out = eventtime.running_watermark(w, ARRIVAL, "ts", int(delay_s * SECOND), before=None,
                                      after="wm_after", chunk_seconds=_chunk_seconds(spark, base_dir))
    return out.select("line_id", "ts", "wm_after")


def watermark_at_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watermarks emitted at the source with zero delay, before and after each row."""
    w = timed_words(spark, base_dir).select("line_id", "arrived_at", "ts")
    out = eventtime.running_watermark(w, ARRIVAL, "ts", 0, before="wm_before", after="wm_after",
                                      chunk_seconds=_chunk_seconds(spark, base_dir))
    return out.select("line_id", "ts", "wm_before", "wm_after")


# ---------------------------------------------------------------- lateness

def classify_lateness(w: DataFrame, size_us: int = 10 * SECOND, lateness_us: int = 1 * SECOND,
                      delay_us: int = 0) -> DataFrame:
    """Class of each row for its tumbling window with allowed lateness.

    ``on_time`` while the watermark is below the window's last instant,
    ``accepted`` within the allowed lateness after it, ``too_late`` beyond.
    """
    assigned = windows.tumbling(w, "ts", size_us)
    marked = eventtime.mark_closed_many(
        assigned, F.col("_we"), ARRIVAL, F.unix_micros(F.col("ts")), step_us=size_us,
        families={"_past_end": (None, delay_us, 0), "_past_lateness": (None, delay_us, lateness_us)})
    cls = (F.when(F.col("_past_lateness"), "too_late")
           .when(F.col("_past_end"), "accepted").otherwise("on_time"))
    return marked.withColumn("class", cls).drop("_past_end", "_past_lateness")


def word_lateness_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word row's class for its 10 s window with 1 s allowed lateness."""
    c = classify_lateness(timed_words(spark, base_dir))
    return c.select("line_id", "word", "ts", "window_start", "class")


def late_word_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (word, window): rows counted (on time + accepted) and late re-firings."""
    c = classify_lateness(timed_words(spark, base_dir)).filter(F.col("class") != "too_late")
    return c.groupBy("word", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("class") == "accepted", 1)).alias("late_firings"))


def late_word_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows too late for their window, delivered as a separate output."""
    c = classify_lateness(timed_words(spark, base_dir)).filter(F.col("class") == "too_late")
    return c.select("line_id", "word", "ts", "arrived_at", "window_start")


def word_lateness_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of window start: how many rows were on time, accepted, too late."""
    c = classify_lateness(timed_words(spark, base_dir))
    return c.groupBy(F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count(F.when(F.col("class") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("class") == "accepted", 1)).alias("accepted"),
        F.count(F.when(F.col("class") == "too_late", 1)).alias("too_late"))


# ---------------------------------------------------------------- event-time windows

def kept_tumbling(w: DataFrame, size_us: int, delay_us: int = 0) -> DataFrame:
    assigned = windows.tumbling(w, "ts", size_us)
    return windows.drop_closed(assigned, ARRIVAL, None, "ts", delay_us, size_us)


def kept_sliding(w: DataFrame, size_us: int, slide_us: int, delay_us: int = 0) -> DataFrame:
    assigned = windows.sliding(w, "ts", size_us, slide_us)
    return windows.drop_closed(assigned, ARRIVAL, None, "ts", delay_us, slide_us)


def word_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per word and 60 s window, rows for closed windows dropped."""
    return windows.count_per_window(kept_tumbling(timed_words(spark, base_dir), 60 * SECOND), ["word"])


def word_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per word in 4 s windows sliding by 2 s, judged per window."""
    return windows.count_per_window(kept_sliding(timed_words(spark, base_dir), 4 * SECOND, 2 * SECOND), ["word"])


def emit_on_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word's 5 s window count, fired once when the watermark passes its end."""
    return windows.count_per_window(kept_tumbling(timed_words(spark, base_dir), 5 * SECOND), ["word"])


def window_reduce_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """A pairwise sum of ones per word and 5 s window (built-in partial sums)."""
    kept = kept_tumbling(timed_words(spark, base_dir), 5 * SECOND)
    return kept.groupBy("word", "window_start").agg(F.sum(F.lit(1)).cast("long").alias("total"))


def window_reduce_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce each 5 s window to its count, then attach the window bounds."""
    kept = kept_tumbling(timed_words(spark, base_dir), 5 * SECOND)
    reduced = kept.groupBy("word", "_ws").agg(F.sum(F.lit(1)).cast("long").alias("total"))
    return reduced.select("word", F.timestamp_micros("_ws").alias("window_start"),
                          F.timestamp_micros(F.col("_ws") + F.lit(5 * SECOND)).alias("window_end"), "total")


def window_process_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept row numbered by arrival position within its 5 s window."""
    kept = kept_tumbling(timed_words(spark, base_dir), 5 * SECOND)
    numbered = windows.number_in_window(kept, ["word"], ARRIVAL, "position", "window_rows")
    return numbered.select("line_id", "word", "window_start", "position", "window_rows")


def window_fold_words(spark: SparkSession, base_dir: str, seed: str = "words->") -> DataFrame:
    """Fold each word's rows into a string from a seed, per 4 s / 2 s sliding window.

    Appending the same word once per row in arrival order gives the seed
    followed by the word repeated row-count times, so the fold is a count.
    """
    kept = kept_sliding(timed_words(spark, base_dir), 4 * SECOND, 2 * SECOND)
    counted = kept.groupBy("word", "window_start").agg(F.count(F.lit(1)).alias("_n"))
    return counted.select("word", "window_start",
                          F.concat(F.lit(seed), F.repeat(F.col("word"), F.col("_n").cast("int"))).alias("folded"))


def emit_every_n(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """A cumulative count on every n-th kept row of a word's 3 s window."""
    kept = kept_tumbling(timed_words(spark, base_dir), 3 * SECOND)
    fired = windows.fire_every_n(kept, ["word"], ARRIVAL, n)
    return fired.select("word", "window_start", "pane_index",
                        F.col("line_id").alias("fired_line_id"), "cumulative_count")


def emit_early_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counts every 2 s of event time in 4 s windows, then at the end."""
    kept = kept_tumbling(timed_words(spark, base_dir), 4 * SECOND)
    panes = windows.early_panes(kept, ["word"], "ts", 4 * SECOND, 2 * SECOND)
    return panes.withColumnRenamed("_count", "cumulative_count")


def emit_and_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The early panes of ``emit_early_event_time`` with purging: rows since the last firing."""
    kept = kept_tumbling(timed_words(spark, base_dir), 4 * SECOND)
    panes = windows.early_panes(kept, ["word"], "ts", 4 * SECOND, 2 * SECOND, purge=True)
    return panes.withColumnRenamed("_count", "pane_count")


def keep_last_duration(spark: SparkSession, base_dir: str, keep_us: int = 1 * SECOND) -> DataFrame:
    """Rows within the last second of each 4 s window when it fires (strict bound)."""
    kept = kept_tumbling(timed_words(spark, base_dir), 4 * SECOND)
    remaining = windows.keep_last_duration(kept, ["word"], "ts", keep_us)
    return remaining.select("line_id", "word", "window_start", "ts")


# ---------------------------------------------------------------- processing-time windows

def _clock_tumbling(w: DataFrame, size_us: int) -> DataFrame:
    return windows.tumbling(w, "arrived_at", size_us)


def word_clock_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per word in 5 s windows of the processing clock."""
    return windows.count_per_window(_clock_tumbling(words(spark, base_dir), 5 * SECOND), ["word"])


def emit_on_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word's 5 s clock-window count, fired once when the clock passes its end.

    On recorded input all windows have closed. ``streaming.timers.clock_windows_stream``
    is the live form: a timer closes the windows of words that fell idle.
    """
    return windows.count_per_window(_clock_tumbling(words(spark, base_dir), 5 * SECOND), ["word"])


def emit_early_clock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative counts every 2 s of clock in 4 s clock windows."""
    assigned = _clock_tumbling(words(spark, base_dir), 4 * SECOND)
    panes = windows.early_panes(assigned, ["word"], "arrived_at", 4 * SECOND, 2 * SECOND)
    return panes.withColumnRenamed("_count", "cumulative_count")


def keep_last_n(spark: SparkSession, base_dir: str, size_us: int = 4 * SECOND,
                tick_us: int = 2 * SECOND) -> DataFrame:
    """At each 2 s clock firing of a 4 s window, only the most recent row remains.

    Per tick bucket the rows are counted and the latest one kept; a window's
    few buckets (size/tick) are gathered into one array, from which every
    tick takes the latest row and the count of rows arrived before it.
    """
    assigned = _clock_tumbling(words(spark, base_dir), size_us)
    us = F.unix_micros(F.col("arrived_at"))
    order = F.struct(F.col("arrived_at"), F.col("line_id"))
    per_bucket = assigned.withColumn("_b", floor_to(us, tick_us) + F.lit(tick_us)).groupBy(
        "word", "_ws", "_we", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max(order).alias("_last"), F.min(us).alias("_first"))
    per_window = per_bucket.groupBy("word", "_ws", "_we").agg(
        F.min("_first").alias("_first"), F.collect_list(F.struct("_b", "_n", "_last")).alias("_bs"))
    ticks = per_window.select("word", "_ws", "_bs", F.explode(
        windows.ticks_for(F.col("_ws"), F.col("_we"), F.col("_first"), tick_us)).alias("_t"))
    seen = F.filter("_bs", lambda x: x["_b"] <= F.col("_t"))
    rows_seen = F.aggregate(seen, F.lit(0).cast("long"), lambda acc, x: acc + x["_n"])
    latest = F.array_max(F.transform(seen, lambda x: x["_last"]))
    return ticks.select("word", F.timestamp_micros("_ws").alias("window_start"),
                        F.timestamp_micros("_t").alias("tick"), latest["line_id"].alias("line_id"),
                        rows_seen.alias("window_rows_seen"))


# ---------------------------------------------------------------- count, global, state

def word_count_windows(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Windows of every n rows per word in arrival order; complete ones only."""
    w = words(spark, base_dir).select("line_id", "arrived_at", "word")
    chunk = time_chunk("arrived_at", _chunk_seconds(spark, base_dir))
    return windows.count_windows(w, ["word"], ARRIVAL, n, chunk).select(
        "word", "window_index", "first_line_id", "last_line_id", "row_count")


def word_global_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word's endless-window total, as the last periodic emission shows it."""
    return words(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("row_count"))


def state_ttl(spark: SparkSession, base_dir: str, ttl_s: float = 10.0) -> DataFrame:
    """A running count per word whose state expires after ``ttl`` without access.

    A row whose gap since the word's previous row is at least the TTL starts
    the count again at 1. Two chunked running passes: the previous arrival and
    the rows before, then the position of the latest restart.
    """
    w = words(spark, base_dir).select("line_id", "arrived_at", "word")
    chunk = time_chunk("arrived_at", _chunk_seconds(spark, base_dir))
    us = F.unix_micros(F.col("arrived_at"))
    restart = F.col("_prev").isNull() | (us - F.col("_prev") >= F.lit(int(ttl_s * SECOND)))
    position = F.col("_before") + 1
    out = running_passes(w, ["word"], ARRIVAL, chunk, [
        ([Running("_prev", us, "last"), Running("_before", F.lit(1), "count")], False),
        ([Running("_start", F.when(restart, position), "last")], True),
    ])
    return out.select("line_id", "word", (position - F.col("_start") + 1).alias("state_count"))


def format_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time as ``yyyy/MM/dd HH:mm:ss`` UTC text, joined to the word."""
    w = words(spark, base_dir)
    text = epoch_ms_text(F.col("ts_ms"))
    return w.select("line_id", "word", text.alias("ts_text"),
                    F.concat_ws("_", F.col("word"), text).alias("joined"))


def word_session_counts(spark: SparkSession, base_dir: str, gap_s: float = 5.0) -> DataFrame:
    """Rows per word in event-time sessions closed by a 5 s gap, as a watermarked stream emits them."""
    from tidemark.operators.sessions import watermark_sessions
    w = timed_words(spark, base_dir).select("line_id", "arrived_at", "word", "ts")
    return watermark_sessions(w, "word", ARRIVAL, "ts", int(gap_s * SECOND), 0, _chunk_seconds(spark, base_dir))
