"""Keyed streams whose results are due by the clock, not by the next row of the key.

Each key registers a timer in its checkpointed state. Spark fires it in the
first micro-batch after its time, whether or not the key has new rows.

``clock`` chooses what the timers follow:

* ``ProcessingTime``: the machine's clock, for live input stamped on arrival.
* ``EventTime``: the arrival times themselves, for recorded input. The greatest
  one of earlier micro-batches is the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.session import ship_package
from tidemark.streaming.runner import run_available_now


def _timed(rows: DataFrame, at: str, clock: str) -> DataFrame:
    return rows.withWatermark(at, "0 seconds") if clock == "EventTime" else rows


def _write(stream: DataFrame, out_dir: str, checkpoint: str, every: str | None):
    """To the end of the input, or, with ``every``, as a running query that the caller stops."""
    if every is None:
        return run_available_now(stream, checkpoint, sink_path=out_dir)
    return (stream.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


class _Silences(StatefulProcessor):
    """Keeps the time of a key's latest row, and a timer for when it counts as silent."""

    def __init__(self, key: str, silence_ms: int):
        self.key, self.silence_us = key, silence_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "at_us long")

    def _alerts(self, key, gaps: list[tuple]) -> pd.DataFrame:
        seen, resumed = (pd.to_datetime(pd.Series(c, dtype="Int64"), unit="us", utc=True)
                         for c in (zip(*gaps) if gaps else ([], [])))
        return pd.DataFrame({self.key: pd.Series([key[0]] * len(gaps), dtype=object), "last_seen": seen,
                             "silent_at": seen + pd.Timedelta(self.silence_us, "us"), "resumed_at": resumed})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # A gap can't lie inside a stretch of the silence's length, so its first and last time are enough.
        ends = np.empty(0, dtype=np.int64)
        for frame in rows:
            times = np.sort(np.concatenate([ends, frame["at_us"].to_numpy()]))
            stretch = times // self.silence_us
            edge = np.flatnonzero(stretch[1:] != stretch[:-1])
            ends = np.unique(np.concatenate([times[:1], times[edge], times[edge + 1], times[-1:]]))
        if self.latest.exists():
            ends = np.concatenate([[self.latest.get()[0]], ends[ends > self.latest.get()[0]]])
        gap = np.flatnonzero(np.diff(ends) > self.silence_us)
        self.latest.update((int(ends[-1]),))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(int((ends[-1] + self.silence_us) // 1000 + 1))
        yield self._alerts(key, [(int(ends[i]), int(ends[i + 1])) for i in gap])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._alerts(key, [(int(self.latest.get()[0]), None)])

    def close(self) -> None:
        pass


def silence_alerts_stream(rows: DataFrame, key: str, at: str, out_dir: str, checkpoint: str, silence_s: int = 600,
                          clock: str = "ProcessingTime", every: str | None = None):
    """Raise an alert when a key has had no row for ``silence_s`` seconds, and complete it on the next row.

    Written are ``key, last_seen, silent_at, resumed_at``. An alert comes while
    the key is silent, with no ``resumed_at``; the next row writes it again,
    completed. ``read_silences`` gives the last word on each. A stop and restart
    changes nothing, as the latest times and timers lie in the checkpoint.
    """
    ship_package(rows.sparkSession)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, last_seen timestamp, silent_at timestamp, resumed_at timestamp"
    named = _timed(rows.select(key, at), at, clock).withColumn("at_us", F.unix_micros(at))
    alerts = named.groupBy(key).transformWithStateInPandas(
        _Silences(key, silence_s * 1000), outputStructType=schema, outputMode="Append", timeMode=clock)
    return _write(alerts, out_dir, checkpoint, every)


def read_silences(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Each silence once, completed if its key came back."""
    return spark.read.parquet(out_dir).groupBy(key, "last_seen", "silent_at").agg(
        F.max("resumed_at").alias("resumed_at"))


class _ClockWindows(StatefulProcessor):
    """Counts a key's rows per open window; a timer at each window's end emits and forgets it."""

    def __init__(self, key: str, size_ms: int, grace_ms: int):
        self.key, self.size_ms, self.grace_ms = key, size_ms, grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getMapState("counts", "start_ms long", "rows long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            starts, counts = np.unique(frame["at_us"].to_numpy() // 1000 // self.size_ms * self.size_ms, return_counts=True)
            for start, count in zip(starts.tolist(), counts.tolist(), strict=True):
                known = self.counts.getValue((start,))[0] if self.counts.containsKey((start,)) else 0
                self.counts.updateValue((start,), (known + count,))
                self.handle.registerTimer(start + self.size_ms + self.grace_ms)
        yield self._emitted(key, [])

    def _emitted(self, key, windows: list[tuple]) -> pd.DataFrame:
        starts = pd.to_datetime(pd.Series([w for w, _ in windows], dtype="int64"), unit="ms", utc=True)
        return pd.DataFrame({self.key: pd.Series([key[0]] * len(windows), dtype=object), "window_start": starts,
                             "window_end": starts + pd.Timedelta(self.size_ms, "ms"),
                             "row_count": pd.Series([n for _, n in windows], dtype="int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        start = expiredTimerInfo.getExpiryTimeInMs() - self.size_ms - self.grace_ms
        if self.counts.containsKey((start,)):
            count = self.counts.getValue((start,))[0]
            self.counts.removeKey((start,))
            yield self._emitted(key, [(start, count)])

    def close(self) -> None:
        pass


def clock_windows_stream(rows: DataFrame, key: str, at: str, size_s: int, out_dir: str, checkpoint: str,
                         clock: str = "ProcessingTime", grace_s: float = 1.0, every: str | None = None):
    """Count a key's rows per tumbling window of the clock; each window is written once, when the clock passes it.

    A key that falls idle still gets its last window. Rows take up to
    ``grace_s`` seconds from their stamp ``at`` into a micro-batch; windows stay
    open for so long.
    """
    ship_package(rows.sparkSession)
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, window_start timestamp, window_end timestamp, row_count long"
    named = _timed(rows.select(key, at), at, clock).withColumn("at_us", F.unix_micros(at))
    counts = named.groupBy(key).transformWithStateInPandas(
        _ClockWindows(key, size_s * 1000, int(grace_s * 1000)), outputStructType=schema, outputMode="Append",
        timeMode=clock)
    return _write(counts, out_dir, checkpoint, every)
