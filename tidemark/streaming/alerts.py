"""Alerts that a key's latest rows decide, raised in the micro-batch in which the last row arrives.

Rows are taken in order of arrival, (``at``, ``id``). Each must come once:
``sources.broker`` says how redelivered records are left out. State lies in
the checkpoint, so a stop and restart changes nothing. Of a key's rows in one
micro-batch, a few numbers each are held together; limit files or offsets per
trigger where a backlog is long.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.session import ship_package
from tidemark.streaming.timers import _timed, _write


def _arrived(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat([frame[["at_us", "id", "value"]] for frame in rows]).sort_values(["at_us", "id"])


def _times(us) -> pd.Series:
    return pd.to_datetime(pd.Series(us, dtype="int64"), unit="us", utc=True)


def _keyed(rows: DataFrame, key: str, at: str, id_col: str, value: str, clock: str) -> DataFrame:
    ship_package(rows.sparkSession)
    return (_timed(rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.col(id_col).alias("id"), F.col(value).alias("value"))
                   .where("key is not null"), "at", clock).withColumn("at_us", F.unix_micros("at")))


class _Bursts(StatefulProcessor):
    """Keeps the rows of a key that no alert has used yet; a timer forgets them after the pause."""

    def __init__(self, size: int, pause_us: int):
        self.size, self.pause_us = size, pause_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState("latest", "last_us long, times array<long>, amounts array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        last, times, amounts = self.latest.get() if self.latest.exists() else (None, [], [])
        times, amounts, alerts = list(times), list(amounts), []
        for at, number, amount in _arrived(rows).itertuples(index=False):
            if last is not None and at - last >= self.pause_us:
                times, amounts = [], []
            last = at
            times.append(at)
            amounts.append(0.0 if pd.isna(amount) else amount)
            if len(times) == self.size:
                alerts.append((number, times[0], at, float(sum(Decimal(repr(float(a))) for a in amounts))))
                times, amounts = [], []
        self.latest.update((int(last), [int(t) for t in times], [float(a) for a in amounts]))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(int((last + self.pause_us) // 1000 + 1))
        ids, first, by, total = zip(*alerts, strict=True) if alerts else ((), (), (), ())
        yield pd.DataFrame({"id": pd.Series(ids, dtype="int64"), "key": pd.Series([key[0]] * len(ids), dtype=object),
                            "first_at": _times(first), "alert_at": _times(by), "total": pd.Series(total, dtype="float64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.latest.clear()
        return iter(())

    def close(self) -> None:
        pass


def burst_alerts_stream(rows: DataFrame, key: str, at: str, id_col: str, amount: str, out_dir: str, checkpoint: str,
                        size: int = 3, pause_s: int = 600, clock: str = "ProcessingTime", every: str | None = None):
    """Raise an alert at every ``size``-th row of a key without a pause of ``pause_s`` seconds between rows.

    Written are ``id, key, first_at, alert_at, total``; a row counts towards one
    alert at most. ``clock`` is as in ``streaming.timers``.
    """
    alerts = _keyed(rows, key, at, id_col, amount, clock).groupBy("key").transformWithStateInPandas(
        _Bursts(size, pause_s * 1_000_000), outputMode="Append", timeMode=clock,
        outputStructType="id long, key string, first_at timestamp, alert_at timestamp, total double")
    return _write(alerts, out_dir, checkpoint, every)


class _Spikes(StatefulProcessor):
    """Keeps a key's last values."""

    def __init__(self, before: int, deviation: float):
        self.before, self.deviation = before, deviation

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "known array<double>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = _arrived(rows)
        known = np.array(self.last.get()[0] if self.last.exists() else [], dtype=np.float64)
        values = np.concatenate([known, new["value"].to_numpy(dtype=np.float64)])
        self.last.update((values[-self.before:].tolist(),))
        new = new.iloc[max(0, self.before - len(known)):]
        if len(new):
            usual = np.median(np.lib.stride_tricks.sliding_window_view(values[:-1], self.before), axis=1)
            new = new.assign(usual=usual)
            new = new[(new["value"] - new["usual"]).abs() > self.deviation]
        else:
            new = new.assign(usual=0.0)
        yield pd.DataFrame({"id": new["id"].to_numpy(), "at": _times(new["at_us"].to_numpy()),
                            "key": pd.Series([key[0]] * len(new), dtype=object),
                            "value": new["value"].to_numpy(dtype=np.float64), "usual": new["usual"].to_numpy()})

    def close(self) -> None:
        pass


def spike_alerts_stream(rows: DataFrame, key: str, at: str, id_col: str, value: str, out_dir: str, checkpoint: str,
                        before: int = 10, deviation: float = 20, every: str | None = None):
    """Raise an alert for a value over ``deviation`` away from the median of the key's ``before`` values before it.

    Written are ``id, at, key, value, usual``. A key's first ``before`` rows raise none.
    """
    alerts = _keyed(rows, key, at, id_col, value, "None").groupBy("key").transformWithStateInPandas(
        _Spikes(before, deviation), outputMode="Append", timeMode="None",
        outputStructType="id long, at timestamp, key string, value double, usual double")
    return _write(alerts, out_dir, checkpoint, every)
