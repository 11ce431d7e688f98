"""Event-time session windows closed by a watermark, computed exactly.

A stream processor keeps the open sessions of each key: a row merges every
open session its span [ts, ts + gap) overlaps or touches, sessions close for
good once the watermark reaches their end - 1 ms, and a row touching no open
session is dropped if its own span is already behind the watermark. That
outcome depends on arrival order, so it cannot be a plain gap grouping.

It can still be cut into independent pieces. Before a row, every earlier
session of its key has closed exactly when the greatest earlier event time
of the key plus the gap, minus 1 ms, is at or below the watermark. Such a
row starts a new *segment* with no open sessions; segments never interact.
The cut test needs two running maxima (the global watermark and the key's
own latest time), both chunked.

A key that is never idle is one long segment, so its rows are added up first.
While the watermark stays within half a gap, rows that are at most half a gap
behind or ahead of that stretch are never dropped and all join the session of
the first of them. Such a *burst* is one grouped row: its first row, its
earliest and latest time and its count. Other rows are bursts of their own.
The bursts of a segment are then replayed in one sorted pass per partition
(``mapInPandas``) that holds only the open sessions. With a watermark delay a
session can close inside a burst, so rows are then replayed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import Running, running, running_passes, time_chunk

MS = 1000


def _add(open_: list[tuple[int, int, int]], low: int, high: int, rows: int, wm: int | None,
         gap_us: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The sessions (start, end, rows) open after ``rows`` rows from ``low`` to ``high``, and those closed before."""
    done = [s for s in open_ if wm is not None and wm >= s[1] - MS]
    open_ = [s for s in open_ if wm is None or wm < s[1] - MS]
    end = high + gap_us
    touching = [s for s in open_ if s[0] <= end and low <= s[1]]
    if touching:
        open_ = [s for s in open_ if s not in touching]
    elif wm is not None and end - MS <= wm:
        return open_, done
    open_.append((min([low, *(s[0] for s in touching)]), max([end, *(s[1] for s in touching)]),
                  rows + sum(s[2] for s in touching)))
    return open_, done


def watermark_sessions(rows: DataFrame, key: str, arrival_cols: Sequence[str], ts: str,
                       gap_us: int, delay_us: int = 0, chunk_seconds: float = 3600.0) -> DataFrame:
    """Sessions per key as a watermarked stream emits them: key, start, end, row count."""
    us = F.unix_micros(F.col(ts))
    chunk = time_chunk(arrival_cols[0], chunk_seconds)
    d = rows.select(key, *arrival_cols, us.alias("_ts"))
    d = running(d, [], arrival_cols, chunk, [Running("_wm", F.col("_ts"), "max")], include_current=False)
    d = d.withColumn("_wm", F.col("_wm") - F.lit(delay_us))
    cut = F.col("_kmax").isNull() | (F.col("_wm").isNotNull()
                                     & (F.col("_kmax") + F.lit(gap_us - MS) <= F.col("_wm")))
    half = max(gap_us // 2, 1)
    stretch = F.col("_wm") - F.pmod(F.col("_wm"), F.lit(half))
    near = F.coalesce(F.col("_ts").between(stretch + F.lit(half - gap_us + MS), stretch + F.lit(half + MS)),
                      F.lit(False)) & F.lit(delay_us == 0)
    d = running_passes(d, [key], arrival_cols, chunk, [
        ([Running("_kmax", F.col("_ts"), "max")], False),
        ([Running("_seg", cut.cast("int"), "sum"), Running("_alone", (~near).cast("int"), "sum")], True),
    ])
    # Near rows with as many other rows before them and one stretch follow each other directly.
    bursts = (d.groupBy(key, "_seg", "_alone", near.alias("_near"), F.when(near, stretch).alias("_stretch"))
              .agg(F.min(F.struct(*arrival_cols, "_ts", "_wm")).alias("_first"), F.min("_ts").alias("_low"),
                   F.max("_ts").alias("_high"), F.count("*").alias("_rows")))

    def per_partition(batches):
        # Bursts arrive sorted by (key, segment, arrival); a segment may span batches.
        cur, open_ = None, []
        for pdf in batches:
            out = []
            for k, seg, t, wm, low, high, n in zip(pdf[key], pdf["_seg"], pdf["_ts"], pdf["_wm"], pdf["_low"],
                                                   pdf["_high"], pdf["_rows"]):
                if cur != (k, seg):
                    out.extend((cur[0], *s) for s in open_)
                    cur, open_ = (k, seg), []
                t, wm = int(t), None if pd.isna(wm) else int(wm)
                open_, done = _add(open_, t, t, 1, wm, gap_us)
                out.extend((k, *s) for s in done)
                if n > 1:
                    open_, done = _add(open_, int(low), int(high), int(n) - 1, max(wm, t), gap_us)
                    out.extend((k, *s) for s in done)
            if out:
                yield _frame(out)
        if open_:
            yield _frame([(cur[0], *s) for s in open_])

    def _frame(out):
        return pd.DataFrame({
            key: pd.Series([o[0] for o in out], dtype=object),
            "_start": pd.Series([o[1] for o in out], dtype="int64"),
            "_end": pd.Series([o[2] for o in out], dtype="int64"),
            "_n": pd.Series([o[3] for o in out], dtype="int64")})

    from tidemark.session import ship_package
    ship_package(rows.sparkSession)
    key_type = rows.schema[key].dataType.simpleString()
    placed = bursts.repartition(key, "_seg").sortWithinPartitions(key, "_seg", "_first")
    out = placed.select(key, "_seg", "_first._ts", F.col("_first._wm").alias("_wm"), "_low", "_high", "_rows").mapInPandas(
        per_partition, f"{key} {key_type}, _start long, _end long, _n long")
    return out.select(key, F.timestamp_micros("_start").alias("session_start"),
                      F.timestamp_micros("_end").alias("session_end"), F.col("_n").alias("row_count"))
