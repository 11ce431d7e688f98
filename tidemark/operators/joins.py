"""Two keyed streams joined or co-grouped per key and event-time window.

Each side has its own watermark (greatest earlier event time of that side
minus a delay); the join's watermark is the lesser of the two, and a row is
dropped once both sides' watermarks had closed its window when it arrived.
Pairs are formed with an equi-join on (key, window): rows of one key in
different windows never meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import eventtime, windows


def keep_open_windows(rows: DataFrame, side_col: str, sides: Sequence[str], arrival_cols: Sequence[str],
                      ts: str, size_us: int, delay_us: int) -> DataFrame:
    """Tumbling windows on ``ts``; rows whose window the join watermark had closed are dropped."""
    assigned = windows.tumbling(rows, ts, size_us)
    families = {f"_closed{i}": (F.col(side_col) == F.lit(side), delay_us, 0) for i, side in enumerate(sides)}
    marked = eventtime.mark_closed_many(assigned, F.col("_we"), arrival_cols, F.unix_micros(F.col(ts)),
                                        step_us=size_us, families=families)
    closed = F.lit(True)
    for name in families:
        closed = closed & F.col(name)
    return marked.filter(~closed).drop(*families)


def window_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """All pairs with equal key and window; ``how='left'`` keeps unmatched left rows."""
    return left.join(right, on=[key, "window_start"], how=how)


def cogroup_lists(kept: DataFrame, key: str, side_col: str, sides: Sequence[str], value: str,
                  arrival_cols: Sequence[str]) -> DataFrame:
    """Per (key, window): each side's row count and values in arrival order, nulls kept."""
    order = F.struct(*[F.col(c) for c in arrival_cols])
    aggs = []
    for side in sides:
        is_side = F.col(side_col) == F.lit(side)
        aggs.append(F.count(F.when(is_side, 1)).alias(f"{side}_count"))
        aggs.append(F.collect_list(F.when(is_side, F.struct(order.alias("o"), F.col(value).alias("v"))))
                    .alias(f"_{side}_l"))
    grouped = kept.groupBy(key, "window_start").agg(*aggs)
    return grouped.select(key, "window_start", *[c for s in sides for c in (
        F.col(f"{s}_count"),
        F.transform(F.array_sort(F.col(f"_{s}_l")), lambda x: x["v"]).alias(f"{s}_values"))])
