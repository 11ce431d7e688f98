"""Running (prefix) aggregates per key, in a fixed order, without hot tasks.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task, so a key holding a third of the rows becomes a third of the job in
one task. Here each key's rows are cut into chunks by a monotone function of
the order (``chunk``), and the running value is computed in two phases:

1. one aggregate per (key, chunk), with map-side partial aggregation;
2. an exclusive prefix of those aggregates over each key's chunks, on a
   table of one row per (key, chunk);
3. the rows are joined to their chunk's prefix (the prefix table is small
   and is broadcast once its size is measured) and finished with a window
   inside the chunk, which is the one exchange of the rows, by (key, chunk).

The largest task is bounded by the chunk size, not by the hottest key.
Where a key has very many values (``many_keys``), a table of one row per
(key, chunk) is about as large as the rows. There only keys that may have more
than ``WHOLE_ROWS`` rows are cut; the others are one window each, without
totals of earlier chunks.

Supported kinds are associative: ``sum``, ``count``, ``max``, ``min``,
``last`` (last non-null value so far), ``first`` (value of the key's first
row, null included) and ``first_nonnull`` (earliest non-null value so far).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys are counted in groups by their hash, so that the counts stay small for any
# number of keys. All keys of a group with more than WHOLE_ROWS rows are cut.
KEY_GROUPS = 1 << 14
WHOLE_ROWS = 1 << 17

KINDS = ("sum", "count", "max", "min", "last", "first", "first_nonnull")


@dataclass(frozen=True)
class Running:
    name: str
    expr: Column
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")


def _chunk_agg(kind: str, v: Column, order: Column) -> Column:
    if kind in ("sum",):
        return F.sum(v)
    if kind == "count":
        return F.count(v)
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    if kind == "last":
        return F.max_by(v, F.when(v.isNotNull(), order))
    if kind == "first_nonnull":
        return F.min_by(v, F.when(v.isNotNull(), order))
    return F.min_by(v, order)


def _prefix(kind: str, a: Column, prev, upto) -> Column:
    if kind in ("sum", "count"):
        return F.sum(a).over(prev)
    if kind == "max":
        return F.max(a).over(prev)
    if kind == "min":
        return F.min(a).over(prev)
    if kind == "last":
        return F.last(a, ignorenulls=True).over(prev)
    if kind == "first_nonnull":
        return F.first(a, ignorenulls=True).over(prev)
    return F.first(a).over(upto)


def _finish(kind: str, v: Column, p: Column, w) -> Column:
    if kind == "sum":
        within = F.sum(v).over(w)
        return F.when(p.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(p, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if kind == "count":
        return F.coalesce(p, F.lit(0)) + F.count(v).over(w)
    if kind == "max":
        return F.greatest(p, F.max(v).over(w))
    if kind == "min":
        return F.least(p, F.min(v).over(w))
    if kind == "last":
        return F.coalesce(F.last(v, ignorenulls=True).over(w), p)
    if kind == "first_nonnull":
        return F.coalesce(p, F.first(v, ignorenulls=True).over(w))
    return p


def _cut_busy_keys(d: DataFrame, knames: list[str]) -> DataFrame:
    """Leave the chunk of a row, ``_rc``, only where its key may have many rows; ``_rb`` is null elsewhere."""
    d = d.withColumn("_rg", F.pmod(F.hash(*knames), F.lit(KEY_GROUPS)))
    busy = d.groupBy("_rg").agg(F.count("*").alias("_rb")).where(F.col("_rb") > WHOLE_ROWS)
    return (d.join(F.broadcast(busy), "_rg", "left").drop("_rg")
            .withColumn("_rc", F.when(F.col("_rb").isNotNull(), F.col("_rc"))))


def running(df: DataFrame, key: Sequence[str | Column], order: Sequence[str], chunk: Column,
            aggs: Sequence[Running], include_current: bool = True, many_keys: bool = False) -> DataFrame:
    """Add one column per ``Running`` spec: its running value at each row.

    ``key`` columns must be non-null; ``order`` must be unique within a key and
    ``chunk`` must not decrease along it. With ``include_current=False`` the
    value covers strictly earlier rows only. Set ``many_keys`` where most keys
    have few rows; the result is the same.
    """
    return running_passes(df, key, order, chunk, [(list(aggs), include_current)], many_keys)


def running_passes(df: DataFrame, key: Sequence[str | Column], order: Sequence[str], chunk: Column,
                   passes: Sequence[tuple[Sequence[Running], bool]], many_keys: bool = False) -> DataFrame:
    """Several dependent running passes over one partitioning.

    Each pass is (specs, include_current); a pass's expressions may use the
    columns earlier passes added. The rows are exchanged by (key, chunk) once,
    by the first pass's window; later windows reuse that partitioning. Each
    pass's per-chunk aggregate reads the previous pass's output again, so the
    in-chunk window work of pass i is repeated up to 2^(k-i) times for k
    passes (k is at most 3 here): CPU traded for row shuffles.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in key] or [F.lit(0)]
    # With many keys the rows are most of what is exchanged, so keys given by name are not copied.
    knames = [k if many_keys and isinstance(k, str) else f"_rk{i}" for i, k in enumerate(key or [None])]
    # No explicit exchange: the per-chunk aggregate shuffles only its partial
    # results, the small prefix table is joined (broadcast once measured), and
    # the in-chunk window exchanges the rows by (key, chunk). Later passes keep
    # the same key and chunk columns, so their windows need no new exchange.
    d = df.withColumns({
        **dict(zip(knames, key_cols)),
        "_rc": chunk,
        "_ro": F.struct(*[F.col(c) for c in order]),
    })
    if many_keys:
        d = _cut_busy_keys(d.dropna(subset=knames), knames)
    wc = Window.partitionBy(*knames).orderBy("_rc")
    prev = wc.rowsBetween(Window.unboundedPreceding, -1)
    upto = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for aggs, include_current in passes:
        vnames = {a.name: f"_rv_{a.name}" for a in aggs}
        d = d.withColumns({vnames[a.name]: a.expr for a in aggs})
        per_chunk = (d.where(F.col("_rb").isNotNull()) if many_keys else d).groupBy(*knames, "_rc").agg(
            *[_chunk_agg(a.kind, F.col(vnames[a.name]), F.col("_ro")).alias(f"_ra_{a.name}") for a in aggs])
        prefix = per_chunk.select(*knames, "_rc", *[
            _prefix(a.kind, F.col(f"_ra_{a.name}"), prev, upto).alias(f"_rp_{a.name}") for a in aggs])
        joined = d.join(prefix, on=[*knames, "_rc"], how="left" if many_keys else "inner")
        in_chunk = Window.partitionBy(*knames, "_rc").orderBy(*order)
        wr = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
        if many_keys:
            joined = joined.withColumns({f"_rp_{a.name}": F.when(F.col("_rb").isNotNull(), F.col(f"_rp_{a.name}")).otherwise(
                F.first(vnames[a.name]).over(in_chunk)) for a in aggs if a.kind == "first"})
        d = joined.withColumns({
            a.name: _finish(a.kind, F.col(vnames[a.name]), F.col(f"_rp_{a.name}"), wr) for a in aggs})
        d = d.drop(*vnames.values(), *[f"_rp_{a.name}" for a in aggs])
    if many_keys:                        # a row without a place in the order counts for the others only
        return d.where(chunk.isNotNull()).select(*dict.fromkeys([*df.columns, *(a.name for aggs, _ in passes for a in aggs)]))
    return d.drop(*knames, "_rc", "_ro")


def id_chunk(col: str, ids_per_chunk: int = 1 << 20) -> Column:
    """Chunks of an order given by unique integer ids: at most N rows each."""
    from tidemark.functions.timecols import floor_div
    return floor_div(F.col(col), ids_per_chunk)


def time_chunk(ts: str | Column, chunk_seconds: float) -> Column:
    """Chunks of an order that starts with a timestamp."""
    from tidemark.functions.timecols import floor_div
    c = F.col(ts) if isinstance(ts, str) else ts
    return floor_div(F.unix_micros(c), max(1, int(chunk_seconds * 1_000_000)))


def rate_chunk_seconds(df: DataFrame, ts: str, rows_per_chunk: int = 2_000_000) -> float:
    """A chunk duration holding about ``rows_per_chunk`` rows at the table's mean rate.

    One small aggregate (count, min, max) is read back to the driver.
    """
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.min(F.unix_micros(F.col(ts))).alias("lo"),
                   F.max(F.unix_micros(F.col(ts))).alias("hi")).first()
    if not stats or not stats["n"] or stats["lo"] is None:
        return 1.0
    span_s = max(1.0, (stats["hi"] - stats["lo"]) / 1e6)
    return span_s * rows_per_chunk / stats["n"]


def running_tail(df: DataFrame, key: Sequence[str], order: Sequence[str], chunk: Column,
                 value: Column, n: int, name: str) -> DataFrame:
    """The last ``n`` values of each key up to and including each row, oldest first.

    Chunked like ``running``: each chunk hands on its own last ``n - 1``
    values; a row combines the tails of the ``n - 1`` preceding chunks (every
    chunk holds at least one row, so they cover the ``n - 1`` values before
    the chunk) with the values of its own chunk. Every list is bounded by n.
    """
    keep = n - 1
    d = df.withColumns({"_tc": chunk, "_tv": value, "_to": F.struct(*[F.col(c) for c in order])})
    in_chunk = Window.partitionBy(*key, "_tc").orderBy(*order)
    d = d.withColumn("_tw", F.collect_list("_tv").over(in_chunk.rowsBetween(-keep, 0)))
    if keep == 0:
        return d.withColumn(name, F.col("_tw")).drop("_tc", "_tv", "_to", "_tw")
    from_end = Window.partitionBy(*key, "_tc").orderBy(*[F.col(c).desc() for c in order])
    tails = (d.withColumn("_tr", F.row_number().over(from_end)).filter(F.col("_tr") <= keep)
             .groupBy(*key, "_tc").agg(F.array_sort(F.collect_list(F.struct("_to", "_tv"))).alias("_tl"))
             .withColumn("_tl", F.transform("_tl", lambda x: x["_tv"])))
    over_chunks = Window.partitionBy(*key).orderBy("_tc").rowsBetween(-keep, -1)
    prefix = tails.select(*key, "_tc", F.flatten(F.collect_list("_tl").over(over_chunks)).alias("_tp"))
    joined = d.join(prefix, on=[*key, "_tc"], how="inner")
    combined = F.concat(F.coalesce(F.col("_tp"), F.array().cast(
        "array<" + d.schema["_tv"].dataType.simpleString() + ">")), F.col("_tw"))
    out = joined.withColumn(name, F.slice(combined, F.greatest(F.size(combined) - F.lit(n) + 1, F.lit(1)),
                                          F.lit(n)))
    return out.drop("_tc", "_tv", "_to", "_tw", "_tp")
