"""Find moving things that were near each other at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div
from tidemark.operators.geo import EARTH_KM, distance_km


def _cube(spot: Column) -> dict[str, Column]:
    """The spot in metres from the globe's centre, where neither poles nor the date line need care."""
    lng, lat, metres = F.radians(spot["lng"]), F.radians(spot["lat"]), EARTH_KM * 1000
    return {"x": metres * F.cos(lat) * F.cos(lng), "y": metres * F.cos(lat) * F.sin(lng), "z": metres * F.sin(lat)}


def encounters(fixes: DataFrame, who: str, ts: str, spot: str, within_m: int, within_s: int) -> DataFrame:
    """``a, b, meetings, first_met, last_met`` for all pairs of ``who`` that met; ``a`` is the lesser.

    Two fixes meet if they are at most ``within_m`` metres apart along the
    great circle and ``within_s`` seconds in time; the later time counts.

    Space and time are cut into blocks twice as wide as a meeting reaches. One
    side of the join stands in its own block, the other in all blocks it can
    reach, so each pair meets in one block and only neighbours are compared.
    """
    width, span = 2 * within_m, 2 * within_s
    axes = _cube(F.col(spot))
    rest = F.pmod(F.col(ts), F.lit(span))
    block = floor_div(F.col(ts), span)
    own = fixes.select(F.col(who).alias("a"), F.col(ts).alias("_ta"), F.col(spot).alias("_sa"), block.alias("_t"),
                       *[F.floor(v / width).alias(f"_{k}") for k, v in axes.items()])
    near = fixes.select(F.col(who).alias("b"), F.col(ts).alias("_tb"), F.col(spot).alias("_sb"), F.explode(F.sequence(
        block - (rest < within_s).cast("int"), block + (rest >= span - within_s).cast("int"))).alias("_t"),
        *[v.alias(f"_{k}") for k, v in axes.items()])
    for k in axes:
        reach = F.sequence(F.floor((F.col(f"_{k}") - within_m) / width), F.floor((F.col(f"_{k}") + within_m) / width))
        near = near.withColumn(f"_{k}", F.explode(reach))
    met = own.join(near, ["_t", *[f"_{k}" for k in axes]]).where(
        (F.col("a") < F.col("b")) & (F.abs(F.col("_ta") - F.col("_tb")) <= within_s)
        & (distance_km(F.col("_sa"), F.col("_sb")) * 1000 <= within_m))
    later = F.greatest("_ta", "_tb")
    return met.groupBy("a", "b").agg(F.count("*").alias("meetings"), F.min(later).alias("first_met"),
                                     F.max(later).alias("last_met"))
