"""Enrichment from lookup maps: static, versioned (refreshing) and side files.

Lookup tables are joined, not collected: Spark's adaptive execution turns a
join into a broadcast only after measuring the lookup side's real size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import INT_TEXT, parse_csv_fields
from tidemark.functions.timecols import floor_div

HOUR_US = 3600 * 1_000_000


def latest_map(entries: DataFrame, key: str, value: str, version: str) -> DataFrame:
    """One value per key: the one of the greatest version (later maps overwrite)."""
    return entries.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(value, version).alias(value))


def lookup(rows: DataFrame, probe: Column, mapping: DataFrame, key: str, value: str,
           out: str) -> DataFrame:
    """Left-join ``probe`` against the map; a miss gives null."""
    m = mapping.select(F.col(key).alias("_lk"), F.col(value).alias(out))
    return rows.withColumn("_lk", probe).join(m, on="_lk", how="left").drop("_lk")


def poll_span(polls: DataFrame, at: str, bucket_us: int = HOUR_US) -> tuple[int, int] | None:
    """First and last time bucket of the polls: two numbers read back to the driver."""
    row = polls.agg(F.min(F.unix_micros(F.col(at))).alias("lo"), F.max(F.unix_micros(F.col(at))).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"] // bucket_us, row["hi"] // bucket_us


def snapshot_intervals(polls: DataFrame, version: str, at: str, span: tuple[int, int] | None,
                       bucket_us: int = HOUR_US) -> DataFrame:
    """Validity of each poll: from its time until the next poll's.

    Polls at the same time are ordered by version, so the greatest version
    wins a tie. The first poll also serves everything before it and the last
    everything after it. Each interval is listed once per time bucket it
    overlaps, clamped to the buckets the polls span, so rows find their
    poll with an equi-join on the bucket plus a range test. The next poll's
    time is a running value in descending order (chunked by day), so no
    single task orders all polls.
    """
    from tidemark.operators.running import Running, running
    bmin, bmax = span if span else (0, 0)
    us = F.unix_micros(F.col(at))
    p = polls.select(version, us.alias("_p")).withColumns({"_np": -F.col("_p"), "_nv": -F.col(version)})
    day = 86_400 * 1_000_000
    iv = running(p, [], ["_np", "_nv"], floor_div(F.col("_np"), day),
                 [Running("_hi", F.col("_p"), "last"), Running("_later", F.lit(1), "count")],
                 include_current=False)
    iv = running(iv, [], ["_p", version], floor_div(F.col("_p"), day),
                 [Running("_earlier", F.lit(1), "count")], include_current=False)
    iv = iv.withColumn("_lo", F.when(F.col("_earlier") == 0, F.lit(None)).otherwise(F.col("_p")))
    iv = iv.withColumn("_hi", F.when(F.col("_later") == 0, F.lit(None)).otherwise(F.col("_hi")))
    lo_b = F.coalesce(floor_div(F.col("_lo"), bucket_us), F.lit(bmin))
    hi_b = F.coalesce(floor_div(F.col("_hi") - 1, bucket_us), F.lit(bmax))
    iv = iv.filter(F.col("_hi").isNull() | F.col("_lo").isNull() | (F.col("_hi") > F.col("_lo")))
    return iv.select(version, "_lo", "_hi", F.explode(
        F.sequence(F.least(lo_b, F.lit(bmax)), F.greatest(hi_b, F.lit(bmin)))).alias("_b"))


def as_of_version(rows: DataFrame, at: str, intervals: DataFrame, version: str,
                  span: tuple[int, int] | None, bucket_us: int = HOUR_US) -> DataFrame:
    """Attach the version valid at each row's time ``at`` (see ``snapshot_intervals``)."""
    bmin, bmax = span if span else (0, 0)
    us = F.unix_micros(F.col(at))
    r = rows.withColumn("_t", us)
    r = r.withColumn("_b", F.least(F.greatest(floor_div(F.col("_t"), bucket_us), F.lit(bmin)), F.lit(bmax)))
    iv = intervals.select("_b", F.col(version).alias("_v"), "_lo", "_hi")
    joined = r.join(iv, on="_b", how="left").filter(
        F.col("_v").isNull() | ((F.col("_lo").isNull() | (F.col("_t") >= F.col("_lo")))
                                & (F.col("_hi").isNull() | (F.col("_t") < F.col("_hi")))))
    return joined.withColumnRenamed("_v", version).drop("_t", "_b", "_lo", "_hi")


def csv_id_name_map(lines: DataFrame, line_no: str = "line_no", line: str = "line",
                    id_field: int = 0, name_field: int = 3, n_fields: int = 12) -> DataFrame:
    """(id, name) from the lines of a CSV file with a header line.

    Blank lines are skipped; a line counts when its first field, trimmed, is
    an integer and it has the name field. For an id on several lines the
    last line wins.
    """
    parsed = lines.filter((F.col(line_no) > 1) & (F.length(F.trim(F.col(line))) > 0)).select(
        line_no, parse_csv_fields(F.col(line), n_fields).alias("_f"))
    ident = F.trim(F.col(f"_f.f{id_field}"))
    name = F.col(f"_f.f{name_field}")
    valid = parsed.filter(ident.rlike(INT_TEXT) & ident.try_cast("bigint").isNotNull() & name.isNotNull())
    return valid.select(ident.cast("bigint").alias("id"), name.alias("name"), line_no).groupBy("id").agg(
        F.max_by("name", line_no).alias("name"))
