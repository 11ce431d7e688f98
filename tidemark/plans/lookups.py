"""Order enrichment from the city-name hash and a CSV side file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import money_total
from tidemark.operators import lookup
from tidemark.operators.running import Running, id_chunk, running, running_passes
from tidemark.plans.orders import orders
from tidemark.sources.tables import read_table


def kv_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_snapshots", ["snapshot_id", "polled_at", "field", "value"])


def city_lookup_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """City name per order from the static map (latest value of every field ever polled)."""
    mapping = lookup.latest_map(kv_entries(spark, base_dir), "field", "value", "snapshot_id")
    o = orders(spark, base_dir).select("msg_id", "city_code")
    return lookup.lookup(o, F.col("city_code").cast("string"), mapping, "field", "value", "city_name")


def with_city_names(spark: SparkSession, base_dir: str, o: DataFrame) -> DataFrame:
    """Orders with the ``snapshot_id`` in force at their time and its ``city_name``."""
    return named_by_polls(o, kv_entries(spark, base_dir))


def named_by_polls(o: DataFrame, entries: DataFrame) -> DataFrame:
    """``with_city_names`` for the polled entries that the caller has."""
    entries = entries.filter(F.col("field").isNotNull())
    polls = entries.select("snapshot_id", "polled_at").distinct()
    span = lookup.poll_span(polls, "polled_at")
    intervals = lookup.snapshot_intervals(polls, "snapshot_id", "polled_at", span)
    versioned = lookup.as_of_version(o, "kafka_ts", intervals, "snapshot_id", span)
    names = entries.select(
        F.col("snapshot_id").alias("_sid"), F.col("field").alias("_lk"), F.col("value").alias("city_name"))
    keyed = versioned.withColumns({"_sid": F.col("snapshot_id"), "_lk": F.col("city_code").cast("string")})
    return keyed.join(names, on=["_sid", "_lk"], how="left").drop("_sid", "_lk")


def city_lookup_refreshing(spark: SparkSession, base_dir: str) -> DataFrame:
    """City name per order from the poll in force at the order's time.

    Each poll replaces the map whole, so renames and deletions take effect;
    an order before the first poll uses the first poll.
    """
    o = orders(spark, base_dir).select("msg_id", "kafka_ts", "city_code")
    return with_city_names(spark, base_dir, o).select("msg_id", "city_code", "snapshot_id", "city_name")


def city_daily_revenue_named(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per city and the name the orders saw in the refreshing lookup."""
    o = orders(spark, base_dir).select("msg_id", "kafka_ts", "city_code", "money")
    named = with_city_names(spark, base_dir, o)
    return named.groupBy(F.to_date("kafka_ts").alias("day"), "city_code", "city_name").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_total(F.col("money")).alias("money_total"))


def csv_side_file_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probe ids 1..N (N = lines in the file) against the side file's id-to-name map."""
    lines = read_table(spark, base_dir, "side_file_lines", ["line_no", "line"])
    mapping = lookup.csv_id_name_map(lines)
    n = lines.count()
    probe = spark.range(1, n + 1).withColumnRenamed("id", "_probe")
    joined = probe.join(mapping, probe["_probe"] == mapping["id"], "left")
    return joined.select(F.col("_probe").alias("id"), "name")


def city_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which name every city had from when to when, by the polls of the lookup hash.

    A period ends at the first poll with another name or without the city, and
    is open if it reaches the last poll. The greatest value counts where a poll
    has several for a city. Polls without any city change nothing.
    """
    entries = kv_entries(spark, base_dir).where(F.col("field").isNotNull())
    polls = running(entries.groupBy("snapshot_id").agg(F.min("polled_at").alias("polled_at")), [], ["snapshot_id"],
                    id_chunk("snapshot_id"), [Running("poll", F.lit(1), "count")])
    named = entries.groupBy("snapshot_id", "field").agg(F.max("value").alias("value")).join(polls, "snapshot_id")
    goes_on = (F.col("_before.poll") == F.col("poll") - 1) & F.col("_before.value").eqNullSafe(F.col("value"))
    periods = running_passes(named, ["field"], ["poll"], id_chunk("poll"), [
        ([Running("_before", F.struct("poll", "value"), "last")], False),
        ([Running("_since", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("poll")), "last")], True),
    ]).groupBy("field", "_since").agg(F.min("snapshot_id").alias("first_snapshot"), F.first("value").alias("value"),
                                      F.min_by("polled_at", "poll").alias("valid_from"), (F.max("poll") + 1).alias("poll"))
    return periods.join(polls.select("poll", F.col("polled_at").alias("valid_to")), "poll", "left").select(
        "field", "first_snapshot", "value", "valid_from", "valid_to")
