"""Jobs over the sensor stream: ``DEVICE_TEMP_yyyy/MM/dd HH:mm:ss`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_div
from tidemark.operators import records, windows
from tidemark.operators.fold import ordered_fold
from tidemark.operators.running import Running, rate_chunk_seconds, running, running_tail, time_chunk
from tidemark.sources.broker import one_per_id
from tidemark.sources.tables import read_table

ARRIVAL = ["arrived_at", "line_id"]
SECOND = 1_000_000


def sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensor lines as read, repeated rows included."""
    return read_table(spark, base_dir, "sensor_lines", ["line_id", "arrived_at", "line"])


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable readings, one per line_id; copies are collapsed after parsing."""
    good, _ = records.parse_sensors(sensor_lines(spark, base_dir))
    return one_per_id(good, "line_id")


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bad = records.parse_sensors(sensor_lines(spark, base_dir))
    return one_per_id(bad, "line_id")


def sensor_readings_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable sensor lines as (line_id, arrived_at, device, temp, ts)."""
    return readings(spark, base_dir).select("line_id", "arrived_at", "device", "temp", "ts")


def _kept(r: DataFrame, size_us: int) -> DataFrame:
    assigned = windows.tumbling(r, "ts", size_us)
    return windows.drop_closed(assigned, ARRIVAL, None, "ts", 0, size_us)


def sensor_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and integer temperature sum per device and 5 s window.

    Both parts of the accumulator merge by addition, so Spark combines partial
    accumulators map-side before the shuffle.
    """
    kept = _kept(readings(spark, base_dir), 5 * SECOND)
    return kept.groupBy("device", "window_start").agg(
        F.count(F.lit(1)).alias("reading_count"), F.sum(F.col("temp").cast("long")).alias("temp_sum"))


def sensor_threshold_alerts(spark: SparkSession, base_dir: str, threshold: int = 50,
                            every: int = 2) -> DataFrame:
    """An alert on every second reading above 50 per device and 10 s window."""
    kept = _kept(readings(spark, base_dir), 10 * SECOND)
    fired = windows.threshold_alerts(kept, ["device"], ARRIVAL, F.col("temp") > F.lit(threshold), every)
    return fired.select("device", "window_start", "alert_index",
                        F.col("line_id").alias("fired_line_id"), "buffered_rows")


def aggregating_state_concat(spark: SparkSession, base_dir: str, max_items: int = 8) -> DataFrame:
    """Per device, the newest ``max_items`` readings as ``device:t1>t2>...>``, newest first."""
    r = readings(spark, base_dir).select("line_id", "arrived_at", "device", "temp")
    clock = read_table(spark, base_dir, "sensor_lines", ["arrived_at"])
    chunk = time_chunk("arrived_at", rate_chunk_seconds(clock, "arrived_at"))
    tails = running_tail(r, ["device"], ARRIVAL, chunk, F.col("temp").cast("string"), max_items, "_tail")
    newest_first = F.reverse(F.col("_tail"))
    text = F.concat(F.col("device"), F.lit(":"),
                    F.array_join(F.transform(newest_first, lambda t: F.concat(t, F.lit(">"))), ""))
    return tails.select("line_id", "device", text.alias("result"))


def sensor_silence_alerts(spark: SparkSession, base_dir: str, silence_s: int = 600) -> DataFrame:
    """Every time a device sent no reading for ten minutes, and when it came back.

    The clock is the arrival time and runs on after the last reading, so each
    device ends with an alert that has no ``resumed_at``. This is the recorded
    form of ``streaming.timers.silence_alerts_stream``, which raises the alerts
    while the devices are silent. A device's next arrival is a running value in
    descending order, in chunks, so a busy device is spread over many tasks.
    """
    r = readings(spark, base_dir).select("device", F.unix_micros("arrived_at").alias("at"), (-F.col("line_id")).alias("_id"))
    r = r.withColumn("_back", -F.col("at"))
    clock = read_table(spark, base_dir, "sensor_lines", ["arrived_at"])
    chunk = floor_div(F.col("_back"), max(1, int(rate_chunk_seconds(clock, "arrived_at") * SECOND)))
    following = running(r, ["device"], ["_back", "_id"], chunk, [Running("next", F.col("at"), "last")],
                        include_current=False)
    silent_at = F.col("at") + silence_s * SECOND
    return following.where(F.col("next").isNull() | (F.col("next") > silent_at)).select(
        "device", F.timestamp_micros("at").alias("last_seen"), F.timestamp_micros(silent_at).alias("silent_at"),
        F.timestamp_micros("next").alias("resumed_at"))


def smooth(so_far: float | None, reading) -> float:
    """Exponential smoothing: a fifth of the new temperature, the rest of the value so far."""
    return float(reading.temp) if so_far is None else 0.2 * reading.temp + 0.8 * so_far


def sensor_smoothed_hourly(spark: SparkSession, base_dir: str, seed=None, step=smooth) -> DataFrame:
    """Each device's readings of an hour, folded in the order of their time.

    ``step(value so far, reading)`` starts with ``seed`` and gives a number.
    Late readings count like others.
    """
    hourly = windows.tumbling(readings(spark, base_dir), "ts", 3600 * SECOND, end=None)
    folded = ordered_fold(hourly.select("device", "window_start", "ts", "line_id", "temp"), ["device", "window_start"],
                          ["ts", "line_id"], seed, step, "double")
    return folded.select("device", "window_start", F.col("row_count").alias("reading_count"),
                         F.col("result").alias("smoothed"))


def sensor_spike_alerts(spark: SparkSession, base_dir: str, before: int = 10, deviation: int = 20) -> DataFrame:
    """Readings over 20 degrees away from the median of the device's ten readings before.

    ``streaming.alerts.spike_alerts_stream`` raises them live.
    """
    r = readings(spark, base_dir).select("line_id", "arrived_at", "device", "temp")
    clock = read_table(spark, base_dir, "sensor_lines", ["arrived_at"])
    chunk = time_chunk("arrived_at", rate_chunk_seconds(clock, "arrived_at"))
    tails = running_tail(r, ["device"], ARRIVAL, chunk, F.col("temp"), before + 1, "_tail")
    ordered = F.array_sort(F.slice("_tail", 1, before))
    usual = (F.get(ordered, F.lit((before - 1) // 2)).cast("double") + F.get(ordered, F.lit(before // 2))) / 2
    return (tails.where(F.size("_tail") > before).withColumn("usual", usual)
            .where(F.abs(F.col("temp") - F.col("usual")) > deviation).select("line_id", "arrived_at", "device", "temp", "usual"))
