"""DuckDB statements of what the sensor jobs return, used to test them."""

from __future__ import annotations

SECOND = 1_000_000


def _floor(x: str, step: int) -> str:
    return f"({x} - ((({x}) % {step}) + {step}) % {step})"


READINGS_CTE = """
lines AS (
  SELECT line_id, any_value(arrived_at) AS arrived_at, any_value(line) AS line
  FROM sensor_lines GROUP BY line_id),
parts AS (
  SELECT line_id, arrived_at, string_split(line, '_') AS p FROM lines),
fields AS (
  SELECT line_id, arrived_at, len(p) AS n, p[1] AS device, p[2] AS tt, p[3] AS dt FROM parts),
readings AS (
  SELECT line_id, arrived_at, device, CAST(tt AS INTEGER) AS temp,
         CAST(strptime(dt, '%Y/%m/%d %H:%M:%S') AS TIMESTAMP) AS ts,
         epoch_us(strptime(dt, '%Y/%m/%d %H:%M:%S')) AS ts_us
  FROM fields
  WHERE n >= 3 AND length(device) > 0 AND regexp_full_match(tt, '-?[0-9]+')
    AND try_cast(tt AS INTEGER) IS NOT NULL
    AND regexp_full_match(dt, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(dt, '%Y/%m/%d %H:%M:%S') IS NOT NULL),
wm AS (
  SELECT *, max(ts_us) OVER (ORDER BY arrived_at, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_us
  FROM readings)"""


def _kept(size: int) -> str:
    return f"""
kept AS (
  SELECT *, {_floor('ts_us', size)} AS ws FROM wm
  WHERE wm_us IS NULL OR wm_us < {_floor('ts_us', size)} + {size} - 1000)"""


READINGS_SQL = f"WITH {READINGS_CTE} SELECT line_id, arrived_at, device, temp, ts FROM readings"

DEVICE_WINDOW_ACCUMULATORS_SQL = f"""WITH {READINGS_CTE}, {_kept(5 * SECOND)}
SELECT device, make_timestamp(ws) AS window_start, count(*) AS reading_count,
       sum(CAST(temp AS BIGINT)) AS temp_sum
FROM kept GROUP BY device, ws"""

HOT_READING_ALERTS_SQL = f"""WITH {READINGS_CTE}, {_kept(10 * SECOND)},
counted AS (
  SELECT *, count(*) FILTER (WHERE temp > 50) OVER w AS hits, count(*) OVER w AS rows_so_far
  FROM kept
  WINDOW w AS (PARTITION BY device, ws ORDER BY arrived_at, line_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT device, make_timestamp(ws) AS window_start, hits // 2 AS alert_index,
       line_id AS fired_line_id, rows_so_far AS buffered_rows
FROM counted WHERE temp > 50 AND hits % 2 = 0"""

NEWEST_READINGS_TEXT_SQL = f"""WITH {READINGS_CTE},
tails AS (
  SELECT line_id, device,
         list(CAST(temp AS VARCHAR)) OVER (PARTITION BY device ORDER BY arrived_at, line_id
                                           ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS tail
  FROM readings)
SELECT line_id, device,
       device || ':' || array_to_string(list_transform(list_reverse(tail), lambda t: t || '>'), '') AS result
FROM tails"""

UNREADABLE_SENSOR_LINES_SQL = f"""WITH {READINGS_CTE}
SELECT line_id, line FROM lines WHERE line_id NOT IN (SELECT line_id FROM readings)"""

SILENT_DEVICES_SQL = f"""WITH {READINGS_CTE},
following AS (
  SELECT device, arrived_at, lead(arrived_at) OVER (PARTITION BY device ORDER BY arrived_at, line_id) AS next_at
  FROM readings)
SELECT device, arrived_at AS last_seen, arrived_at + INTERVAL 10 MINUTE AS silent_at, next_at AS resumed_at
FROM following WHERE next_at IS NULL OR next_at > arrived_at + INTERVAL 10 MINUTE"""

SMOOTHED_HOURS_SQL = f"""WITH {READINGS_CTE}
SELECT device, date_trunc('hour', ts) AS window_start, count(*) AS reading_count,
       list_reduce(list(CAST(temp AS DOUBLE) ORDER BY ts, line_id), lambda a, t: 0.2 * t + 0.8 * a) AS smoothed
FROM readings GROUP BY device, window_start"""

SPIKES_SQL = f"""WITH {READINGS_CTE},
before AS (
  SELECT *, count(*) OVER w AS n, median(temp) OVER w AS usual FROM readings
  WINDOW w AS (PARTITION BY device ORDER BY arrived_at, line_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT line_id, arrived_at, device, temp, CAST(usual AS DOUBLE) AS usual FROM before
WHERE n = 10 AND abs(temp - usual) > 20"""
