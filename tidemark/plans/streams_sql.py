"""DuckDB statements of what the window-join jobs return, used to test them."""

from __future__ import annotations

KEPT_ROWS_CTE = """
rows AS (
  SELECT row_id, any_value(side) AS side, any_value(key) AS key, any_value(value) AS value,
         any_value(ts_ms) AS ts_ms, any_value(arrived_at) AS arrived_at
  FROM join_stream_rows GROUP BY row_id),
wm AS (
  SELECT *,
    max(CASE WHEN side = 'a' THEN ts_ms END) OVER w - 1000 AS wa,
    max(CASE WHEN side = 'b' THEN ts_ms END) OVER w - 1000 AS wb,
    ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS ws
  FROM rows WHERE key IS NOT NULL
  WINDOW w AS (ORDER BY arrived_at, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (
  SELECT *, epoch_ms(ws) AS window_start FROM wm
  WHERE wa IS NULL OR wb IS NULL OR least(wa, wb) < ws + 10000 - 1),
a AS (SELECT key, window_start, row_id AS a_row_id, value AS a_value, ts_ms AS a_ts_ms FROM kept WHERE side = 'a'),
b AS (SELECT key, window_start, row_id AS b_row_id, value AS b_value, ts_ms AS b_ts_ms FROM kept WHERE side = 'b')"""

WINDOW_PAIRS_SQL = f"""WITH {KEPT_ROWS_CTE}
SELECT a.key, a.window_start, a_row_id, b_row_id, a_value, b_value, a_ts_ms, b_ts_ms
FROM a JOIN b ON a.key = b.key AND a.window_start = b.window_start"""

WINDOW_LEFT_PAIRS_SQL = f"""WITH {KEPT_ROWS_CTE}
SELECT a.key, a.window_start, a_row_id, b_row_id, a_value, b_value, a_ts_ms, b_ts_ms
FROM a LEFT JOIN b ON a.key = b.key AND a.window_start = b.window_start"""

WINDOW_COGROUPS_SQL = f"""WITH {KEPT_ROWS_CTE}
SELECT key, window_start,
       count(*) FILTER (WHERE side = 'a') AS a_count,
       count(*) FILTER (WHERE side = 'b') AS b_count,
       coalesce(list(value ORDER BY arrived_at, row_id) FILTER (WHERE side = 'a'), []) AS a_values,
       coalesce(list(value ORDER BY arrived_at, row_id) FILTER (WHERE side = 'b'), []) AS b_values
FROM kept GROUP BY key, window_start"""

COUNTED_DOWN_SQL = """WITH numbers AS (
  SELECT row_id, any_value(CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN try_cast(value AS INTEGER) END) AS n
  FROM join_stream_rows WHERE side = 'a' GROUP BY row_id)
SELECT row_id, CAST(n AS BIGINT) AS start_value, CASE WHEN n > 0 THEN 0 ELSE n - 1 END AS result,
       CASE WHEN n IS NULL THEN 0 WHEN n > 0 THEN n ELSE 1 END AS rounds
FROM numbers"""
