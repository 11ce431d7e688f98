"""DuckDB statements of what the word-stream jobs return, used to test them.

They state the semantics directly: whole-table window functions in arrival
order, which is what the distributed plans must reproduce.
"""

from __future__ import annotations

SECOND = 1_000_000


def _floor(x: str, step: int) -> str:
    return f"({x} - ((({x}) % {step}) + {step}) % {step})"


WORDS_CTE = """
lines AS (
  SELECT line_id, any_value(arrived_at) AS arrived_at, any_value(line) AS line
  FROM word_lines GROUP BY line_id),
cut AS (
  SELECT line_id, arrived_at, line, strpos(line, '_') AS sep FROM lines),
fields AS (
  SELECT line_id, arrived_at,
         CASE WHEN sep > 0 THEN substr(line, 1, sep - 1) END AS word,
         CASE WHEN sep > 0 THEN split_part(substr(line, sep + 1), '_', 1) END AS tt
  FROM cut),
words AS (
  SELECT line_id, arrived_at, word, CAST(tt AS BIGINT) AS ts_ms,
         epoch_ms(CAST(tt AS BIGINT)) AS ts, CAST(tt AS BIGINT) * 1000 AS ts_us,
         epoch_us(arrived_at) AS arr_us
  FROM fields
  WHERE length(word) > 0 AND regexp_full_match(tt, '-?[0-9]+') AND try_cast(tt AS BIGINT) IS NOT NULL),
wm AS (
  SELECT *, max(ts_us) OVER (ORDER BY arrived_at, line_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_us
  FROM words)"""


def _tumbling(size: int) -> str:
    return f"""
tw AS (
  SELECT *, {_floor('ts_us', size)} AS ws, {_floor('ts_us', size)} + {size} AS we FROM wm),
kept AS (
  SELECT * FROM tw WHERE wm_us IS NULL OR wm_us < we - 1000)"""


def _sliding(size: int, slide: int) -> str:
    n = size // slide
    each = " UNION ALL ".join(f"SELECT wm.*, {_floor('ts_us', slide)} - {k * slide} AS ws FROM wm" for k in range(n))
    return f"""
sw AS ({each}),
kept AS (
  SELECT *, ws + {size} AS we FROM sw WHERE wm_us IS NULL OR wm_us < ws + {size} - 1000)"""


WORD_EVENT_TIME_SQL = f"WITH {WORDS_CTE} SELECT line_id, arrived_at, word, ts_ms, ts FROM words"

WATERMARK_AFTER_SQL = f"""WITH {WORDS_CTE}
SELECT line_id, ts, make_timestamp(max(ts_us) OVER (ORDER BY arrived_at, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - {SECOND}) AS wm_after FROM words"""

SOURCE_WATERMARKS_SQL = f"""WITH {WORDS_CTE}
SELECT line_id, ts, make_timestamp(wm_us) AS wm_before,
       make_timestamp(max(ts_us) OVER (ORDER BY arrived_at, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS wm_after FROM wm"""

_CLASSES = f"""{WORDS_CTE},
classed AS (
  SELECT *, make_timestamp({_floor('ts_us', 10 * SECOND)}) AS window_start,
         make_timestamp({_floor('ts_us', 10 * SECOND)} + {10 * SECOND}) AS window_end,
         CASE WHEN wm_us IS NULL OR wm_us < {_floor('ts_us', 10 * SECOND)} + {10 * SECOND} - 1000 THEN 'on_time'
              WHEN wm_us < {_floor('ts_us', 10 * SECOND)} + {10 * SECOND} - 1000 + {SECOND} THEN 'accepted'
              ELSE 'too_late' END AS class
  FROM wm)"""

LATENESS_CLASS_SQL = f"WITH {_CLASSES} SELECT line_id, word, ts, window_start, class FROM classed"

LATE_WINDOW_COUNTS_SQL = f"""WITH {_CLASSES}
SELECT word, window_start, window_end, count(*) AS row_count,
       count(*) FILTER (WHERE class = 'accepted') AS late_firings
FROM classed WHERE class <> 'too_late' GROUP BY word, window_start, window_end"""

TOO_LATE_ROWS_SQL = f"""WITH {_CLASSES}
SELECT line_id, word, ts, arrived_at, window_start FROM classed WHERE class = 'too_late'"""

HOURLY_LATENESS_SQL = f"""WITH {_CLASSES}
SELECT date_trunc('hour', window_start) AS hour,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'accepted') AS accepted,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM classed GROUP BY 1"""


def window_counts_sql(size: int) -> str:
    return f"""WITH {WORDS_CTE}, {_tumbling(size)}
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS row_count FROM kept GROUP BY word, ws, we"""


MINUTE_COUNTS_SQL = window_counts_sql(60 * SECOND)
FIVE_SECOND_COUNTS_SQL = window_counts_sql(5 * SECOND)

SLIDING_COUNTS_SQL = f"""WITH {WORDS_CTE}, {_sliding(4 * SECOND, 2 * SECOND)}
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS row_count FROM kept GROUP BY word, ws, we"""

FIVE_SECOND_TOTALS_SQL = f"""WITH {WORDS_CTE}, {_tumbling(5 * SECOND)}
SELECT word, make_timestamp(ws) AS window_start, count(*) AS total FROM kept GROUP BY word, ws"""

FIVE_SECOND_TOTALS_WITH_BOUNDS_SQL = f"""WITH {WORDS_CTE}, {_tumbling(5 * SECOND)}
SELECT word, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end,
       count(*) AS total FROM kept GROUP BY word, ws, we"""

WINDOW_POSITIONS_SQL = f"""WITH {WORDS_CTE}, {_tumbling(5 * SECOND)}
SELECT line_id, word, make_timestamp(ws) AS window_start,
       row_number() OVER (PARTITION BY word, ws ORDER BY arrived_at, line_id) AS position,
       count(*) OVER (PARTITION BY word, ws) AS window_rows
FROM kept"""

FOLDED_WORDS_SQL = f"""WITH {WORDS_CTE}, {_sliding(4 * SECOND, 2 * SECOND)}
SELECT word, make_timestamp(ws) AS window_start, 'words->' || repeat(word, count(*)::INTEGER) AS folded
FROM kept GROUP BY word, ws"""

EVERY_FOURTH_SQL = f"""WITH {WORDS_CTE}, {_tumbling(3 * SECOND)},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY word, ws ORDER BY arrived_at, line_id) AS pos FROM kept)
SELECT word, make_timestamp(ws) AS window_start, pos // 4 AS pane_index,
       line_id AS fired_line_id, pos AS cumulative_count
FROM numbered WHERE pos % 4 = 0"""


def _panes(time_us: str, kept_cte: str, purge: bool, name: str) -> str:
    cond = "b = t" if purge else "b <= t"
    return f"""WITH {WORDS_CTE}, {kept_cte},
rowsb AS (SELECT word, ws, we, {_floor(time_us, 2 * SECOND)} + {2 * SECOND} AS b, {time_us} AS tu FROM kept),
wins AS (SELECT word, ws, we, min(tu) AS first_us FROM rowsb GROUP BY word, ws, we),
ticks AS (
  SELECT word, ws, unnest(generate_series({_floor('first_us', 2 * SECOND)} + {2 * SECOND}, we, {2 * SECOND})) AS t
  FROM wins)
SELECT ticks.word, make_timestamp(ticks.ws) AS window_start, make_timestamp(t) AS tick,
       count(b) FILTER (WHERE {cond}) AS {name}
FROM ticks LEFT JOIN rowsb ON rowsb.word = ticks.word AND rowsb.ws = ticks.ws
GROUP BY ticks.word, ticks.ws, t"""


EARLY_EVENT_TIME_PANES_SQL = _panes("ts_us", _tumbling(4 * SECOND), False, "cumulative_count")
PURGED_PANES_SQL = _panes("ts_us", _tumbling(4 * SECOND), True, "pane_count")

_CLOCK4 = f"""
kept AS (SELECT *, {_floor('arr_us', 4 * SECOND)} AS ws, {_floor('arr_us', 4 * SECOND)} + {4 * SECOND} AS we FROM wm)"""

EARLY_CLOCK_PANES_SQL = _panes("arr_us", _CLOCK4, False, "cumulative_count")

LAST_SECOND_ROWS_SQL = f"""WITH {WORDS_CTE}, {_tumbling(4 * SECOND)},
mx AS (SELECT *, max(ts_us) OVER (PARTITION BY word, ws) AS max_us FROM kept)
SELECT line_id, word, make_timestamp(ws) AS window_start, ts FROM mx WHERE ts_us > max_us - {SECOND}"""

CLOCK_COUNTS_SQL = f"""WITH {WORDS_CTE}
SELECT word, make_timestamp({_floor('arr_us', 5 * SECOND)}) AS window_start,
       make_timestamp({_floor('arr_us', 5 * SECOND)} + {5 * SECOND}) AS window_end, count(*) AS row_count
FROM words GROUP BY 1, 2, 3"""

LAST_ROW_PER_CLOCK_TICK_SQL = f"""WITH {WORDS_CTE}, {_CLOCK4},
wins AS (SELECT word, ws, we, min(arr_us) AS first_us FROM kept GROUP BY word, ws, we),
ticks AS (
  SELECT word, ws, unnest(generate_series({_floor('first_us', 2 * SECOND)} + {2 * SECOND}, we, {2 * SECOND})) AS t
  FROM wins)
SELECT ticks.word, make_timestamp(ticks.ws) AS window_start, make_timestamp(t) AS tick,
       arg_max(kept.line_id, (kept.arrived_at, kept.line_id)) AS line_id, count(*) AS window_rows_seen
FROM ticks JOIN kept ON kept.word = ticks.word AND kept.ws = ticks.ws AND kept.arr_us < t
GROUP BY ticks.word, ticks.ws, t"""

PAIR_WINDOWS_SQL = f"""WITH {WORDS_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id) AS rn FROM words)
SELECT word, (rn - 1) // 2 + 1 AS window_index,
       arg_min(line_id, rn) AS first_line_id, arg_max(line_id, rn) AS last_line_id, count(*) AS row_count
FROM numbered GROUP BY word, (rn - 1) // 2 + 1 HAVING count(*) = 2"""

WORD_TOTALS_SQL = f"WITH {WORDS_CTE} SELECT word, count(*) AS row_count FROM words GROUP BY word"

EXPIRING_COUNT_SQL = f"""WITH {WORDS_CTE},
gaps AS (
  SELECT *, lag(arr_us) OVER (PARTITION BY word ORDER BY arrived_at, line_id) AS prev_us FROM words),
segs AS (
  SELECT *, sum(CASE WHEN prev_us IS NULL OR arr_us - prev_us >= {10 * SECOND} THEN 1 ELSE 0 END)
            OVER (PARTITION BY word ORDER BY arrived_at, line_id) AS seg FROM gaps)
SELECT line_id, word, row_number() OVER (PARTITION BY word, seg ORDER BY arrived_at, line_id) AS state_count
FROM segs"""

FORMATTED_TIME_SQL = f"""WITH {WORDS_CTE}
SELECT line_id, word, strftime(ts, '%Y/%m/%d %H:%M:%S') AS ts_text,
       word || '_' || strftime(ts, '%Y/%m/%d %H:%M:%S') AS joined FROM words"""

UNREADABLE_WORD_LINES_SQL = f"""WITH {WORDS_CTE}
SELECT line_id, line FROM lines WHERE line_id NOT IN (SELECT line_id FROM words)"""
