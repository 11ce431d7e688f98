"""DuckDB statements of what the input jobs return, used to test them."""

from __future__ import annotations

INBOX_LINES_SQL = "SELECT file_path, line_no, line FROM text_lines"

FIRST_DELIVERIES_SQL = """
SELECT delivery_id, received_at, correlation_id, body FROM (
  SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY received_at, delivery_id) AS rn
  FROM queue_messages WHERE correlation_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT delivery_id, received_at, 'generated-' || CAST(delivery_id AS VARCHAR), body
FROM queue_messages WHERE correlation_id IS NULL"""

NON_EMPTY_POLLS_SQL = """SELECT DISTINCT ON (snapshot_id, field) snapshot_id, polled_at, field, value
FROM kv_snapshots WHERE field IS NOT NULL"""

RUNNING_LINE_COUNTS_SQL = """
SELECT line_id, line, row_number() OVER (PARTITION BY line ORDER BY line_id) AS running_count
FROM text_lines WHERE NOT starts_with(line, 'bug')"""

POISON_LINES_SQL = "SELECT line_id, line FROM text_lines WHERE starts_with(line, 'bug')"

DELIVERY_REPORT_SQL = """WITH
writes AS (
  SELECT date_trunc('hour', arg_min(replied_at, reply_id)) AS hour, count(*) AS replies,
         arg_max(coalesce(causes, []), reply_id) AS causes,
         (epoch_us(arg_min(replied_at, reply_id) FILTER (WHERE http_status BETWEEN 200 AND 299))
          - epoch_us(arg_min(replied_at, reply_id))) / 1e6 AS delay
  FROM index_write_replies GROUP BY write_id),
ends AS (
  SELECT *, CASE WHEN delay IS NOT NULL THEN 'stored'
                 WHEN list_contains(causes, 'es_rejected_execution_exception') THEN 'waiting'
                 WHEN list_contains(causes, 'parse_exception') THEN 'dropped' ELSE 'failed' END AS e FROM writes)
SELECT hour, count(*) AS writes, count(*) FILTER (WHERE e = 'stored') AS stored, count(*) FILTER (WHERE e = 'waiting') AS waiting,
       count(*) FILTER (WHERE e = 'dropped') AS dropped, count(*) FILTER (WHERE e = 'failed') AS failed,
       count(*) FILTER (WHERE replies > 1) AS retried, quantile_disc(delay, 0.95) AS delay_p95
FROM ends GROUP BY hour"""
