"""DuckDB statements of what the lookup jobs return, used to test them."""

from __future__ import annotations

from tidemark.plans.orders_sql import parsed_orders_cte

STATIC_CITY_NAMES_SQL = f"""WITH {parsed_orders_cte()},
m AS (SELECT field, value FROM kv_snapshots WHERE field IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY field ORDER BY snapshot_id DESC) = 1)
SELECT msg_id, city_code, m.value AS city_name
FROM orders LEFT JOIN m ON m.field = CAST(city_code AS VARCHAR)"""

_CHOSEN = f"""{parsed_orders_cte()},
polls AS (SELECT DISTINCT snapshot_id, polled_at FROM kv_snapshots WHERE field IS NOT NULL),
chosen AS (
  SELECT o.msg_id, o.city_code, o.kafka_ts, o.money, coalesce(
    (SELECT arg_max(p.snapshot_id, (p.polled_at, p.snapshot_id)) FROM polls p WHERE p.polled_at <= o.kafka_ts),
    (SELECT arg_min(p.snapshot_id, (p.polled_at, p.snapshot_id)) FROM polls p)) AS snapshot_id
  FROM orders o),
named AS (
  SELECT c.*, k.value AS city_name FROM chosen c
  LEFT JOIN kv_snapshots k ON k.snapshot_id = c.snapshot_id AND k.field = CAST(c.city_code AS VARCHAR))"""

VERSIONED_CITY_NAMES_SQL = f"""WITH {_CHOSEN}
SELECT msg_id, city_code, snapshot_id, city_name FROM named"""

DAILY_NAMED_CITY_REVENUE_SQL = f"""WITH {_CHOSEN}
SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS day, city_code, city_name, count(*) AS order_count,
       CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))), 0) AS DOUBLE) AS money_total
FROM named GROUP BY 1, 2, 3"""

NAME_HISTORY_SQL = """WITH
polls AS (
  SELECT snapshot_id, min(polled_at) AS polled_at, row_number() OVER (ORDER BY snapshot_id) AS poll
  FROM kv_snapshots WHERE field IS NOT NULL GROUP BY snapshot_id),
named AS (
  SELECT poll, field, max(value) AS value FROM kv_snapshots JOIN polls USING (snapshot_id)
  WHERE field IS NOT NULL GROUP BY poll, field),
runs AS (
  SELECT *, poll - row_number() OVER (PARTITION BY field, value ORDER BY poll) AS run FROM named),
periods AS (SELECT field, value, min(poll) AS low, max(poll) AS high FROM runs GROUP BY field, value, run)
SELECT field, f.snapshot_id AS first_snapshot, value, f.polled_at AS valid_from, t.polled_at AS valid_to
FROM periods JOIN polls f ON f.poll = low LEFT JOIN polls t ON t.poll = high + 1"""
