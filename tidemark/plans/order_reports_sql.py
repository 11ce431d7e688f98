"""DuckDB statements of what the order reports return, used to test them."""

from __future__ import annotations

from tidemark.plans.lookups_sql import VERSIONED_CITY_NAMES_SQL
from tidemark.plans.orders_sql import parsed_orders_cte

FIRST_SENT_ORDERS_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, kafka_ts, province_code, city_code, user_id, money FROM orders o
WHERE NOT EXISTS (
  SELECT 1 FROM rec e JOIN rec own ON own.payload = e.payload
  WHERE own.msg_id = o.msg_id AND e.msg_id < o.msg_id
    AND e.kafka_ts BETWEEN own.kafka_ts - INTERVAL 10 MINUTE AND own.kafka_ts + INTERVAL 10 MINUTE)"""

DAILY_BUYERS_SQL = f"""WITH {parsed_orders_cte()},
days AS (SELECT *, CAST(kafka_ts AS DATE) AS day FROM orders),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY user_id)
SELECT day, province_code, count(*) AS order_count,
       CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))), 0) AS DOUBLE) AS money_total,
       count(DISTINCT d.user_id) AS buyers,
       count(DISTINCT CASE WHEN day = first_day THEN d.user_id END) AS new_buyers
FROM days d LEFT JOIN firsts f ON f.user_id = d.user_id GROUP BY day, province_code"""

FEEDS_SIDE_BY_SIDE_SQL = f"""WITH {parsed_orders_cte("'orders_one', 'orders_two'")},
wm AS (
  SELECT *, epoch_us(kafka_ts) AS ts_us,
         max(CASE WHEN topic = 'orders_one' THEN epoch_us(kafka_ts) END) OVER w - 600000000 AS wm_one,
         max(CASE WHEN topic = 'orders_two' THEN epoch_us(kafka_ts) END) OVER w - 600000000 AS wm_two
  FROM orders WINDOW w AS (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
kept AS (
  SELECT *, ts_us - ((ts_us % 3600000000) + 3600000000) % 3600000000 AS ws FROM wm)
SELECT province_code, make_timestamp(ws) AS window_start,
       count(*) FILTER (WHERE topic = 'orders_one') AS one_count,
       count(*) FILTER (WHERE topic = 'orders_two') AS two_count,
       CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))) FILTER (WHERE topic = 'orders_one'), 0) AS DOUBLE) AS one_money,
       CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))) FILTER (WHERE topic = 'orders_two'), 0) AS DOUBLE) AS two_money
FROM kept WHERE wm_one IS NULL OR wm_two IS NULL OR least(wm_one, wm_two) < ws + 3600000000 - 1000
GROUP BY province_code, ws"""

# The JSON text is compared by its members, as number formats differ.
RELAYED_MEMBERS_SQL = f"""WITH {parsed_orders_cte()},
named AS ({VERSIONED_CITY_NAMES_SQL})
SELECT o.msg_id, 'topic' AS destination, o.province_code, o.city_code, o.user_id, o.money, n.city_name, NULL AS payload
FROM orders o JOIN named n ON n.msg_id = o.msg_id
UNION ALL
SELECT msg_id, 'queue', NULL, NULL, NULL, NULL, NULL, payload FROM rec WHERE msg_id NOT IN (SELECT msg_id FROM orders)"""

SPEND_RANKING_SQL = f"""WITH {parsed_orders_cte()},
users AS (
  SELECT user_id, count(*) AS order_count, coalesce(sum(CAST(money AS DECIMAL(38,6))), 0) AS total
  FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, order_count, CAST(total AS DOUBLE) AS spend, row_number() OVER w AS rank,
       CAST(sum(total) OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS spend_so_far
FROM users WINDOW w AS (ORDER BY total DESC, user_id)"""

HOURLY_TREND_SQL = f"""WITH {parsed_orders_cte()},
hourly AS (SELECT province_code, date_trunc('hour', kafka_ts) AS hour FROM orders),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM hourly),
counts AS (
  SELECT p.province_code, h.hour, count(o.hour) AS order_count
  FROM (SELECT DISTINCT province_code FROM hourly) p CROSS JOIN hours h
  LEFT JOIN hourly o ON o.province_code = p.province_code AND o.hour = h.hour GROUP BY p.province_code, h.hour)
SELECT c.province_code, c.hour, c.order_count, CAST(sum(e.order_count) FILTER (WHERE e.hour > c.hour - INTERVAL 24 HOUR) AS BIGINT) AS last_24h,
       any_value(e.order_count) FILTER (WHERE e.hour = c.hour - INTERVAL 24 HOUR) AS day_before
FROM counts c JOIN counts e ON e.province_code = c.province_code
  AND e.hour BETWEEN c.hour - INTERVAL 24 HOUR AND c.hour GROUP BY ALL"""
