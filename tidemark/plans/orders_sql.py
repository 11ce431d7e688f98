"""DuckDB statements of what the order jobs return, used to test them.

``PARSED_ORDERS_CTE`` states the order parse once; the statements below
build on it. Tables are registered under their own names.
"""

from __future__ import annotations


def parsed_orders_cte(topics: str = "'orders'") -> str:
    """One readable order per msg_id of the given topics."""
    return f"""
rec AS (
  SELECT msg_id, any_value(topic) AS topic, any_value(kafka_ts) AS kafka_ts,
         any_value(payload) AS payload
  FROM order_messages WHERE topic IN ({topics}) GROUP BY msg_id),
obj AS (
  SELECT *, coalesce(ltrim(payload) LIKE '{{%' AND json_valid(payload), false) AS is_obj FROM rec),
typed AS (
  SELECT msg_id, topic, kafka_ts, is_obj,
    CASE WHEN is_obj THEN json_type(payload, '$.provinceCode') END AS pt,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.provinceCode') END AS ps,
    CASE WHEN is_obj THEN json_type(payload, '$.cityCode') END AS ct,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.cityCode') END AS cs,
    CASE WHEN is_obj THEN json_type(payload, '$.userId') END AS ut,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.userId') END AS us,
    CASE WHEN is_obj THEN json_type(payload, '$.money') END AS mt,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.money') END AS ms
  FROM obj),
vals AS (
  SELECT *,
    CASE WHEN pt IS NULL OR pt = 'NULL' THEN 0
         WHEN pt IN ('UBIGINT', 'BIGINT') OR (pt = 'VARCHAR' AND regexp_full_match(ps, '-?[0-9]+'))
           THEN try_cast(ps AS INTEGER) END AS province_code,
    CASE WHEN ct IS NULL OR ct = 'NULL' THEN 0
         WHEN ct IN ('UBIGINT', 'BIGINT') OR (ct = 'VARCHAR' AND regexp_full_match(cs, '-?[0-9]+'))
           THEN try_cast(cs AS INTEGER) END AS city_code,
    CASE WHEN ut = 'VARCHAR' THEN us END AS user_id,
    (ut IS NULL OR ut IN ('NULL', 'VARCHAR')) AS user_ok,
    CASE WHEN mt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN try_cast(ms AS DOUBLE) END AS money,
    (mt IS NULL OR mt = 'NULL' OR try_cast(ms AS DOUBLE) IS NOT NULL) AS money_ok
  FROM typed),
orders AS (
  SELECT msg_id, topic, kafka_ts, province_code, city_code, user_id, money FROM vals
  WHERE is_obj AND province_code IS NOT NULL AND city_code IS NOT NULL AND user_ok
    AND money_ok AND (mt IS NULL OR mt IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')))"""


PARSED_ORDERS_SQL = f"WITH {parsed_orders_cte()} SELECT * FROM orders"

DOUBLED_MONEY_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, province_code, city_code, user_id, money * 2 AS money FROM orders"""

EVEN_MONEY_ORDERS_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, province_code, city_code, user_id, money FROM orders
WHERE money = floor(money) AND fmod(money, 2) = 0"""

CITY_ORDERS_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, province_code, city_code, user_id, money FROM orders WHERE city_code = 11000"""

USER_AND_MONEY_SQL = f"""WITH {parsed_orders_cte()} SELECT user_id, money FROM orders"""

CITY_ROUTE_TAGS_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, city_code, CASE WHEN city_code = 11000 THEN ['11000'] ELSE ['other'] END AS tags
FROM orders"""

DOUBLED_BY_RESOURCE_SQL = f"""WITH {parsed_orders_cte()} SELECT msg_id, money * 2 AS doubled FROM orders"""

SECONDARY_FEEDS_UNION_SQL = f"""WITH {parsed_orders_cte("'orders_one', 'orders_two'")}
SELECT msg_id, topic, province_code, city_code, user_id, money FROM orders"""

SECONDARY_FEEDS_TAGGED_SQL = f"""WITH {parsed_orders_cte("'orders_one', 'orders_two'")}
SELECT msg_id, CASE topic WHEN 'orders_one' THEN 'one' ELSE 'two' END AS feed,
       province_code, city_code, user_id, money FROM orders"""

TABLE_ROWS_SQL = f"""WITH {parsed_orders_cte()}
SELECT user_id, province_code, city_code, money FROM orders"""

PROVINCE_TOTAL_TEXT_SQL = f"""WITH {parsed_orders_cte()}
SELECT CAST(province_code AS VARCHAR) AS field,
       CAST(CAST(round_even(sum(CAST(money AS DECIMAL(38,6))), 0) AS DECIMAL(38,0)) AS VARCHAR) AS total_text
FROM orders GROUP BY province_code"""

TOPIC_VALUES_SQL = """SELECT any_value(payload) AS value FROM order_messages
WHERE topic = 'orders' GROUP BY msg_id"""

QUEUE_BODIES_SQL = """SELECT body FROM (SELECT any_value(payload) AS body FROM order_messages
WHERE topic = 'orders' GROUP BY msg_id) WHERE body IS NOT NULL"""

TOPIC_RECORDS_SQL = """SELECT msg_id, any_value(kafka_partition) AS kafka_partition,
       any_value(kafka_offset) AS kafka_offset, any_value(kafka_ts) AS kafka_ts,
       any_value(payload) AS value
FROM order_messages WHERE topic = 'orders' GROUP BY msg_id"""

RUNNING_CITY_MONEY_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, city_code,
  CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))) OVER (PARTITION BY city_code ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS running_money,
  first_value(user_id) OVER (PARTITION BY city_code ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_user_id,
  first_value(province_code) OVER (PARTITION BY city_code ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_province_code
FROM orders"""

USER_ORDER_COUNT_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, user_id, count(*) OVER (PARTITION BY user_id ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state_value
FROM orders WHERE user_id IS NOT NULL"""

USER_MONEY_HISTORY_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, user_id,
  count(*) OVER w AS history_size,
  CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))) OVER w, 0) AS DOUBLE) AS history_sum
FROM orders WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

USER_CITY_TOUCHES_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, user_id, city_code, count(*) OVER (PARTITION BY user_id, city_code ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS entry_count
FROM orders WHERE user_id IS NOT NULL"""

PROVINCE_RUNNING_TOTAL_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, province_code,
  CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))) OVER (PARTITION BY province_code ORDER BY msg_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS total
FROM orders"""

FOLDED_PROVINCE_STATE_SQL = f"""WITH RECURSIVE {parsed_orders_cte()},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY province_code ORDER BY msg_id) AS rn FROM orders),
fold(key_province, rn, msg_id, province_code, city_code, user_id, money) AS (
  SELECT province_code, rn, msg_id, province_code, city_code, user_id,
         CAST(money AS DECIMAL(38,6)) FROM numbered WHERE rn = 1
  UNION ALL
  SELECT f.key_province, v.rn, v.msg_id,
         CASE WHEN f.city_code = v.city_code THEN f.province_code ELSE 0 END,
         CASE WHEN f.city_code = v.city_code THEN f.city_code ELSE 0 END,
         NULL,
         CASE WHEN f.city_code = v.city_code
              THEN coalesce(f.money, 0) + coalesce(CAST(v.money AS DECIMAL(38,6)), 0) END
  FROM fold f JOIN numbered v ON v.province_code = f.key_province AND v.rn = f.rn + 1)
SELECT msg_id, key_province, province_code, city_code, user_id, CAST(money AS DOUBLE) AS money FROM fold"""

PROVINCE_HOURLY_TOTALS_SQL = f"""WITH {parsed_orders_cte()},
wm AS (
  SELECT *, epoch_us(kafka_ts) AS ts_us,
         max(epoch_us(kafka_ts)) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 600000000 AS wm_us
  FROM orders),
kept AS (
  SELECT *, ts_us - ((ts_us % 3600000000) + 3600000000) % 3600000000 AS ws FROM wm)
SELECT province_code, make_timestamp(ws) AS window_start, count(*) AS order_count,
       CAST(coalesce(sum(CAST(money AS DECIMAL(38,6))), 0) AS DOUBLE) AS money_total
FROM kept WHERE wm_us IS NULL OR wm_us < ws + 3600000000 - 1000
GROUP BY province_code, ws"""

UNREADABLE_ORDERS_SQL = f"""WITH {parsed_orders_cte()}
SELECT msg_id, payload FROM rec WHERE msg_id NOT IN (SELECT msg_id FROM orders)"""
