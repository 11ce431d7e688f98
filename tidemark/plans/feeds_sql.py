"""DuckDB statements of what the feed jobs return, used to test them."""

from __future__ import annotations

_MALL_ORDERS_CTE = """
rec AS (
  SELECT msg_id, any_value(kafka_ts) AS kafka_ts, any_value(payload) AS payload
  FROM mall_order_messages GROUP BY msg_id),
obj AS (
  SELECT *, coalesce(ltrim(payload) LIKE '{%' AND json_valid(payload), false) AS is_obj FROM rec),
typed AS (
  SELECT msg_id, kafka_ts, is_obj,
    CASE WHEN is_obj THEN json_type(payload, '$.itemId') END AS it,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.itemId') END AS iv,
    CASE WHEN is_obj THEN json_type(payload, '$.timeStamp') END AS tt,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.timeStamp') END AS tv,
    CASE WHEN is_obj THEN json_type(payload, '$.moneyCost') END AS mt,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.moneyCost') END AS mv,
    CASE WHEN is_obj THEN json_type(payload, '$.userId') END AS ut,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.userId') END AS user_id
  FROM obj),
vals AS (
  SELECT *,
    CASE WHEN it IN ('UBIGINT', 'BIGINT') OR (it = 'VARCHAR' AND regexp_full_match(iv, '-?[0-9]+'))
         THEN try_cast(iv AS INTEGER) END AS item_id,
    CASE WHEN tt IN ('UBIGINT', 'BIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(tv, '-?[0-9]+'))
         THEN try_cast(tv AS BIGINT) END AS time_stamp,
    CASE WHEN mt IS NULL OR mt = 'NULL' THEN 0.0 ELSE try_cast(mv AS DOUBLE) END AS money_cost
  FROM typed),
parsed_any_time AS (
  SELECT msg_id, kafka_ts, item_id, time_stamp, money_cost, CASE WHEN ut = 'VARCHAR' THEN user_id END AS user_id FROM vals
  WHERE is_obj AND item_id IS NOT NULL AND time_stamp IS NOT NULL AND time_stamp <= 100000000000
    AND money_cost IS NOT NULL AND (ut IS NULL OR ut IN ('NULL', 'VARCHAR'))
    AND (it IS NULL OR it <> 'NULL') AND (tt IS NULL OR tt <> 'NULL')),
parsed AS (SELECT *, time_stamp * 1000000 AS ts_us FROM parsed_any_time)"""

MALL_MINUTE_TOTALS_SQL = f"""WITH {_MALL_ORDERS_CTE},
wm AS (
  SELECT *, max(ts_us) OVER (ORDER BY kafka_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000000 AS wm_us,
         ts_us - ((ts_us % 60000000) + 60000000) % 60000000 AS ws
  FROM parsed)
SELECT item_id, make_timestamp(ws) AS window_start, count(*) AS order_count,
       CAST(sum(CAST(money_cost AS DECIMAL(38,6))) AS DOUBLE) AS money_total
FROM wm WHERE wm_us IS NULL OR wm_us < ws + 60000000 - 1000
GROUP BY item_id, ws"""

HOT_ITEMS_SQL = f"""WITH {_MALL_ORDERS_CTE},
wm AS (
  SELECT *, max(ts_us) OVER (ORDER BY kafka_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000000 AS wm_us,
         ts_us - ((ts_us % 3600000000) + 3600000000) % 3600000000 AS ws
  FROM parsed),
items AS (
  SELECT ws, item_id, count(*) AS order_count, sum(CAST(money_cost AS DECIMAL(38,6))) AS total
  FROM wm WHERE wm_us IS NULL OR wm_us < ws + 3600000000 - 1000 GROUP BY ws, item_id)
SELECT make_timestamp(ws) AS window_start, row_number() OVER (PARTITION BY ws ORDER BY total DESC, item_id) AS rank,
       item_id, CAST(total AS DOUBLE) AS money_total, order_count
FROM items QUALIFY rank <= 3"""

REPLY_ADDRESS_SQL = """WITH
obj AS (
  SELECT reply_id, body, coalesce(ltrim(body) LIKE '{%' AND json_valid(body), false) AS is_obj
  FROM geocoder_replies),
f AS (
  SELECT reply_id, is_obj,
    CASE WHEN is_obj THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN is_obj THEN json_type(body, '$.regeocode') END AS rt,
    CASE WHEN is_obj THEN json_type(body, '$.regeocode.formatted_address') END AS ft,
    CASE WHEN is_obj THEN json_extract_string(body, '$.regeocode.formatted_address') END AS fa
  FROM obj)
SELECT reply_id, status,
       CASE WHEN rt = 'OBJECT' AND ft = 'VARCHAR' AND length(fa) > 0 THEN fa END AS formatted_address
FROM f"""

COORDINATE_TEXT_SQL = """WITH
rec AS (
  SELECT msg_id, any_value(payload) AS payload FROM vehicle_positions GROUP BY msg_id),
pos AS (
  SELECT msg_id, json_extract_string(payload, '$.lng') AS lng, json_extract_string(payload, '$.lat') AS lat
  FROM rec WHERE coalesce(ltrim(payload) LIKE '{%' AND json_valid(payload), false))
SELECT msg_id,
  CASE WHEN regexp_full_match(lng, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN CAST(round(CAST(lng AS DECIMAL(38,18)), 5) AS DECIMAL(38,5))::VARCHAR END AS lng_text,
  CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN CAST(round(CAST(lat AS DECIMAL(38,18)), 6) AS DECIMAL(38,6))::VARCHAR END AS lat_text
FROM pos"""

_POSITIONS_CTE = """
rec AS (
  SELECT msg_id, any_value(payload) AS payload FROM vehicle_positions GROUP BY msg_id),
pos AS (
  SELECT msg_id, json_extract_string(payload, '$.user') AS "user",
         CASE WHEN regexp_full_match(json_extract_string(payload, '$.timestamp'), '-?[0-9]+')
              THEN try_cast(json_extract_string(payload, '$.timestamp') AS BIGINT) END AS ts,
         json_extract_string(payload, '$.lng') AS lng, json_extract_string(payload, '$.lat') AS lat
  FROM rec WHERE coalesce(ltrim(payload) LIKE '{%' AND json_valid(payload), false))"""

GEOCODED_POSITIONS_SQL = f"""WITH {_POSITIONS_CTE},
latest AS (
  SELECT * FROM geocoder_replies QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY reply_id DESC) = 1),
j AS (
  SELECT p.*, r.reply_id, r.http_status, r.latency_ms, r.body,
         coalesce(ltrim(r.body) LIKE '{{%' AND json_valid(r.body), false) AS is_obj
  FROM pos p LEFT JOIN latest r ON r.lng = p.lng AND r.lat = p.lat),
f AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(body, '$.status') END AS st,
    CASE WHEN is_obj AND json_type(body, '$.regeocode') = 'OBJECT'
              AND json_type(body, '$.regeocode.formatted_address') = 'VARCHAR'
              AND length(json_extract_string(body, '$.regeocode.formatted_address')) > 0
         THEN json_extract_string(body, '$.regeocode.formatted_address') END AS fa
  FROM j),
s AS (
  SELECT *, CASE WHEN reply_id IS NULL OR latency_ms > 3000 THEN 'timeout'
                 WHEN http_status <> 200 THEN 'http_error'
                 WHEN st IS NULL OR st <> '1' THEN 'service_error'
                 WHEN fa IS NULL THEN 'empty' ELSE 'ok' END AS status
  FROM f)
SELECT msg_id, "user", ts, lng, lat, CASE WHEN status = 'ok' THEN fa ELSE '没找到' END AS address, status
FROM s"""

TRIPS_SQL = f"""WITH {_POSITIONS_CTE},
ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY "user" ORDER BY ts, msg_id) AS prev FROM pos
  WHERE "user" IS NOT NULL AND ts IS NOT NULL),
trips AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY "user" ORDER BY ts, msg_id) AS trip FROM ordered)
SELECT "user", make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 600) * 1000000) AS session_end, count(*) AS positions
FROM trips GROUP BY "user", trip"""

TRIP_REPORT_SQL = f"""WITH {_POSITIONS_CTE},
ordered AS (
  SELECT *, lag(ts) OVER (PARTITION BY "user" ORDER BY ts, msg_id) AS prev FROM pos
  WHERE "user" IS NOT NULL AND ts IS NOT NULL),
trips AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 600 THEN 1 ELSE 0 END)
            OVER (PARTITION BY "user" ORDER BY ts, msg_id) AS trip FROM ordered),
fixes AS (
  SELECT "user", trip, ts, msg_id, radians(CAST(lng AS DOUBLE)) AS x, radians(CAST(lat AS DOUBLE)) AS y FROM trips
  WHERE regexp_full_match(lng, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lat, '-?[0-9]+(\\.[0-9]+)?')
    AND CAST(lng AS DOUBLE) <> 0 AND CAST(lat AS DOUBLE) <> 0),
legs AS (
  SELECT "user", trip, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py
  FROM fixes WINDOW w AS (PARTITION BY "user", trip ORDER BY ts, msg_id)),
lengths AS (
  SELECT "user", trip, sum(2 * 6371 * asin(least(1, sqrt(
           pow(sin((y - py) / 2), 2) + cos(y) * cos(py) * pow(sin((x - px) / 2), 2))))) AS km
  FROM legs WHERE px IS NOT NULL GROUP BY "user", trip),
addressed AS ({GEOCODED_POSITIONS_SQL})
SELECT t."user", make_timestamp(min(t.ts) * 1000000) AS trip_start, make_timestamp(max(t.ts) * 1000000) AS trip_end,
       arg_min(a.address, (t.ts, t.msg_id)) AS start_address, arg_max(a.address, (t.ts, t.msg_id)) AS end_address,
       coalesce(any_value(l.km), 0) AS distance_km
FROM trips t JOIN addressed a ON a.msg_id = t.msg_id
LEFT JOIN lengths l ON l."user" = t."user" AND l.trip = t.trip
GROUP BY t."user", t.trip"""

ENCOUNTERS_SQL = f"""WITH {_POSITIONS_CTE},
numbers AS (
  SELECT "user", ts, CAST(lng AS DOUBLE) AS lng, CAST(lat AS DOUBLE) AS lat FROM pos
  WHERE "user" IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(lng, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lat, '-?[0-9]+(\\.[0-9]+)?')),
fixes AS (
  SELECT "user", ts, radians(lng) AS x, radians(lat) AS y FROM numbers
  WHERE lng <> 0 AND lat <> 0 AND lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
SELECT a."user" AS user_a, b."user" AS user_b, count(*) AS meetings,
       min(greatest(a.ts, b.ts)) AS first_met, max(greatest(a.ts, b.ts)) AS last_met
FROM fixes a JOIN fixes b ON a.ts BETWEEN b.ts - 600 AND b.ts + 600 AND a."user" < b."user"
WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin((a.y - b.y) / 2), 2) + cos(a.y) * cos(b.y) * pow(sin((a.x - b.x) / 2), 2)))) <= 100
GROUP BY user_a, user_b"""

BURSTS_SQL = f"""WITH {_MALL_ORDERS_CTE},
gaps AS (
  SELECT *, CASE WHEN kafka_ts - lag(kafka_ts) OVER w < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS rested
  FROM parsed_any_time WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY kafka_ts, msg_id)),
runs AS (SELECT *, sum(rested) OVER (PARTITION BY user_id ORDER BY kafka_ts, msg_id) AS run FROM gaps),
turns AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id, run ORDER BY kafka_ts, msg_id) - 1) // 3 AS turn FROM runs)
SELECT arg_max(msg_id, (kafka_ts, msg_id)) AS msg_id, user_id, min(kafka_ts) AS first_at, max(kafka_ts) AS alert_at,
       CAST(sum(CAST(money_cost AS DECIMAL(38,6))) AS DOUBLE) AS money_total
FROM turns GROUP BY user_id, run, turn HAVING count(*) = 3"""
