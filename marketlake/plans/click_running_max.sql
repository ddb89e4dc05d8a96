WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT count, ts_ms,
         CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT count, make_timestamp(ts_ms * 1000) AS event_ts, body AS message,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.produceID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.produceID') AS BIGINT) END AS goods_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.entryTime'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.entryTime') AS BIGINT) END AS entry_ms,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.leaveTime'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.leaveTime') AS BIGINT) END AS leave_ms
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (
  SELECT *, leave_ms - entry_ms AS stay_ms,
         row_number() OVER (PARTITION BY user_id ORDER BY event_ts, message, count) AS rn
  FROM c WHERE user_id IS NOT NULL AND entry_ms IS NOT NULL AND leave_ms IS NOT NULL),
m AS (
  SELECT *, max(stay_ms) OVER (PARTITION BY user_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS max_stay_ms FROM s)
SELECT m.user_id, m.event_ts, m.message, m.stay_ms, m.max_stay_ms,
       (SELECT s2.goods_id FROM s s2 WHERE s2.user_id = m.user_id AND s2.rn <= m.rn AND s2.stay_ms = m.max_stay_ms
        ORDER BY s2.rn LIMIT 1) AS max_goods_id
FROM m
