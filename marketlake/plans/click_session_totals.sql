WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT count, ts_ms,
         CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT count, make_timestamp(ts_ms * 1000) AS event_ts,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS user_id
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (
  SELECT *, CASE WHEN lag(event_ts) OVER o IS NULL OR event_ts - lag(event_ts) OVER o > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM c WHERE user_id IS NOT NULL WINDOW o AS (PARTITION BY user_id ORDER BY event_ts)),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sn FROM s)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       CAST(sum(count) AS BIGINT) AS clicks, count(*) AS messages
FROM g GROUP BY user_id, sn
