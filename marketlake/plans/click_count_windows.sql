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
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS user_id
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, message, count) AS rn
  FROM c WHERE user_id IS NOT NULL)
SELECT user_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, sum(count) AS clicks,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM n GROUP BY user_id, (rn - 1) // 5 HAVING count(*) = 5
