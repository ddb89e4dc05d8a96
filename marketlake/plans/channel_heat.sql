WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT count, ts_ms,
         CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT count, ts_ms, make_timestamp(ts_ms * 1000) AS event_ts, body AS message,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.channelID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.channelID') AS BIGINT) END AS channel_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.produceID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.produceID') AS BIGINT) END AS goods_id,
         json_extract_string(body, '$.network') AS network
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT')
, w AS (SELECT channel_id, time_bucket(INTERVAL 10 SECOND, event_ts) AS window_start, CAST(sum(count) AS BIGINT) AS heat
      FROM c WHERE channel_id IS NOT NULL GROUP BY 1, 2)
SELECT channel_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, heat,
       CAST(sum(heat) OVER (PARTITION BY channel_id ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_heat
FROM w
