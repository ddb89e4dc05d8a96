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
, k AS (SELECT channel_id, count, make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR AS lt FROM c WHERE channel_id IS NOT NULL),
g AS (
  SELECT channel_id, count, 'hour' AS grain, strftime(lt, '%Y%m%d%H') AS period FROM k
  UNION ALL SELECT channel_id, count, 'day', strftime(lt, '%Y%m%d') FROM k
  UNION ALL SELECT channel_id, count, 'month', strftime(lt, '%Y%m') FROM k)
SELECT channel_id, grain, period, count(*) AS pv, CAST(sum(count) AS BIGINT) AS clicks
FROM g GROUP BY channel_id, grain, period
