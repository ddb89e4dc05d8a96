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
         CASE WHEN regexp_full_match(json_extract_string(body, '$.channelID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.channelID') AS BIGINT) END AS channel_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.produceID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.produceID') AS BIGINT) END AS goods_id,
         coalesce(json_extract_string(body, '$.country'), '') || coalesce(json_extract_string(body, '$.province'), '')
           || coalesce(json_extract_string(body, '$.city'), '') AS address,
         json_extract_string(body, '$.network') AS network, json_extract_string(body, '$.source') AS source,
         json_extract_string(body, '$.browserType') AS browser_type
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (
  SELECT *, strftime(make_timestamp(epoch_us(event_ts)) + INTERVAL 8 HOUR, '%Y%m%d%H') AS hour_key,
            strftime(make_timestamp(epoch_us(event_ts)) + INTERVAL 8 HOUR, '%Y%m%d') AS day_key,
            strftime(make_timestamp(epoch_us(event_ts)) + INTERVAL 8 HOUR, '%Y%m') AS month_key
  FROM c WHERE user_id IS NOT NULL AND channel_id IS NOT NULL)
SELECT user_id, channel_id, event_ts, count, goods_id, address, network, source, browser_type,
       hour_key, day_key, month_key,
       CASE WHEN row_number() OVER (PARTITION BY user_id, channel_id ORDER BY event_ts, message, count) = 1 THEN 1 ELSE 0 END AS is_new,
       CASE WHEN row_number() OVER (PARTITION BY user_id, channel_id, hour_key ORDER BY event_ts, message, count) = 1 THEN 1 ELSE 0 END AS is_hourly_new,
       CASE WHEN row_number() OVER (PARTITION BY user_id, channel_id, day_key ORDER BY event_ts, message, count) = 1 THEN 1 ELSE 0 END AS is_daily_new,
       CASE WHEN row_number() OVER (PARTITION BY user_id, channel_id, month_key ORDER BY event_ts, message, count) = 1 THEN 1 ELSE 0 END AS is_monthly_new,
       message
FROM k
