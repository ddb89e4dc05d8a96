WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT ts_ms,
         CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT make_timestamp(ts_ms * 1000) AS event_ts,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.channelID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.channelID') AS BIGINT) END AS channel_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.produceID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.produceID') AS BIGINT) END AS goods_id,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS user_id
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT c.user_id, c.channel_id, c.goods_id, c.event_ts, m.id IS NOT NULL AS member_known,
       m.gender, m.birthday, m.job, m.nationality
FROM c LEFT JOIN members m ON m.id = c.user_id
