WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS member_id
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
ids AS (
  SELECT member_id, 1 AS o, 0 AS c, 0 AS s FROM shop_orders
  UNION ALL SELECT member_id, 0, 1, 0 FROM c WHERE member_id IS NOT NULL
  UNION ALL SELECT TRY_CAST(trim(global_user_id) AS BIGINT), 0, 0, 1 FROM site_log
            WHERE regexp_full_match(trim(global_user_id), '[0-9]+'))
SELECT member_id, max(o) = 1 AS in_orders, max(c) = 1 AS in_clicks, max(s) = 1 AS in_site
FROM ids WHERE member_id IS NOT NULL GROUP BY member_id
