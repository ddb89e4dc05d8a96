WITH env AS (SELECT DISTINCT count, ts_ms, message FROM click_messages),
b AS (
  SELECT ts_ms,
         CASE WHEN contains(message, '>>>')
              THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
              ELSE message END AS body
  FROM env),
c AS (
  SELECT make_timestamp(ts_ms * 1000) AS click_ts, body AS click_message,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.userID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.userID') AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.produceID'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(body, '$.produceID') AS BIGINT) END AS g
  FROM b WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
l AS (
  SELECT og.*, o.member_id, make_timestamp(og.add_time_ms * 1000) AS line_ts
  FROM (SELECT DISTINCT ON (og_id) * FROM order_goods) og
  JOIN (SELECT DISTINCT ON (order_id) order_sn, member_id FROM shop_orders) o USING (order_sn))
SELECT l.og_id, l.order_sn, l.member_id, l.goods_id, l.line_ts, c.click_ts, c.click_message,
       epoch_ms(l.line_ts) - epoch_ms(c.click_ts) AS gap_ms
FROM l JOIN c ON c.u = l.member_id AND c.g = l.goods_id
 AND c.click_ts >= l.line_ts - INTERVAL 30 MINUTE AND c.click_ts < l.line_ts
