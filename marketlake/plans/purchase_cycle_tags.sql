WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
t AS (SELECT max(finish_time) AS as_of FROM o),
per AS (
  SELECT member_id, CAST(make_timestamp(max(finish_time) * 1000000) + INTERVAL 8 HOUR AS DATE) AS last_finish
  FROM o GROUP BY member_id),
d AS (SELECT per.*, CAST(date_diff('day', last_finish, CAST(make_timestamp(t.as_of * 1000000) + INTERVAL 8 HOUR AS DATE)) AS INTEGER) AS days FROM per, t),
r AS (SELECT id, seq, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
      FROM tag_defs WHERE level = 5 AND pid = 16)
SELECT d.member_id, d.last_finish, d.days, arg_min(r.id, (r.seq, r.id)) AS tag_id
FROM d LEFT JOIN r ON d.days BETWEEN r.lo AND r.hi
GROUP BY d.member_id, d.last_finish, d.days
