WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
r AS (SELECT DISTINCT ON (review_id) * FROM order_reviews),
best AS (
  SELECT o.order_id, arg_min(r.score, (r.review_time_ms, r.review_id)) AS s
  FROM o JOIN r ON r.order_sn = o.order_sn AND r.review_time_ms <= o.finish_time * 1000 + 86400000
  GROUP BY o.order_id)
SELECT o.order_id, o.order_sn, make_timestamp(o.finish_time * 1000000) AS finish_ts,
       best.s IS NOT NULL AS reviewed, best.s IS NULL AS auto_rated, CAST(coalesce(best.s, 5) AS INTEGER) AS score
FROM o LEFT JOIN best USING (order_id)
