-- Finished orders whose review deadline the latest event time has passed.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
clock AS (SELECT greatest((SELECT max(finish_time) * 1000 FROM o), (SELECT max(review_time_ms) FROM order_reviews)) AS now_ms),
best AS (
  SELECT o.order_id, arg_min(r.score, (r.review_time_ms, r.review_id)) AS s
  FROM o JOIN order_reviews r ON r.order_sn = o.order_sn AND r.review_time_ms <= o.finish_time * 1000 + 86400000
  GROUP BY o.order_id)
SELECT o.order_id, o.order_sn, make_timestamp((o.finish_time + 86400) * 1000000) AS deadline,
       best.s IS NOT NULL AS reviewed, best.s IS NULL AS auto_rated, CAST(coalesce(best.s, 5) AS INTEGER) AS score
FROM o CROSS JOIN clock LEFT JOIN best USING (order_id) WHERE o.finish_time * 1000 + 86400000 <= now_ms
