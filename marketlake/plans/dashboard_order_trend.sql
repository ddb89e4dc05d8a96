WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of FROM o)
SELECT date_trunc('hour', add_ts + INTERVAL 8 HOUR) - INTERVAL 8 HOUR AS bucket, count(*) AS orders
FROM o, t WHERE add_ts > t.as_of - INTERVAL 7 DAY AND add_ts <= t.as_of
GROUP BY 1
