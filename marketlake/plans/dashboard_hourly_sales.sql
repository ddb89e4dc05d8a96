WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of FROM o)
SELECT CAST(hour(add_ts + INTERVAL 8 HOUR) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(order_amount) AS DECIMAL(20, 2)) AS sales
FROM o, t WHERE add_ts > t.as_of - INTERVAL 24 HOUR AND add_ts <= t.as_of
GROUP BY 1
