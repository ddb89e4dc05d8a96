WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of FROM o),
a AS (
  SELECT area_id, count(*) FILTER (order_status = 2) AS finished_orders, count(*) AS orders,
         CAST(sum(order_amount) AS DECIMAL(20, 2)) AS sales
  FROM o, t WHERE add_ts > t.as_of - INTERVAL 1 DAY AND add_ts <= t.as_of GROUP BY area_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY finished_orders DESC, area_id) AS INTEGER) AS rank,
         area_id, finished_orders, orders, sales FROM a)
WHERE rank <= 10
