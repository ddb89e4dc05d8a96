WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of FROM o),
d AS (
  SELECT CAST(add_ts + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS finished_orders
  FROM o, t WHERE order_status = 2 AND add_ts > t.as_of - INTERVAL 7 DAY AND add_ts <= t.as_of GROUP BY 1)
SELECT * FROM (
  SELECT day, CAST(dayofmonth(day) AS INTEGER) AS day_of_month, CAST(isodow(day) AS INTEGER) AS weekday,
         finished_orders, CAST(row_number() OVER (ORDER BY finished_orders DESC, day) AS INTEGER) AS rank
  FROM d) WHERE rank <= 10
