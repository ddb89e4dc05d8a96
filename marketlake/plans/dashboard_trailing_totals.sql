WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of FROM o)
SELECT t.as_of,
  count(*) FILTER (add_ts > t.as_of - INTERVAL 1 DAY AND add_ts <= t.as_of) AS orders_day,
  count(*) FILTER (add_ts > t.as_of - INTERVAL 7 DAY AND add_ts <= t.as_of) AS orders_week,
  count(*) FILTER (add_ts + INTERVAL 8 HOUR > (t.as_of + INTERVAL 8 HOUR) - INTERVAL 1 MONTH AND add_ts <= t.as_of) AS orders_month,
  count(*) FILTER (add_ts + INTERVAL 8 HOUR > (t.as_of + INTERVAL 8 HOUR) - INTERVAL 1 YEAR AND add_ts <= t.as_of) AS orders_year,
  CAST(coalesce(sum(order_amount) FILTER (add_ts > t.as_of - INTERVAL 1 DAY AND add_ts <= t.as_of), 0) AS DECIMAL(20, 2)) AS sales_day,
  CAST(coalesce(sum(order_amount) FILTER (add_ts + INTERVAL 8 HOUR > (t.as_of + INTERVAL 8 HOUR) - INTERVAL 1 MONTH AND add_ts <= t.as_of), 0) AS DECIMAL(20, 2)) AS sales_month,
  CAST(coalesce(sum(order_amount) FILTER (add_ts + INTERVAL 8 HOUR > (t.as_of + INTERVAL 8 HOUR) - INTERVAL 1 YEAR AND add_ts <= t.as_of), 0) AS DECIMAL(20, 2)) AS sales_year
FROM o, t GROUP BY t.as_of
