WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
t AS (SELECT max(add_ts) AS as_of, CAST(max(add_ts) + INTERVAL 8 HOUR AS DATE) AS d0 FROM o),
daily AS (
  SELECT CAST(add_ts + INTERVAL 8 HOUR AS DATE) AS d, sum(order_amount) AS s
  FROM o, t WHERE add_ts <= t.as_of GROUP BY 1),
days AS (SELECT CAST(t.d0 - INTERVAL (i) DAY AS DATE) AS this_date FROM t, range(0, 7) r(i))
SELECT CAST(isodow(this_date) AS INTEGER) AS weekday, this_date,
       CAST(coalesce(a.s, 0) AS DECIMAL(20, 2)) AS this_sales,
       CAST(this_date - INTERVAL 7 DAY AS DATE) AS prev_date,
       CAST(coalesce(b.s, 0) AS DECIMAL(20, 2)) AS prev_sales
FROM days LEFT JOIN daily a ON a.d = days.this_date
          LEFT JOIN daily b ON b.d = CAST(days.this_date - INTERVAL 7 DAY AS DATE)
