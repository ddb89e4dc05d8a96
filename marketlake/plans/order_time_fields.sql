WITH o AS (SELECT DISTINCT ON (order_id) *, make_timestamp(add_time * 1000000) AS add_ts FROM shop_orders),
l AS (SELECT *, add_ts + INTERVAL 8 HOUR AS lt, CAST(add_ts + INTERVAL 8 HOUR AS DATE) AS d FROM o)
SELECT order_id, add_ts, strftime(lt, '%Y-%m-%d %H:%M:%S') AS add_text, strftime(lt, '%Y%m%d') AS add_ymd,
       add_time * 1000 AS add_ms, CAST(isodow(d) AS INTEGER) AS weekday,
       CAST(date_trunc('month', d) AS DATE) AS month_first, last_day(d) AS month_last,
       CAST(dayofmonth(last_day(d)) AS INTEGER) AS month_days,
       CASE WHEN finish_time != 0 THEN make_timestamp(finish_time * 1000000) END AS finish_ts,
       CASE WHEN finish_time != 0 THEN finish_time - add_time END AS elapsed_s,
       CASE WHEN finish_time != 0 THEN CAST(floor((finish_time - add_time) / 86400) AS BIGINT) END AS whole_days,
       CAST(d + INTERVAL 1 MONTH AS DATE) AS due_date
FROM l
