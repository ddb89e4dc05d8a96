WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
t AS (SELECT max(finish_time) AS as_of FROM o),
per AS (
  SELECT member_id, max(finish_time) AS last_finish, count(*) AS frequency,
         CAST(sum(order_amount) AS DECIMAL(20, 2)) AS monetary
  FROM o GROUP BY member_id),
d AS (
  SELECT per.*, CAST(date_diff('day', CAST(make_timestamp(last_finish * 1000000) + INTERVAL 8 HOUR AS DATE),
                                       CAST(make_timestamp(t.as_of * 1000000) + INTERVAL 8 HOUR AS DATE)) AS INTEGER) AS recency_days
  FROM per, t)
SELECT member_id, recency_days, frequency, monetary,
       CASE WHEN recency_days <= 3 THEN 5 WHEN recency_days <= 6 THEN 4 WHEN recency_days <= 9 THEN 3
            WHEN recency_days <= 15 THEN 2 ELSE 1 END AS r_score,
       CASE WHEN frequency >= 200 THEN 5 WHEN frequency >= 150 THEN 4 WHEN frequency >= 100 THEN 3
            WHEN frequency >= 50 THEN 2 ELSE 1 END AS f_score,
       CASE WHEN monetary >= 200000 THEN 5 WHEN monetary >= 100000 THEN 4 WHEN monetary >= 50000 THEN 3
            WHEN monetary >= 10000 THEN 2 ELSE 1 END AS m_score
FROM d
