WITH o AS (SELECT DISTINCT ON (order_id) order_id, member_id, add_time, lower(trim(payment_code)) AS code FROM shop_orders),
pay AS (SELECT member_id AS id, arg_max(code, (add_time, order_id)) AS payment_code FROM o WHERE code != '' GROUP BY 1),
fin AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE order_status = 2 AND finish_time > 0),
t AS (SELECT max(finish_time) AS as_of FROM fin),
per AS (SELECT member_id, max(finish_time) AS last_finish, count(*) AS frequency, sum(order_amount) AS monetary FROM fin GROUP BY 1),
rfm AS (
  SELECT member_id AS id,
    CASE WHEN d <= 3 THEN 5 WHEN d <= 6 THEN 4 WHEN d <= 9 THEN 3 WHEN d <= 15 THEN 2 ELSE 1 END AS r_score,
    CASE WHEN frequency >= 200 THEN 5 WHEN frequency >= 150 THEN 4 WHEN frequency >= 100 THEN 3 WHEN frequency >= 50 THEN 2 ELSE 1 END AS f_score,
    CASE WHEN monetary >= 200000 THEN 5 WHEN monetary >= 100000 THEN 4 WHEN monetary >= 50000 THEN 3 WHEN monetary >= 10000 THEN 2 ELSE 1 END AS m_score
  FROM (SELECT per.*, date_diff('day', CAST(make_timestamp(last_finish * 1000000) + INTERVAL 8 HOUR AS DATE),
                                        CAST(make_timestamp(t.as_of * 1000000) + INTERVAL 8 HOUR AS DATE)) AS d FROM per, t)),
patch AS (SELECT coalesce(pay.id, rfm.id) AS id, pay.payment_code, rfm.r_score, rfm.f_score, rfm.m_score
          FROM pay FULL OUTER JOIN rfm ON pay.id = rfm.id)
SELECT coalesce(m.id, patch.id) AS id, m.username, m.gender, patch.payment_code,
       CAST(patch.r_score AS INTEGER) AS r_score, CAST(patch.f_score AS INTEGER) AS f_score,
       CAST(patch.m_score AS INTEGER) AS m_score
FROM members m FULL OUTER JOIN patch ON m.id = patch.id
