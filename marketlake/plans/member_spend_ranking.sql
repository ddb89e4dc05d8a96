WITH s AS (SELECT member_id, CAST(sum(order_amount) AS DECIMAL(20, 2)) AS spend
           FROM (SELECT DISTINCT ON (order_id) * FROM shop_orders) GROUP BY member_id)
SELECT row_number() OVER (ORDER BY spend DESC, member_id) AS pos, member_id, spend FROM s
